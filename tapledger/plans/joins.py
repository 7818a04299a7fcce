"""Skew-aware joins that distribute a hot key across many tasks.

Adaptive query execution (AQE) splits skewed joins in simple plans, but by default not when an aggregation before
or after the join shares its partitioning. These joins do not depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tapledger.plans.hot_keys import (
    HotKeys,
    find_hot_keys,
    detect_hot_keys,
    get_shuffle_partitions,
    repartition_for_fanout,
)
from tapledger.plans.lineage import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# With at most this many rows per key on one side, a join is no more skewed than its other side.
MAX_UNSALTED_ROWS_PER_KEY = 1_000


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or semi join without shuffling all rows of a hot key into one task.

    Hot keys are detected eagerly. Pass ``sized_by`` to detect them in a table that is cheaper to read than ``df``.
    """
    hot_keys = detect_hot_keys(df if sized_by is None else sized_by, key)
    if hot_keys is None:
        return df.join(table, key, how)
    return (
        df.filter(~hot_keys.matches)
        .join(table, key, how)
        .unionByName(_join_hot_keys(df, table, key, how, hot_keys))
    )


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add aggregate columns to each row, computed over all rows that share its non-null ``key``.

    Non-hot keys use a window. Hot keys are aggregated map-side and joined back. ``df`` is read more than
    once and should be materialized.
    """
    window = Window.partitionBy(key)
    window_columns = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return df.withColumns(window_columns)
    aggregated_df = df.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return (
        df.filter(~hot_keys.matches)
        .withColumns(window_columns)
        .unionByName(_join_hot_keys(df, aggregated_df, key, "inner", hot_keys))
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may repeat on both sides, salting hot keys to distribute the output across tasks.

    Keys with more than ``MAX_UNSALTED_ROWS_PER_KEY`` rows in ``left`` are detected eagerly.
    """
    hashed_dfs = [df.withColumn("_keys", xxhash64(*keys)) for df in (left, right)]
    # Salting replicates rows many times, so if too many keys qualify, raise the threshold to keep only the most frequent.
    candidates = (
        find_hot_keys(
            hashed_dfs[0].dropna(subset=keys),
            "_keys",
            MAX_UNSALTED_ROWS_PER_KEY * 30**n,
        )
        for n in count()
    )
    hot_keys = next(
        candidate for candidate in candidates if candidate is None or candidate.listed
    )
    if hot_keys is None:
        return left.join(right, list(keys))
    unsalted_dfs = [df.filter(~hot_keys.matches).drop("_keys") for df in hashed_dfs]
    # Two-dimensional salting: each pair matches exactly once, on the left salt (_row) and the right salt (_column).
    salted_keys = [*keys, "_row", "_column"]
    salted_left, salted_right = (
        repartition_for_fanout(
            _replicate_across_salts(
                _add_salt(df.filter(hot_keys.matches).drop("_keys"), salt_col),
                other_salt_col,
            ),
            *salted_keys,
        )
        for df, (salt_col, other_salt_col) in zip(
            hashed_dfs, permutations(salted_keys[-2:])
        )
    )
    return (
        unsalted_dfs[0]
        .join(unsalted_dfs[1], list(keys))
        .union(salted_left.join(salted_right, salted_keys).drop(*salted_keys[-2:]))
    )


def _join_hot_keys(
    df: DataFrame, table: DataFrame, key: str, how: str, hot_keys: HotKeys
) -> DataFrame:
    """Broadcast the hot-key rows of ``table`` if their measured size is small, and salt the join otherwise."""
    if not hot_keys.listed:
        # With too many hot keys to list, no single key dominates, and a fresh shuffle lets AQE split the join.
        return df.join(table.hint("rebalance"), key, how)
    lookup = LookupTable(table.filter(hot_keys.matches), key)
    if lookup.is_small:
        return lookup.join(df.filter(hot_keys.matches), how)
    salted_df = _add_salt(df.filter(hot_keys.matches), "_lane")
    return salted_df.join(
        _replicate_across_salts(lookup.table, "_lane"), [key, "_lane"], how
    ).drop("_lane")


def _get_salt_count(df: DataFrame) -> int:
    return math.isqrt(4 * get_shuffle_partitions(df.sparkSession))


def _add_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Assign salts round-robin, which distributes even identical rows and is deterministic across task retries."""
    return df.repartition(_get_salt_count(df) ** 2).withColumn(
        salt_col, spark_partition_id() % _get_salt_count(df)
    )


def _replicate_across_salts(df: DataFrame, salt_col: str) -> DataFrame:
    return df.withColumn(
        salt_col, explode(sequence(lit(0), lit(_get_salt_count(df) - 1)))
    )


class LookupTable:
    """A typically small table with few rows per ``key``, materialized and sized once for reuse across joins."""

    def __init__(self, table: DataFrame, key: str) -> None:
        self.table = materialize(table)
        self._key = key
        size_bytes = self.table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
            0
        ]
        self.is_empty = size_bytes is None
        self.is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table, broadcasting the table if it is small and using ``skew_join`` otherwise."""
        if self.is_small:
            return df.join(broadcast(self.table), self._key, how)
        return skew_join(df, self.table, self._key, how)
