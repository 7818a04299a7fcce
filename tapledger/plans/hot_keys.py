"""Detection of hot (skewed) keys that have too many rows for one task.

A shared account or a bot can produce a third of a clickstream. Classifying a key as hot only affects how
the work is partitioned, never the results.

By default a key is hot if it has more than ``MIN_HOT_ROWS`` rows and would by itself fill two shuffle
partitions, a fifth of the table or a task of ``ROWS_PER_TASK``. The ``HOT_KEY_ROWS_CONF`` setting overrides that rule
with a fixed row threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_count, col, count, desc, grouping_id, lit

from tapledger.functions.filters import is_one_of
from tapledger.plans.slices import SLICE, with_minute_slice

HOT_KEY_ROWS_CONF = "spark.tapledger.hotKeyRows"
MIN_HOT_ROWS = 100_000
MAX_LISTED_KEYS = 10_000

# Approximate row limit for a task that sorts or groups in memory, regardless of table size.
ROWS_PER_TASK = 500_000

# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
_RANGES_PER_TASK = 8

# Up to this input size, hot key detection takes longer than processing everything in one task.
SMALL_INPUT_BYTES = 2 * 2**20

# Expected sample count for a key at the threshold, which gives a relative error of about 10%.
_SAMPLED_ROWS_AT_LIMIT = 100


@dataclass(frozen=True)
class HotKeys:
    """A row filter for keys with more than ``limit`` rows. ``size`` estimates the total number of matching rows.

    With more than ``MAX_LISTED_KEYS`` hot keys, ``listed`` is false and all rows match. ``crowded`` is a filter for
    the values of a secondary column that exceed the limit within a single key, or ``None`` if there are none.
    """

    matches: Column
    listed: bool
    limit: float
    size: float
    crowded: Column | None = None


# Detection results per DataFrame, cached until the DataFrame is garbage collected.
_HOT_KEYS_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, HotKeys | None]] = (
    WeakKeyDictionary()
)
_ROW_COUNT_CACHE: WeakKeyDictionary[DataFrame, float] = WeakKeyDictionary()


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum hot key threshold: the row count that is always acceptable for one task."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(MIN_HOT_ROWS)))


def detect_hot_keys(df: DataFrame, key: str, time: str | None = None) -> HotKeys | None:
    """Detect hot values of ``key`` and their hot minutes of ``time``, caching the result for all operators on ``df``."""
    spark = df.sparkSession
    cache_key = (
        key,
        spark.conf.get(HOT_KEY_ROWS_CONF, None),
        get_shuffle_partitions(spark),
    )
    cache = _HOT_KEYS_CACHE.setdefault(df, {})
    if (cache_key, time) not in cache:
        detection_df = with_minute_slice(df, time) if time else df
        cache[cache_key, time] = cache[cache_key, None] = find_hot_keys(
            detection_df, key, within=SLICE if time else None
        )
        _ROW_COUNT_CACHE[df] = get_estimated_row_count(detection_df)
    return cache[cache_key, time]


def get_estimated_row_count(df: DataFrame) -> float:
    """Return the row count estimated during hot key detection, or 0 if ``df`` was not sampled (e.g. too small)."""
    return _ROW_COUNT_CACHE.get(df, 0)


def find_hot_keys(
    df: DataFrame, key: str, limit: float | None = None, within: str | None = None
) -> HotKeys | None:
    """Return the values of ``key`` with more than ``limit`` rows (default: the hot key threshold), or ``None``.

    Row counts are estimated in one pass over a sample, which also finds the hot values of the ``within`` column.
    """
    spark = df.sparkSession
    is_relative = limit is None and spark.conf.get(HOT_KEY_ROWS_CONF, None) is None
    if is_relative and _estimate_input_bytes(df) <= SMALL_INPUT_BYTES:
        return None
    limit = limit or get_min_hot_rows(spark)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    columns = [key, within] if within else [key]
    depth = len(columns) - bit_count(grouping_id())
    largest_groups = (
        df.select(*columns)
        .sample(fraction=fraction, seed=0)
        .rollup(*columns)
        .agg((count("*") / fraction).alias("rows"), depth.alias("depth"))
        .filter((col("rows") > limit) | (col("depth") == 0))
        .orderBy(desc("rows"), "depth")
        .take(2 * MAX_LISTED_KEYS + 2)
    )
    total_rows = _ROW_COUNT_CACHE[df] = largest_groups[0].rows if largest_groups else 0
    if is_relative:
        limit = max(
            limit,
            min(
                total_rows * min(0.2, 2 / get_shuffle_partitions(spark)), ROWS_PER_TASK
            ),
        )
    hot_keys, hot_subkeys = (
        [
            group
            for group in largest_groups
            if group.depth == level and group.rows > limit
        ]
        for level in (1, 2)
    )
    if not hot_keys:
        return None
    is_listed = len(hot_keys) <= MAX_LISTED_KEYS
    matched_rows = sum(group.rows for group in hot_keys) if is_listed else total_rows
    return HotKeys(
        _build_key_filter(key, hot_keys),
        is_listed,
        limit,
        matched_rows,
        _build_key_filter(within, hot_subkeys) if hot_subkeys else None,
    )


def _build_key_filter(column: str, groups: list[Row]) -> Column:
    return (
        is_one_of(column, {group[column] for group in groups})
        if len(groups) <= MAX_LISTED_KEYS
        else lit(True)
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, size: float) -> int:
    """Return the task count for ``size`` rows at ``ROWS_PER_TASK`` each, rounded up to full waves of parallel tasks."""
    return _get_parallelism(spark) * max(
        1, math.ceil(size / ROWS_PER_TASK / _get_parallelism(spark))
    )


def compute_range_count(spark: SparkSession, size: float) -> int | None:
    """Return the range count for ``repartition_by_size``, or ``None`` to defer to Spark if ``size`` rows fit one wave."""
    num_tasks = compute_task_count(spark, size)
    return _RANGES_PER_TASK * num_tasks if num_tasks > _get_parallelism(spark) else None


def _get_parallelism(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def repartition_by_size(df: DataFrame, size: float, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``size``.

    Adaptive execution coalesces these partitions but never splits them, so it only picks the count if the data fits one wave.
    """
    num_tasks = compute_task_count(df.sparkSession, size)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > _get_parallelism(df.sparkSession)
        else df.repartition(*keys)
    )


def repartition_for_fanout(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out such as ``explode``.

    Adaptive execution would otherwise coalesce the partitions based on their small size before the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
