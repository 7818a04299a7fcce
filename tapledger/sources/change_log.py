"""Incrementally updated Parquet tables, where each batch commits atomically once all its writes are done.

A batch appends rows with a signed ``weight``: the number of copies it inserts or, if negative, retracts. Each table is
partitioned by its key, and the manifest lists the directories of each partition. A batch therefore writes only its
changes and reads only the partitions of the affected keys, regardless of table size.

``snapshot`` compacts the directories of each partition into one. Run it periodically as a separate job between
batches; the directories that it replaces can then be expired.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType, TimestampType

from tapledger.functions.times import utc_date
from tapledger.plans.hot_keys import get_shuffle_partitions, repartition_for_fanout
from tapledger.schemas import conform_to_schema, build_schema
from tapledger.sources import filesystem
from tapledger.sources.manifest import Manifest, collect_partition_names

WEIGHT_COLUMN = "weight"

# The number of hash buckets for a new change log. Defaults to the number of shuffle partitions.
BUCKETS_CONF = "spark.tapledger.buckets"

_COPIES_PER_BLOCK = 100_000


class TableSpec(NamedTuple):
    """A table's schema and lookup key. Timestamp keys are partitioned by date, and other keys by hash bucket."""

    schema: StructType
    key: str | None = None

    def partition(self, num_buckets: int) -> Column:
        """Return the expression that assigns a row to its partition."""
        if self.key is None:
            return lit(0)
        if self.schema[self.key].dataType == TimestampType():
            return utc_date(self.key)
        return pmod(xxhash64(self.key), lit(num_buckets))

    def weighted(self) -> StructType:
        """Return the schema of the table's changes, including the weight column."""
        return build_schema(self.schema, weight=LongType())


def as_inserts(df: DataFrame) -> DataFrame:
    """Convert rows to inserts with a weight of 1."""
    return df.withColumn(WEIGHT_COLUMN, lit(1).cast("bigint"))


def as_retractions(changes: DataFrame) -> DataFrame:
    """Convert ``changes`` to retractions by negating their weights."""
    return changes.withColumn(WEIGHT_COLUMN, -col(WEIGHT_COLUMN))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the weights of each distinct row and drop rows whose net weight is zero."""
    data_columns = [name for name in changes.columns if name != WEIGHT_COLUMN]
    return (
        changes.groupBy(*data_columns)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .filter(col(WEIGHT_COLUMN) != 0)
    )


def expand_by_weight(changes: DataFrame) -> DataFrame:
    """Replicate each row according to its positive weight. Large weights are expanded in blocks across tasks."""
    blocks_df = changes.withColumn(
        "_left", explode(sequence(col(WEIGHT_COLUMN), lit(1), lit(-_COPIES_PER_BLOCK)))
    )
    copy_indices = sequence(lit(1), least("_left", lit(_COPIES_PER_BLOCK)))
    return (
        repartition_for_fanout(blocks_df, *blocks_df.columns)
        .withColumn("_copy", explode(copy_indices))
        .drop(WEIGHT_COLUMN, "_left", "_copy")
    )


def _day(epoch_micros: int) -> np.datetime64:
    return np.datetime64(epoch_micros, "us").astype("datetime64[D]")


class ChangeLog:
    """The change log stored under ``path``, with table names and specs given by ``tables``."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]
    ) -> None:
        self._spark = spark
        self._path = path
        self._tables = tables
        self._manifest = Manifest(spark, path)

    def changes(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Return the committed changes to ``table``.

        If given, ``keys`` must include the table's key column. Only the partitions of those keys are read, and
        only changes that match a row of ``keys`` on all its columns are returned.
        """
        state, spec = self._state(), self._tables[table]
        partitions = state["tables"].get(table, {})
        should_filter = keys is not None and bool(partitions)
        selected_partitions = (
            collect_partition_names(keys, spec.partition(state["buckets"]))
            if should_filter
            else partitions
        )
        changes = self._manifest.read(
            [path for name in selected_partitions for path in partitions.get(name, [])],
            spec.weighted(),
        )
        if not should_filter:
            return changes
        distinct_keys = keys.distinct().select(struct(*keys.columns).alias("wanted"))
        return changes.join(
            distinct_keys, struct(*keys.columns) == col("wanted"), "left_semi"
        )

    def rows(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows of ``table``, optionally filtered by ``keys`` as in ``changes``."""
        return expand_by_weight(consolidate_changes(self.changes(table, keys)))

    def changes_until(self, table: str, cutoff_micros: int) -> DataFrame:
        """Return changes to a timestamp-keyed table up to and including ``cutoff_micros``, pruning later dates."""
        spec = self._tables[table]
        partitions = self._state()["tables"].get(table, {})
        paths = [
            path
            for day in partitions
            if np.datetime64(day) <= _day(cutoff_micros)
            for path in partitions[day]
        ]
        return self._manifest.read(paths, spec.weighted()).filter(
            col(spec.key) <= timestamp_micros(lit(cutoff_micros))
        )

    def mark(self, name: str) -> int | None:
        """Return the last value committed under ``name`` with ``Batch.set_mark``, or ``None`` if there is none."""
        return self._state().get("marks", {}).get(name)

    def is_finished(self, batch_id: int | str) -> bool:
        """Return whether a batch has been committed and must not be applied again."""
        return self._state()["batch"] == str(batch_id) or filesystem.exists(
            self._spark, self._marker(batch_id)
        )

    @contextmanager
    def batch(self, batch_id: int | str | None = None) -> Iterator[Batch]:
        """Yield a batch whose writes are committed atomically when the ``with`` block exits without an error.

        Omit ``batch_id`` only if applying the input is idempotent.
        """
        if batch_id is not None and self.is_finished(batch_id):
            raise ValueError(f"batch {batch_id!r} is finished already")
        state = self._state()
        yield Batch(self._manifest, self._tables, state)
        # The manifest records only the latest batch ID, so write a commit marker for the previous batch first.
        if state["batch"] is not None:
            filesystem.touch(self._spark, self._marker(state["batch"]))
        self._manifest.commit(
            state | {"batch": None if batch_id is None else str(batch_id)}
        )

    def snapshot(self, min_dirs: int = 2) -> None:
        """Compact each partition with at least ``min_dirs`` directories into one directory of consolidated changes."""
        state = self._state()
        for table, partitions in state["tables"].items():
            partitions_to_compact = [
                name for name, paths in partitions.items() if len(paths) >= min_dirs
            ]
            if paths := [
                path for name in partitions_to_compact for path in partitions.pop(name)
            ]:
                compacted_df = consolidate_changes(
                    self._manifest.read(paths, self._tables[table].weighted())
                )
                Batch(self._manifest, self._tables, state).write(table, compacted_df)
        self._manifest.commit(state)

    def _state(self) -> dict:
        num_buckets = int(
            self._spark.conf.get(BUCKETS_CONF, None)
            or get_shuffle_partitions(self._spark)
        )
        return self._manifest.state() or {
            "buckets": num_buckets,
            "batch": None,
            "tables": {},
        }

    def _marker(self, batch_id: int | str) -> str:
        return f"{self._path}/_finished/batch-{quote(str(batch_id), safe='')}"


class Batch:
    """A pending transaction on the tables of a ``ChangeLog``. It stages its output directories in the next ``state``."""

    def __init__(
        self, manifest: Manifest, tables: Mapping[str, TableSpec], state: dict
    ) -> None:
        self._manifest = manifest
        self._tables = tables
        self._state = state

    def write(self, table: str, changes: DataFrame) -> DataFrame:
        """Write weighted changes and return them as read back from storage."""
        spec = self._tables[table]
        partition_paths = self._manifest.write(
            table,
            conform_to_schema(changes, spec.weighted()),
            spec.partition(self._state["buckets"]),
        )
        for name, path in partition_paths.items():
            self._state["tables"].setdefault(table, {}).setdefault(name, []).append(
                path
            )
        return self._manifest.read(list(partition_paths.values()), spec.weighted())

    def replace(self, table: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Write and return the net changes that replace the current rows ``old_df`` with ``new_df``."""
        return self.write(
            table,
            consolidate_changes(
                as_inserts(new_df).unionByName(as_retractions(as_inserts(old_df)))
            ),
        )

    def forget_days_before(self, table: str, cutoff_micros: int) -> None:
        """Drop a timestamp-keyed table's partitions before the date of ``cutoff_micros``, so they can be expired."""
        partitions = self._state["tables"].get(table, {})
        self._state["tables"][table] = {
            day: partitions[day]
            for day in partitions
            if np.datetime64(day) >= _day(cutoff_micros)
        }

    def set_mark(self, name: str, value: int) -> None:
        """Set a named integer that is committed atomically with the batch's writes."""
        self._state.setdefault("marks", {})[name] = value
