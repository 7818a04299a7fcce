"""Split a hot key's ordered rows into contiguous slices that each fit in one task.

A slice is normally a one-minute bucket of a key's rows, derived from each row's timestamp. When a bucket is still
too large, as with a stuck clock or a burst of duplicates, or when rows are not ordered by time, slices come from
range partitioning. That is more expensive but splits any input evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tapledger.functions.times import period_number
from tapledger.plans.lineage import materialize

Order = Sequence[Column | str]

SLICE = "_slice"

# Spark allows at most this many shuffle partitions, so slice IDs from different minutes never collide.
_SLICES_PER_MINUTE = 2**24
_NULL_TIME_SLICE = -(2**62)


@dataclass(frozen=True)
class Slicer:
    """Assigns each row a ``SLICE`` ID that is non-decreasing in the sort order of its key's rows."""

    keys: Sequence[str]
    time: str | None = None
    crowded: Column | None = None
    ranges: int | None = None

    def label(self, df: DataFrame, order: Order) -> DataFrame:
        """Add the ``SLICE`` column to ``df``."""
        if not (isinstance(order[0], str) and order[0] == self.time):
            return self._split_by_range(df.withColumn(SLICE, lit(0)), order)
        minute_sliced_df = with_minute_slice(df, self.time)
        if self.crowded is None:
            return minute_sliced_df
        range_sliced_df = self._split_by_range(
            minute_sliced_df.filter(self.crowded), order
        )
        return minute_sliced_df.filter(~self.crowded).unionByName(range_sliced_df)

    def _split_by_range(self, df: DataFrame, order: Order) -> DataFrame:
        """Range-partition ``df`` and add each row's partition ID to its slice ID.

        The source partition ID is the last sort key, so that even identical rows are split. The result is
        materialized because recomputing it would sample different range bounds.
        """
        tagged_df = df.withColumn("_source", spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(
            *([self.ranges] if self.ranges else []), *self.keys, *order, "_source"
        )
        return materialize(
            partitioned_df.drop("_source").withColumn(
                SLICE, col(SLICE) + spark_partition_id()
            )
        )


def with_minute_slice(df: DataFrame, time_col: str) -> DataFrame:
    """Add a ``SLICE`` column based on each row's minute. Rows with a null timestamp sort first."""
    slice_id = period_number(time_col, timedelta(minutes=1)) * _SLICES_PER_MINUTE
    return df.withColumn(SLICE, coalesce(slice_id, lit(_NULL_TIME_SLICE)))
