"""Landing folders for streaming feeds, and the watermark policy for out-of-order rows.

Rows arrive in ``receivedAt`` order. A row is *on time* if its event time is within 24 hours of ``receivedAt``, in
either direction. After an on-time row with event time ``t``, no on-time row can have an event time before ``t``
minus 48 hours, so that watermark delay bounds a job's state without dropping any on-time rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from time import time_ns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    spark_partition_id,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from tapledger.functions.times import to_micros, micros_between
from tapledger.session import default_settings
from tapledger.sources import filesystem
from tapledger.sources.parquet import read_table

ARRIVAL_TOLERANCE = timedelta(hours=24)

FILES_PER_BATCH = 1_000

# Small row groups let all cores read a delivery in parallel, even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 8 * 2**20

# Spark drops rows that fall exactly on the watermark, and tracks watermarks with millisecond precision.
_WATERMARK_MARGIN = timedelta(seconds=1)
WATERMARK_DELAY = 2 * ARRIVAL_TOLERANCE + _WATERMARK_MARGIN

# Timestamp of the end-of-feed marker, which advances every watermark past all real rows.
END_OF_FEED = datetime(9000, 1, 1, tzinfo=UTC)


class LandingFolder:
    """A streaming source directory that receives Parquet deliveries in ``arrival_col`` order.

    Each delivery is range-partitioned into files by arrival time and published atomically. Spark processes files by
    modification time, which is set to follow those ranges, so a micro-batch can safely end after any file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        arrival_col: str = "receivedAt",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._arrival = arrival_col

    def deliver(self, df: DataFrame, max_files: int | None = None) -> None:
        """Stage and publish ``df`` in at most ``max_files`` files. Raises if the delivery is out of arrival order."""
        self.publish(*self.draft(df, [lit(True)], max_files))

    def draft(
        self,
        df: DataFrame,
        delivery_filters: Sequence[Column],
        max_files: int | None = None,
    ) -> list[str]:
        """Stage one delivery per disjoint filter, hidden from streams, and return the staging directories."""
        staging_dirs = [self._new_draft() for _ in delivery_filters]
        for staging_dir, condition in zip(staging_dirs, delivery_filters):
            # Include the source partition ID so that rows with the same timestamp can be split across files.
            delivery_df = df.filter(condition).select(
                *self._schema.names, spark_partition_id().alias("_source")
            )
            partitioned_df = delivery_df.repartitionByRange(
                *([max_files] if max_files else []), self._arrival, "_source"
            )
            partitioned_df.drop("_source").write.parquet(staging_dir)
        return staging_dirs

    def publish(self, staging_dir: str) -> None:
        """Publish a staging directory as the next delivery."""
        arrival_us = unix_micros(self._arrival)
        min_arrival, max_arrival = (
            read_table(self._spark, staging_dir, self._schema)
            .agg(F.min(arrival_us), F.max(arrival_us))
            .first()
        )
        if min_arrival is None:
            return
        # A delivery's directory name combines its latest file modification time and its latest arrival time.
        published_dirs = filesystem.matching_names(self._spark, self._path, "[0-9]*_*")
        last_mtime, delivered_until = (
            map(int, published_dirs[-1].split("_"))
            if published_dirs
            else (0, min_arrival)
        )
        if min_arrival < delivered_until:
            raise ValueError(
                f"the rows go back before the last {self._arrival} that was delivered to {self._path}"
            )
        file_names = filesystem.matching_names(self._spark, staging_dir, "part-*")
        file_names.sort(key=lambda name: int(name.split("-")[1]))
        mtimes = dict(zip(file_names, count(max(last_mtime + 1, time_ns() // 10**6))))
        filesystem.set_modification_times(self._spark, staging_dir, mtimes)
        filesystem.publish(
            self._spark,
            staging_dir,
            f"{self._path}/{mtimes[file_names[-1]]:015d}_{max_arrival}",
        )

    def close(self) -> None:
        """Publish the end-of-feed marker so that jobs flush all pending output."""
        marker_cols = (
            lit(END_OF_FEED if field.dataType == TimestampType() else None).cast(
                field.dataType
            )
            for field in self._schema
        )
        self.deliver(
            self._spark.range(1, numPartitions=1)
            .select(*marker_cols)
            .toDF(*self._schema.names)
        )

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the published deliveries as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self._path, recursiveFileLookup=True)

    def _new_draft(self) -> str:
        return f"{self._path}/_draft-{uuid.uuid4().hex}"


class BatchAlignedLandingFolder(LandingFolder):
    """A ``LandingFolder`` that never splits a delivery across micro-batches.

    Deliveries are ordered by ``arrival_col``. Rows within a micro-batch are unordered, so any number of deliveries
    can be staged in a single pass without a shuffle or sort.
    """

    def draft(
        self,
        df: DataFrame,
        delivery_filters: Sequence[Column],
        max_files: int | None = None,
    ) -> list[str]:
        delivery_index = coalesce(
            *(
                when(condition, index)
                for index, condition in enumerate(delivery_filters)
            )
        )
        indexed_df = df.select(
            *self._schema.names, delivery_index.alias("_delivery")
        ).filter(isnotnull("_delivery"))
        settings = {
            # A task falls back to sorting its rows once it has this many files open.
            "spark.sql.maxConcurrentOutputFileWriters": str(len(delivery_filters) + 1),
            # The default INT96 timestamp encoding is slower to write and read than INT64.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        }
        staging_dir = self._new_draft()
        writer = (indexed_df.coalesce(max_files) if max_files else indexed_df).write
        with default_settings(df.sparkSession, settings):
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
                "_delivery"
            ).parquet(staging_dir)
        return [
            f"{staging_dir}/_delivery={index}" for index in range(len(delivery_filters))
        ]

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame in which each micro-batch reads all newly published deliveries."""
        if files_per_batch is not None:
            raise ValueError(
                "a batch cannot end within a delivery whose files are not in the order of arrival"
            )
        return self._spark.readStream.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


def is_on_time(time_col: str) -> Column:
    """Return whether ``time_col`` is non-null and within ``ARRIVAL_TOLERANCE`` of ``receivedAt``."""
    return col(time_col).isNotNull() & (
        F.abs(micros_between(time_col, "receivedAt")) <= to_micros(ARRIVAL_TOLERANCE)
    )


def is_end_marker(arrival_col: str = "receivedAt") -> Column:
    """Return whether a row is the end-of-feed marker published by ``LandingFolder.close``."""
    return col(arrival_col).eqNullSafe(END_OF_FEED)


def filter_on_time_rows(
    stream_df: DataFrame, time_col: str, condition: Column | None = None
) -> DataFrame:
    """Return the on-time rows matching ``condition``, with a watermark on ``time_col`` that drops none of them.

    Pass filters as ``condition`` rather than applying them afterwards: Spark would push a later filter below the
    watermark, dropping the end-of-feed marker before it can advance the watermark.
    """
    row_filter = (
        is_on_time(time_col) if condition is None else is_on_time(time_col) & condition
    )
    return (
        stream_df.filter(row_filter | is_end_marker())
        .withWatermark(time_col, f"{WATERMARK_DELAY.total_seconds():.0f} seconds")
        .filter(col(time_col) < END_OF_FEED)
    )
