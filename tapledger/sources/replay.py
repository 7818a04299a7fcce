"""Replay archived feeds as they originally arrived: as CSV files or as a series of deliveries.

A replay rebuilds the tables of a file-based, incremental or streaming job from the archive, using the
same code path as live data.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, lit, unix_micros

LINES_PER_FILE = 1_000_000


def restore_csv_files(
    lines_df: DataFrame,
    header: str,
    output_dir: str,
    lines_per_file: int = LINES_PER_FILE,
) -> str:
    """Append archived lines to ``output_dir`` as CSV files that start with ``header``, and return ``output_dir``.

    Large files are split into chunks of ``lines_per_file`` lines so that no single task has to write all of one.
    """
    records_df = lines_df.filter(col("line") != header).withColumn(
        "piece", floor(col("lineNo") / lines_per_file)
    )
    headers_df = (
        records_df.select("fileName", "piece")
        .distinct()
        .withColumn("line", lit(header))
    )
    (
        headers_df.unionByName(records_df, allowMissingColumns=True)
        .repartition("fileName", "piece")
        .sortWithinPartitions("fileName", "piece", asc_nulls_first("lineNo"))
        .select("fileName", "piece", "line")
        .write.mode("append")
        .partitionBy("fileName", "piece")
        .text(output_dir)
    )
    return output_dir


def build_range_filters(
    num_ranges: int, range_col: Column, *dfs: DataFrame
) -> list[Column]:
    """Build filters that split ``dfs`` into ``num_ranges`` equal-width ranges of a non-null integer column."""
    values_df = reduce(
        DataFrame.union, (df.select(range_col.alias("position")) for df in dfs)
    )
    min_value, max_value = (
        bound or 0
        for bound in values_df.agg(F.min("position"), F.max("position")).first()
    )
    boundaries = [
        min_value + (max_value + 1 - min_value) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    return [
        (range_col >= start) & (range_col < end) for start, end in pairwise(boundaries)
    ]


def build_delivery_filters(
    num_deliveries: int, *dfs: DataFrame, time: str = "receivedAt"
) -> list[Column]:
    """Build filters that split ``dfs`` into ``num_deliveries`` deliveries, ordered by arrival time."""
    return build_range_filters(num_deliveries, unix_micros(time), *dfs)
