"""Load a CSV feed into a typed table and quarantine rejected records for the sender to review."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapledger.sources.csv_feeds import (
    Feed,
    get_accepted_records,
    read_records,
    get_rejected_records,
    validate_records,
    split_lines,
)
from tapledger.sources.parquet import read_table, write_and_reload


class LoadedFeed(NamedTuple):
    """A persisted load result: typed accepted records, and rejected records as text with their file and error."""

    accepted: DataFrame
    rejected: DataFrame


def load_feed(
    spark: SparkSession, source_path: str, feed: Feed, target_path: str
) -> LoadedFeed:
    """Load the CSV file or directory ``source_path`` into the new directory ``target_path``."""
    return write_load_outcomes(
        validate_records(read_records(spark, source_path, feed), feed), target_path
    )


def write_load_outcomes(validated_records: DataFrame, target_path: str) -> LoadedFeed:
    """Write ``outcome=accepted`` and ``outcome=rejected`` partitions to ``target_path``, parsing each file once."""
    validated_records.write.partitionBy("outcome").parquet(target_path)
    stored_records = read_table(
        validated_records.sparkSession, target_path, validated_records.schema
    )
    return LoadedFeed(
        get_accepted_records(stored_records), get_rejected_records(stored_records)
    )


def quarantine_lines(lines: DataFrame, feed: Feed, quarantine_path: str) -> DataFrame:
    """Write archived lines that fail validation to the feed's directory under ``quarantine_path``.

    Each record keeps its file name and line number so the sender can find and fix it.
    """
    rejected = get_rejected_records(
        validate_records(split_lines(lines, feed), feed)
    ).select(lit(feed.name).alias("feed"), *lines.columns, "badColumn", "badValue")
    return write_and_reload(rejected, f"{quarantine_path}/{feed.name}")
