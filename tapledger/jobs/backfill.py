"""Publish the purchase projection in daily partitions and backfill late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if
from pyspark.sql.types import DateType

from tapledger.functions.money import confirmed_amount, to_revenue_or_zero, sum_amounts
from tapledger.functions.times import utc_date
from tapledger.plans.lineage import materialize
from tapledger.plans.stacking import SOURCE_COLUMN, union_with_source
from tapledger.schemas import PROJECTION_SCHEMA, conform_to_schema, build_schema
from tapledger.sources.daily_table import DailyTable

_DATED_PROJECTION_SCHEMA = build_schema(PROJECTION_SCHEMA, purchaseDate=DateType())


class DailyProjection:
    """A table of projection rows with a non-null ``purchaseTime``, partitioned by UTC purchase date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DailyTable(spark, path, _DATED_PROJECTION_SCHEMA, "purchaseDate")

    def publish(self, projection: DataFrame) -> None:
        """Overwrite the date partitions covered by ``projection``."""
        self.table.replace(_with_purchase_date(projection))

    def rows(self) -> DataFrame:
        """Return the stored rows."""
        return self.table.rows()

    def backfill(self, projection: DataFrame) -> DataFrame:
        """Update the table to match ``projection`` without rewriting unchanged partitions.

        Atomically replaces changed partitions and removes those now empty. Returns one row per date in either
        version: row counts before and after, whether it was rewritten, and its confirmed revenue as now stored.
        """
        final = materialize(_with_purchase_date(projection))
        daily_diff = materialize(_compare_days(self.rows(), final))
        if changed_dates := self.table.days_of(daily_diff.filter("rewritten")):
            self.table.replace(
                final.filter(col("purchaseDate").cast("string").isin(changed_dates)),
                changed_dates,
            )
        return (
            union_with_source(compared=daily_diff, stored=self.rows())
            .groupBy("purchaseDate")
            .agg(
                F.max("publishedRows").alias("publishedRows"),
                count_if(col(SOURCE_COLUMN) == "stored").alias("finalRows"),
                F.max("rewritten").alias("rewritten"),
                to_revenue_or_zero(sum_amounts(confirmed_amount())).alias(
                    "finalRevenue"
                ),
            )
        )


def _with_purchase_date(projection: DataFrame) -> DataFrame:
    timestamped = conform_to_schema(projection, PROJECTION_SCHEMA).filter(
        col("purchaseTime").isNotNull()
    )
    return timestamped.withColumn("purchaseDate", utc_date("purchaseTime"))


def _compare_days(published: DataFrame, final: DataFrame) -> DataFrame:
    """Return each date's published row count and whether the two versions differ as multisets of rows."""
    return (
        union_with_source(published=published, final=final)
        .groupBy(*_DATED_PROJECTION_SCHEMA.names)
        .agg(
            *(
                count_if(col(SOURCE_COLUMN) == version).alias(version)
                for version in ("published", "final")
            )
        )
        .groupBy("purchaseDate")
        .agg(
            F.sum("published").alias("publishedRows"),
            bool_or(col("published") != col("final")).alias("rewritten"),
        )
    )
