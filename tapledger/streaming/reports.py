"""Incrementally updated streaming reports. They use no watermark, so late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from tapledger.functions.money import (
    AMOUNT_SCHEMA,
    to_amount,
    confirmed_amount,
    to_revenue,
    to_revenue_or_zero,
    multiply_amount,
    sum_amounts,
)
from tapledger.functions.times import utc_date
from tapledger.jobs.incremental import PROJECTION_TABLES, write_projection_changes
from tapledger.jobs.ledger_table import LEDGER_TABLES, write_ledger_changes
from tapledger.operators.ledger.versions import (
    updates_to_versions,
    get_current_purchases,
    starting_rows,
)
from tapledger.operators.reports.campaigns import top_campaigns
from tapledger.operators.reports.channels import top_channels
from tapledger.operators.reports.combined import COMBINED_REPORT_SCHEMA, union_reports
from tapledger.plans.lineage import materialize
from tapledger.plans.stacking import SOURCE_COLUMN, union_with_source
from tapledger.schemas import build_schema
from tapledger.sources.change_log import WEIGHT_COLUMN, TableSpec
from tapledger.streaming.feeds import is_end_marker
from tapledger.streaming.job import ChangeLogJob

_CHANNEL_TOTALS_SCHEMA = build_schema(
    campaignId=StringType(),
    channelId=StringType(),
    isConfirmed=BooleanType(),
    purchaseRows=LongType(),
    costRows=LongType(),
    amount=AMOUNT_SCHEMA,
)
_DAILY_TOTALS_SCHEMA = build_schema(
    purchaseDate=DateType(),
    orderCount=LongType(),
    confirmedCount=LongType(),
    amount=AMOUNT_SCHEMA,
)


def _merge_totals(
    totals_df: DataFrame, deltas_df: DataFrame, *group_cols: str
) -> DataFrame:
    count_aggs = (
        F.sum(name).alias(name)
        for name in totals_df.columns
        if name not in (*group_cols, "amount")
    )
    return (
        totals_df.unionByName(deltas_df)
        .groupBy(*group_cols)
        .agg(*count_aggs, sum_amounts().alias("amount"))
    )


class StreamingMarketingReports(ChangeLogJob):
    """Maintains the top campaigns and top channels reports over all events and ledger rows processed so far.

    Each micro-batch updates the incremental projection, applies its changes to a small table of totals per campaign
    and channel, and ranks those totals. History, totals and both reports are committed atomically.
    """

    tables = {
        **PROJECTION_TABLES,
        "totals": TableSpec(_CHANNEL_TOTALS_SCHEMA),
        "reports": TableSpec(COMBINED_REPORT_SCHEMA),
    }

    def writers(
        self, events_df: DataFrame, purchases_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        combined_df = union_with_source(
            events=events_df, purchases=purchases_df
        ).filter(~is_end_marker())
        return {"main": combined_df.writeStream.foreachBatch(self._refresh)}

    def result(self) -> DataFrame:
        return self._log.rows("reports")

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._log.is_finished(batch_id):
            return
        events_df, purchases_df = (
            batch_df.filter(col(SOURCE_COLUMN) == name)
            for name in ("events", "purchases")
        )
        with self._log.batch(batch_id) as batch:
            changes_df = write_projection_changes(
                self._log, batch, events_df, purchases_df
            )
            previous_totals_df = self._log.rows("totals")
            totals_df = materialize(
                _update_channel_totals(previous_totals_df, changes_df)
            )
            batch.replace("totals", previous_totals_df, totals_df)
            batch.replace("reports", self.result(), _build_combined_report(totals_df))


def _update_channel_totals(
    previous_totals_df: DataFrame, projection_changes_df: DataFrame
) -> DataFrame:
    group_cols = ("campaignId", "channelId", "isConfirmed")
    deltas_df = projection_changes_df.select(
        *group_cols,
        col(WEIGHT_COLUMN).alias("purchaseRows"),
        when(to_revenue(to_amount()).isNotNull(), col(WEIGHT_COLUMN)).alias("costRows"),
        multiply_amount(to_amount(), col(WEIGHT_COLUMN)).alias("amount"),
    )
    return _merge_totals(previous_totals_df, deltas_df, *group_cols).filter(
        col("purchaseRows") > 0
    )


def _build_combined_report(totals_df: DataFrame) -> DataFrame:
    # Retracting every cost leaves a sum of 0, but revenue must be null for a group with no costs.
    revenue_df = totals_df.withColumn(
        "amount", when(col("costRows") > 0, col("amount"))
    )
    return union_reports(
        top_campaigns(revenue_df),
        top_channels(totals_df.withColumn("sessionRows", col("purchaseRows"))),
    )


class StreamingLedgerTotals(ChangeLogJob):
    """Merges a stream of corrections into a stored ledger and maintains daily order counts and confirmed revenue."""

    tables = {**LEDGER_TABLES, "totals": TableSpec(_DAILY_TOTALS_SCHEMA)}

    def load(self, purchases_df: DataFrame) -> None:
        """Load the initial ledger rows from delivered purchases. Call this only while the stream is stopped."""
        self._merge(starting_rows(purchases_df))

    def writers(self, updates_df: DataFrame) -> dict[str, DataStreamWriter]:
        versions_df = updates_to_versions(
            updates_df.filter(~is_end_marker("updatedAt"))
        )
        return {
            "main": versions_df.writeStream.foreachBatch(
                lambda batch_df, _batch_id: self._merge(batch_df)
            )
        }

    def result(self) -> DataFrame:
        return (
            self._log.rows("totals")
            .withColumn("revenue", to_revenue_or_zero("amount"))
            .drop("amount")
        )

    def purchases(self) -> DataFrame:
        """Return the current purchases in the stored ledger that the totals are based on."""
        return get_current_purchases(self._log.rows("versions"))

    def _merge(self, versions_df: DataFrame) -> None:
        """Upsert ledger versions and apply only the resulting changes to the totals, so replays are idempotent."""
        with self._log.batch() as batch:
            changes_df = write_ledger_changes(self._log, batch, versions_df)
            previous_totals_df = self._log.rows("totals")
            batch.replace(
                "totals",
                previous_totals_df,
                _update_daily_totals(previous_totals_df, changes_df),
            )


def _update_daily_totals(
    previous_totals_df: DataFrame, ledger_changes_df: DataFrame
) -> DataFrame:
    deltas_df = ledger_changes_df.filter(~col("isDeleted")).select(
        utc_date("purchaseTime").alias("purchaseDate"),
        col(WEIGHT_COLUMN).alias("orderCount"),
        when(col("isConfirmed"), col(WEIGHT_COLUMN))
        .otherwise(0)
        .alias("confirmedCount"),
        multiply_amount(confirmed_amount(), col(WEIGHT_COLUMN)).alias("amount"),
    )
    return _merge_totals(previous_totals_df, deltas_df, "purchaseDate").filter(
        col("orderCount") > 0
    )
