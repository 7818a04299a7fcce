"""Stream-stream join of purchase events and ledger rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StringType, TimestampType

from tapledger.functions.times import period_number
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.schemas import PURCHASES_SCHEMA, build_schema
from tapledger.streaming.feeds import filter_on_time_rows
from tapledger.streaming.job import StreamJob

MATCH_TOLERANCE = timedelta(hours=1)

# Events for one purchase ID and time bucket are spread over this many salts; ledger rows are replicated to each.
SALT_BUCKETS = 4

MATCHES_SCHEMA = build_schema(
    build_schema(userId=StringType(), eventTime=TimestampType()),
    PURCHASES_SCHEMA,
    isMatched=BooleanType(),
)


class PurchaseMatching(StreamJob):
    """Left-joins on-time purchase events to on-time ledger rows on purchase ID, with a one-hour tolerance.

    Either side may arrive first. An unmatched event is emitted once no matching ledger row can still arrive.
    """

    def writers(
        self, events_df: DataFrame, purchases_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        has_purchase_id = col("purchaseId").isNotNull()
        # The join key includes a time bucket as wide as the match window, so a ledger row's window overlaps exactly
        # two buckets. An ID that is replayed for days is thus split into separate keys and spread across tasks.
        bucket_width = 2 * MATCH_TOLERANCE
        window_start = col("purchaseTime") - MATCH_TOLERANCE
        window_end = col("purchaseTime") + MATCH_TOLERANCE
        purchase_events_df = filter_on_time_rows(
            prepare_clicks(events_df, keep_extra=True), "eventTime", has_purchase_id
        ).select(
            "userId",
            "eventTime",
            "purchaseId",
            period_number("eventTime", bucket_width).alias("period"),
            (spark_partition_id() % SALT_BUCKETS).alias("lane"),
        )
        ledger_df = filter_on_time_rows(
            purchases_df, "purchaseTime", has_purchase_id
        ).select(
            col("purchaseId").alias("billedId"),
            "purchaseTime",
            "billingCost",
            "isConfirmed",
            explode(
                array(
                    period_number(window_start, bucket_width),
                    period_number(window_end, bucket_width),
                )
            ).alias("near"),
        )
        ledger_df = ledger_df.withColumn(
            "anyLane", explode(lit(list(range(SALT_BUCKETS))))
        )
        # Use null-safe equality, or Spark would infer a not-null filter that drops the ledger's end-of-feed marker.
        keys_match = col("purchaseId").eqNullSafe(col("billedId")) & (
            col("period") == col("near")
        )
        keys_match &= col("lane") == col("anyLane")
        matches_df = (
            purchase_events_df.join(
                ledger_df,
                keys_match & col("eventTime").between(window_start, window_end),
                "left",
            )
            .withColumn("isMatched", col("billedId").isNotNull())
            .select(*MATCHES_SCHEMA.names)
        )
        return {"main": self._append_to("matches", matches_df)}

    def result(self) -> DataFrame:
        return self._read("matches", MATCHES_SCHEMA)
