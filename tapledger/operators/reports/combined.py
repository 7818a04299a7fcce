"""Both marketing reports as one table, for consumers that need them from the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, IntegerType, StringType

from tapledger.schemas import build_schema

CAMPAIGN_REPORT_SCHEMA = build_schema(
    campaignId=StringType(), revenue=DoubleType(), rate=IntegerType()
)
CHANNEL_REPORT_SCHEMA = build_schema(
    channelId=StringType(), campaignId=StringType(), channelRate=IntegerType()
)
COMBINED_REPORT_SCHEMA = build_schema(
    report=StringType(),
    campaignId=StringType(),
    channelId=StringType(),
    revenue=DoubleType(),
    rate=IntegerType(),
)


def union_reports(
    campaigns: DataFrame, channels: DataFrame, *label_cols: str
) -> DataFrame:
    """Union both reports, tagging each row's source in ``report``. The shared ``label_cols`` come first."""
    campaign_rows = campaigns.withColumn("report", lit("top_campaigns"))
    channel_rows = channels.withColumns(
        {"report": lit("top_channels"), "rate": col("channelRate")}
    )
    combined = campaign_rows.unionByName(channel_rows, allowMissingColumns=True)
    return combined.select(*label_cols, *COMBINED_REPORT_SCHEMA.names)
