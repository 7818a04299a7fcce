"""Erase dormant users while preserving campaign metrics as anonymous aggregates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit, when
from pyspark.sql.types import LongType, StringType

from tapledger.functions.attributes import filter_by_id_presence
from tapledger.functions.filters import not_null
from tapledger.functions.money import AMOUNT_SCHEMA, to_revenue_or_zero, sum_amounts
from tapledger.operators.attribution.interval import attribute_by_interval
from tapledger.operators.attribution.projection import folded_projection
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.plans.joins import LookupTable
from tapledger.plans.stacking import SOURCE_COLUMN, union_with_source
from tapledger.schemas import (
    DELIVERED_EVENTS_SCHEMA,
    DELIVERED_PURCHASES_SCHEMA,
    conform_to_schema,
    build_schema,
)
from tapledger.sources.manifest import Manifest

_CAMPAIGN_CHANNEL_KEYS = ("campaignId", "channelId")
_TABLE_SCHEMAS = {
    "events": DELIVERED_EVENTS_SCHEMA,
    "purchases": DELIVERED_PURCHASES_SCHEMA,
    "archive": build_schema(
        campaignId=StringType(),
        channelId=StringType(),
        purchaseRows=LongType(),
        amount=AMOUNT_SCHEMA,
    ),
}


class RetainedTables:
    """The clickstream, ledger and archived aggregates, published together under ``path``.

    ``events`` and ``purchases`` are read only until the first erasure is committed, so their erased rows are never
    copied. Later erasures read the published tables, whose superseded directories must then be expired.
    """

    def __init__(self, path: str, events: DataFrame, purchases: DataFrame) -> None:
        self._manifest = Manifest(events.sparkSession, path)
        self._sources = {"events": events, "purchases": purchases}

    def table(self, name: str) -> DataFrame:
        """Return the current version of the ``events``, ``purchases`` or ``archive`` table."""
        state = self._manifest.state()
        if not state and name in self._sources:
            return conform_to_schema(self._sources[name], _TABLE_SCHEMAS[name])
        return self._manifest.read(state.get(name, []), _TABLE_SCHEMAS[name])

    def folders(self) -> list[str]:
        """Return the directories of the published tables. Any other directory may still contain erased rows."""
        return [
            self._manifest.location(folder)
            for folders in self._manifest.state().values()
            for folder in folders
        ]

    def erase_dormant(self, cutoff: datetime) -> None:
        """Erase users whose events were all received before ``cutoff``, and the purchases that only they reported.

        Rows are deleted and added to the archived aggregates in one atomic commit, so a rerun or a retry after
        a failure neither loses nor double-counts data.
        """
        events, purchases, archive = map(self.table, _TABLE_SCHEMAS)
        user_flags = (
            events.filter(not_null("userId"))
            .groupBy("userId")
            .agg((F.max("receivedAt") < cutoff).alias("gone"))
        )
        flagged_events = LookupTable(user_flags.filter("gone"), "userId").join(
            events, "left"
        )
        clicks = prepare_clicks(flagged_events, keep_extra=True)
        should_erase = isnotnull("gone")
        purchase_flags = (
            filter_by_id_presence(clicks, "purchaseId")
            .groupBy("purchaseId")
            .agg(bool_and(should_erase).alias("gone"))
        )
        tables = {
            "events": flagged_events.filter(~should_erase),
            "purchases": LookupTable(purchase_flags.filter("gone"), "purchaseId")
            .join(purchases, "left")
            .filter(~should_erase),
            "archive": _aggregate_by_campaign_channel(
                _attribute_purchases(
                    clicks.filter(should_erase), purchases
                ).unionByName(archive)
            ),
        }
        folders_by_table = {
            name: self._manifest.write(name, df.drop("gone"), lit(0))
            for name, df in tables.items()
        }
        self._manifest.commit(
            {name: list(folders.values()) for name, folders in folders_by_table.items()}
        )

    def figures(self) -> DataFrame:
        """Return archived and remaining projection row counts and confirmed revenue per campaign and channel.

        Each row also includes the total number of remaining events and ledger rows.
        """
        events, purchases, archive = map(self.table, _TABLE_SCHEMAS)
        aggregations = []
        for source in ("archived", "remaining"):
            is_from_source = col(SOURCE_COLUMN) == source
            aggregations.append(
                F.sum(when(is_from_source, col("purchaseRows")).otherwise(0)).alias(
                    f"{source}Rows"
                )
            )
            aggregations.append(
                to_revenue_or_zero(
                    sum_amounts(when(is_from_source, col("amount")))
                ).alias(f"{source}Revenue")
            )
        remaining_counts = {
            "eventsLeft": events.count(),
            "ledgerRowsLeft": purchases.count(),
        }
        return (
            union_with_source(
                archived=archive,
                remaining=_attribute_purchases(prepare_clicks(events), purchases),
            )
            .groupBy(*_CAMPAIGN_CHANNEL_KEYS)
            .agg(*aggregations)
            .withColumns(
                {
                    name: lit(count).cast("bigint")
                    for name, count in remaining_counts.items()
                }
            )
        )


def _attribute_purchases(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    projection = folded_projection(purchases, attribute_by_interval(clicks))
    return projection.select(
        *_CAMPAIGN_CHANNEL_KEYS,
        "purchaseRows",
        when(col("isConfirmed"), col("amount")).alias("amount"),
    )


def _aggregate_by_campaign_channel(attributed_df: DataFrame) -> DataFrame:
    return attributed_df.groupBy(*_CAMPAIGN_CHANNEL_KEYS).agg(
        F.sum("purchaseRows").alias("purchaseRows"), sum_amounts().alias("amount")
    )
