"""Sample users with their complete histories, so attribution behaves as it does on the full dataset."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tapledger.functions.attributes import is_event_type
from tapledger.functions.hashing import hash_uniform
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.plans.joins import skew_join
from tapledger.plans.lineage import materialize
from tapledger.plans.stacking import SOURCE_COLUMN, union_with_source
from tapledger.schemas import PURCHASE
from tapledger.sources.parquet import write_and_reload


class UserSample(NamedTuple):
    """All events of the sampled users, and the ledger rows those events reference."""

    events: DataFrame
    purchases: DataFrame


def write_user_sample(
    events: DataFrame,
    purchases: DataFrame,
    path: str,
    share: float = 0.1,
    seed: int = 0,
) -> UserSample:
    """Sample each user with probability ``share`` and write the result to ``path`` as a new data directory.

    Selection depends only on the user ID and ``seed``, so it is stable across daily datasets, and a larger
    share yields a superset of the users in a smaller one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    is_sampled = col("userId").isNotNull() & (hash_uniform(seed, "userId") < share)
    sampled_events = write_and_reload(
        events.filter(is_sampled), f"{path}/clickstream.parquet"
    )
    purchase_ids = (
        _get_user_purchase_ids(sampled_events).select("purchaseId").distinct()
    )
    sampled_purchases = skew_join(purchases, purchase_ids, "purchaseId", "left_semi")
    return UserSample(
        sampled_events, write_and_reload(sampled_purchases, f"{path}/purchases.parquet")
    )


def count_sample_rows_per_user(sample: UserSample) -> DataFrame:
    """Count events and ledger rows per sampled user. A purchase counts for every user who reported it."""
    purchase_counts = sample.purchases.groupBy("purchaseId").agg(
        count("*").alias("copies")
    )
    user_purchase_counts = skew_join(
        materialize(_get_user_purchase_ids(sample.events)),
        purchase_counts,
        "purchaseId",
    )
    return (
        union_with_source(
            events=sample.events.select("userId"), ledger=user_purchase_counts
        )
        .groupBy("userId")
        .agg(
            count_if(col(SOURCE_COLUMN) == "events").alias("eventCount"),
            zeroifnull(F.sum("copies")).alias("ledgerRows"),
        )
    )


def _get_user_purchase_ids(events: DataFrame) -> DataFrame:
    return (
        prepare_clicks(events)
        .filter(is_event_type(PURCHASE))
        .select("userId", "purchaseId")
        .distinct()
    )
