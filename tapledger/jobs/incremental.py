"""Incrementally maintain the purchase projection under the interval policy across many small batches.

Late data is always accepted. A late session boundary can renumber all of a user's later frames, so each batch
recomputes the affected users, starting from the last boundary before each user's earliest new event. The small
``tails`` table holds all the state needed for in-order events. The event history is read only for users with
late events, and only from those users' partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, max_by, when
from pyspark.sql.types import StringType

from tapledger.functions.attributes import is_session_boundary
from tapledger.functions.filters import not_null
from tapledger.operators.attribution.interval import (
    attribute_by_interval,
    filter_interval_events,
)
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.plans.joins import LookupTable
from tapledger.plans.lineage import materialize
from tapledger.schemas import (
    APP_CLOSE,
    NARROW_CLICKS_SCHEMA,
    SESSION_ATTRIBUTION_SCHEMA,
    PROJECTION_SCHEMA,
    PURCHASES_SCHEMA,
    conform_to_schema,
    build_schema,
)
from tapledger.sources.change_log import (
    WEIGHT_COLUMN,
    Batch,
    ChangeLog,
    TableSpec,
    expand_by_weight,
    as_inserts,
    consolidate_changes,
    as_retractions,
)

PROJECTION_TABLES = {
    "events": TableSpec(NARROW_CLICKS_SCHEMA, "userId"),
    "tails": TableSpec(NARROW_CLICKS_SCHEMA, "userId"),
    "ledger": TableSpec(PURCHASES_SCHEMA, "purchaseId"),
    "attributions": TableSpec(
        build_schema(SESSION_ATTRIBUTION_SCHEMA, purchaseId=StringType()), "purchaseId"
    ),
    "projection": TableSpec(PROJECTION_SCHEMA),
}


class IncrementalProjection:
    """The projection and its supporting history, stored as a change log under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = ChangeLog(spark, path, PROJECTION_TABLES)

    def apply(
        self, batch_id: int | str, events: DataFrame, purchases: DataFrame
    ) -> None:
        """Apply a batch of raw events and ledger rows, unless ``batch_id`` is already committed.

        After a failure, retry the same batch. Until then, readers see the previous state of the projection.
        """
        if not self._log.is_finished(batch_id):
            with self._log.batch(batch_id) as batch:
                write_projection_changes(self._log, batch, events, purchases)

    def compact(self) -> None:
        """Compact the small files written by earlier batches. Run periodically between batches."""
        self._log.snapshot()

    def projection(self) -> DataFrame:
        """Return the projection over all committed batches."""
        return self._log.rows("projection")


def write_projection_changes(
    log: ChangeLog, batch: Batch, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Write one batch to the ``PROJECTION_TABLES`` of ``log``, and return its changes to the projection."""
    new_events = batch.write(
        "events", as_inserts(filter_interval_events(prepare_clicks(events)))
    )
    new_ledger = batch.write(
        "ledger", as_inserts(conform_to_schema(purchases, PURCHASES_SCHEMA))
    )
    attribution_changes = batch.write(
        "attributions", _recompute_user_attributions(log, batch, new_events)
    )
    ledger = log.changes(
        "ledger", attribution_changes.select("purchaseId")
    ).unionByName(new_ledger)
    old_attributions = log.changes("attributions", new_ledger.select("purchaseId"))
    return batch.write(
        "projection",
        consolidate_changes(
            _join_ledger_attributions(ledger, attribution_changes).unionByName(
                _join_ledger_attributions(new_ledger, old_attributions)
            )
        ),
    )


def _recompute_user_attributions(
    log: ChangeLog, batch: Batch, new_events: DataFrame
) -> DataFrame:
    """Update ``tails`` for the affected users and return the changes to their attributions."""
    # An odd number of null-timestamp boundaries renumbers the whole history, signalled by a null ``since``.
    preserves_parity = count_if(isnull("eventTime")) % 2 == 0
    affected_users = new_events.groupBy("userId").agg(
        when(preserves_parity, F.min("eventTime")).alias("since")
    )
    tails = materialize(
        consolidate_changes(log.changes("tails", new_events.select("userId")))
    )
    latest_boundaries = tails.groupBy("userId").agg(
        F.max(when(is_session_boundary(), col("eventTime"))).alias("reached")
    )
    is_late = not_null("reached") & (isnull("since") | (col("since") <= col("reached")))
    late_users = LookupTable(
        affected_users.join(latest_boundaries, "userId")
        .filter(is_late)
        .drop("reached"),
        "userId",
    )

    old_state = tails
    if not late_users.is_empty:
        history = materialize(
            late_users.join(log.changes("events", late_users.table.select("userId")))
        )
        is_earlier = not_null("since") & (
            isnull("eventTime") | (col("eventTime") < col("since"))
        )
        old_state = materialize(
            tails.join(late_users.table, "userId", "anti").unionByName(
                _trim_settled_history(history, is_earlier)
            )
        )
    new_state = old_state.unionByName(new_events)
    batch.write(
        "tails",
        consolidate_changes(
            _trim_settled_history(new_state, lit(True)).unionByName(
                as_retractions(tails)
            )
        ),
    )
    return consolidate_changes(
        _compute_attributions(new_state).unionByName(
            as_retractions(_compute_attributions(old_state))
        )
    )


def _trim_settled_history(history: DataFrame, is_settled: Column) -> DataFrame:
    """Keep each user's events at or after their last settled boundary's timestamp, preserving boundary parity.

    Frames that start earlier have ended by then and cannot change. Only the parity of their boundary count
    matters, so an odd count is replaced by one placeholder close event with a null timestamp, which sorts first.
    """
    boundary_counts = (
        history.filter(is_session_boundary() & is_settled)
        .groupBy("userId", "eventTime")
        .agg(F.sum(WEIGHT_COLUMN).alias("n"))
    )
    is_odd = (F.sum("n") - max_by("n", "eventTime")) % 2 == 1
    cutoffs = LookupTable(
        boundary_counts.groupBy("userId").agg(
            F.max("eventTime").alias("anchor"), is_odd.alias("odd")
        ),
        "userId",
    )
    recent_events = cutoffs.join(history, "left").filter(
        isnull("anchor") | (col("eventTime") >= col("anchor"))
    )
    placeholders = as_inserts(
        cutoffs.table.filter("odd").select("userId", lit(APP_CLOSE).alias("eventType"))
    )
    return recent_events.select(*NARROW_CLICKS_SCHEMA.names, WEIGHT_COLUMN).unionByName(
        placeholders, allowMissingColumns=True
    )


def _compute_attributions(events: DataFrame) -> DataFrame:
    attributions = attribute_by_interval(expand_by_weight(events)).filter(
        not_null("purchaseId")
    )
    return as_inserts(
        attributions.select(*SESSION_ATTRIBUTION_SCHEMA.names, "purchaseId")
    )


def _join_ledger_attributions(ledger: DataFrame, attributions: DataFrame) -> DataFrame:
    joined = (
        consolidate_changes(ledger)
        .withColumnRenamed(WEIGHT_COLUMN, "copies")
        .join(consolidate_changes(attributions), "purchaseId")
    )
    return joined.select(
        *PROJECTION_SCHEMA.names,
        (col("copies") * col(WEIGHT_COLUMN)).alias(WEIGHT_COLUMN),
    )
