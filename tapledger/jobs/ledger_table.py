"""A persisted ledger with one current row per purchase, updated by merging corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.ledger.versions import (
    updates_to_versions,
    get_current_purchases,
    get_latest_versions,
    starting_rows,
)
from tapledger.plans.lineage import materialize
from tapledger.schemas import PURCHASE_UPDATES_SCHEMA
from tapledger.sources.change_log import Batch, ChangeLog, TableSpec

LEDGER_TABLES = {"versions": TableSpec(PURCHASE_UPDATES_SCHEMA, "purchaseId")}


class LedgerTable:
    """The latest version of each purchase, stored as a change log under ``path``. Merges write only changed ids.

    Deletes are kept as tombstones so that an older, late-arriving update cannot restore the purchase.
    Merges are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = ChangeLog(spark, path, LEDGER_TABLES)

    def load(self, purchases: DataFrame) -> None:
        """Store the initial version of each purchase. Never overwrites a correction."""
        with self._log.batch() as batch:
            write_ledger_changes(self._log, batch, starting_rows(purchases))

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of corrections atomically."""
        with self._log.batch() as batch:
            write_ledger_changes(self._log, batch, updates_to_versions(updates))

    def compact(self) -> None:
        """Compact the small files written by earlier batches. Run periodically between merges."""
        self._log.snapshot()

    def purchases(self) -> DataFrame:
        """Return the current purchases, each with the id of the update that produced it, if any."""
        return get_current_purchases(self._log.rows("versions"))


def write_ledger_changes(
    log: ChangeLog, batch: Batch, versions: DataFrame
) -> DataFrame:
    """Upsert versions into the ``LEDGER_TABLES`` of ``log``, and return the resulting changes."""
    stored_versions = materialize(
        log.rows("versions", keys=versions.select("purchaseId"))
    )
    return batch.replace(
        "versions",
        stored_versions,
        get_latest_versions(stored_versions.unionByName(versions)),
    )
