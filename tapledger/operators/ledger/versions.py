"""Purchase versioning: the initial ledger row followed by each update.

Both use ``PURCHASE_UPDATES_SCHEMA``. An initial version is identified by its null ``updateId``, and its
``updatedAt`` is the time it was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, struct, when

from tapledger.functions.ordering import first_per_group
from tapledger.plans.running import Lead, Lag, RunningCount
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import (
    DELIVERED_PURCHASES_SCHEMA,
    PURCHASE_UPDATES_SCHEMA,
    PURCHASES_SCHEMA,
    conform_to_schema,
)

VALUE_COLUMNS = ("purchaseTime", "billingCost", "isConfirmed")


def starting_rows(purchases: DataFrame) -> DataFrame:
    """Deduplicate the raw ledger by purchase id, keeping the last received row as the initial version.

    Ties are broken by preferring confirmed rows, then the highest cost, then the latest billing time.
    """
    purchases_with_id = conform_to_schema(purchases, DELIVERED_PURCHASES_SCHEMA).filter(
        col("purchaseId").isNotNull()
    )
    precedence = [
        desc(name)
        for name in ("receivedAt", "isConfirmed", "billingCost", "purchaseTime")
    ]
    return first_per_group(purchases_with_id, ["purchaseId"], precedence).select(
        *PURCHASES_SCHEMA.names,
        lit(False).alias("isDeleted"),
        col("receivedAt").alias("updatedAt"),
        lit(None).cast("bigint").alias("updateId"),
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert raw updates to versions, setting the value columns of deletions to null."""
    value_exprs = {name: when(~col("isDeleted"), col(name)) for name in VALUE_COLUMNS}
    return conform_to_schema(updates, PURCHASE_UPDATES_SCHEMA).withColumns(value_exprs)


def union_versions(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial versions with all updates."""
    return starting_rows(purchases).unionByName(updates_to_versions(updates))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each id, which may be a deletion. Any update supersedes the initial version."""
    newest_first = [isnull("updateId"), desc("updatedAt"), desc("updateId")]
    return first_per_group(versions, ["purchaseId"], newest_first)


def get_current_purchases(latest_versions: DataFrame) -> DataFrame:
    """Return the current values and ``updateId`` of non-deleted purchases from ``get_latest_versions`` output."""
    return latest_versions.filter(~col("isDeleted")).select(
        *PURCHASES_SCHEMA.names, "updateId"
    )


def purchase_history(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each purchase with its validity interval (SCD Type 2), including deletions.

    No-op updates, such as resent duplicates, do not create a new version.
    """
    state = struct(*VALUE_COLUMNS, "isDeleted")
    oldest_first = [isnotnull("updateId"), "updatedAt", "updateId"]

    def build_history(df: DataFrame, scan: Scan) -> DataFrame:
        changes = scan(df, oldest_first, before=Lag(state)).filter(
            ~state.eqNullSafe(col("before"))
        )
        return scan(
            changes,
            oldest_first,
            versionNo=RunningCount(),
            validTo=Lead(col("updatedAt")),
        )

    versions = union_versions(purchases, updates)
    return scan_by_key(
        versions, "purchaseId", build_history, time=None, sized_by=updates
    ).select(
        "purchaseId",
        col("versionNo").cast("int"),
        *VALUE_COLUMNS,
        "isDeleted",
        col("updatedAt").alias("validFrom"),
        "validTo",
    )
