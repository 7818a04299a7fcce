"""Attribution queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.attribution import interval, projection, sequence, transactions
from tapledger.operators.events.queries import prepare_clicks
from tapledger.plans.lineage import new_scratch_dir
from tapledger.sources.parquet import write_and_reload
from tapledger.sources.tables import read_clickstream, read_purchases


def attribute_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase event to every session of its user whose open-to-close interval contains it."""
    return interval.attribute_by_interval(prepare_clicks(spark, data_dir))


def attribute_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase event to a single session based on the order of its user's events."""
    return sequence.attribute_by_sequence(prepare_clicks(spark, data_dir))


def attribute_without_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sequence attribution, also accepting plain JSON attributes and keeping simultaneous events."""
    return sequence.attribute_without_losses(read_clickstream(spark, data_dir))


def purchase_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the ledger with each purchase's session, campaign and channel under the interval policy."""
    purchases = read_purchases(spark, data_dir)
    return projection.purchase_projection(
        purchases, attribute_by_interval(spark, data_dir)
    )


def folded_projection(
    spark: SparkSession, data_dir: str, *extra_group_cols: str
) -> DataFrame:
    """Return ``purchase_projection`` pre-aggregated for reports, also grouped by ``extra_group_cols``."""
    purchases = read_purchases(spark, data_dir)
    return projection.folded_projection(
        purchases, attribute_by_interval(spark, data_dir), *extra_group_cols
    )


def confirmed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projection rows confirmed by billing, from which all revenue metrics are computed."""
    return projection.confirmed_purchases(purchase_projection(spark, data_dir))


def user_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with an array of their attributed purchases, newest first."""
    return transactions.user_transactions(prepare_clicks(spark, data_dir))


def transaction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each buyer's attributed purchases into arrays of bounded size, newest first."""
    return transactions.build_transaction_pages(prepare_clicks(spark, data_dir))


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction arrays as a nested table, read it back and return one row per transaction."""
    nested = write_and_reload(
        transaction_pages(spark, data_dir), new_scratch_dir(spark, "transactions")
    )
    return transactions.flatten_transactions(nested)


def transactions_to_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored transactions to the ledger, preserving the ledger's extra columns."""
    purchases = read_purchases(spark, data_dir)
    return projection.purchase_projection(
        purchases, flatten_transactions(spark, data_dir), keep_extra=True
    )
