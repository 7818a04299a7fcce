"""The main job: build the projection and both marketing reports from clickstream and ledger CSV files."""

from __future__ import annotations

from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tapledger.functions.attributes import is_attribution_event
from tapledger.jobs.csv_load import write_load_outcomes
from tapledger.operators.attribution.projection import (
    Policy,
    resolve_attribution_policy,
    folded_projection,
    purchase_projection,
)
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.operators.reports.campaigns import DEFAULT_MAX_RANK, top_campaigns
from tapledger.operators.reports.channels import top_channels
from tapledger.operators.reports.statements import top_campaigns_sql, top_channels_sql
from tapledger.plans.lineage import materialize, new_scratch_dir
from tapledger.schemas import SESSION_ATTRIBUTION_SCHEMA, quoted
from tapledger.sources import filesystem
from tapledger.sources.csv_feeds import (
    CLICKSTREAM_FEED,
    PURCHASES_FEED,
    read_records,
    validate_records,
)
from tapledger.sources.csv_reports import (
    validate_write_target,
    read_report,
    write_report,
)

# (campaign report, channel report) functions by ``form``. Both return the same values; SQL puts the rank first.
REPORT_IMPLEMENTATIONS = {
    "dataframe": (top_campaigns, top_channels),
    "sql": (top_campaigns_sql, top_channels_sql),
}


class Reports(NamedTuple):
    """The campaign and channel reports, as read back from their output directories."""

    campaigns: DataFrame
    channels: DataFrame


def build_projection(
    spark: SparkSession,
    clickstream_path: str,
    purchases_path: str,
    policy: str | Policy = "interval",
    *,
    load_path: str | None = None,
    same_header: bool = False,
    keep_extra: bool = False,
) -> DataFrame:
    """Build the purchase projection from two CSV files or directories using the given attribution policy.

    Each feed is parsed once and staged under the new directory ``load_path`` (by default a scratch directory on
    shared storage), where rejected records are kept for inspection. See ``read_records`` for ``same_header``.
    With ``keep_extra``, additional ledger columns are passed through as strings, in header order.
    """
    attribution_fn = resolve_attribution_policy(policy)
    clicks, purchases = _load_inputs(
        spark, clickstream_path, purchases_path, load_path, same_header, keep_extra
    )
    projection = purchase_projection(
        purchases, attribution_fn(clicks), keep_extra=keep_extra
    )
    return projection.select(
        *map(quoted, purchases.columns), *SESSION_ATTRIBUTION_SCHEMA.names
    )


def run_marketing_report(
    spark: SparkSession,
    clickstream_path: str,
    purchases_path: str,
    campaigns_path: str,
    channels_path: str,
    save_mode: str = "overwrite",
    *,
    policy: str | Policy = "interval",
    form: str = "dataframe",
    max_rate: int = DEFAULT_MAX_RANK,
    quoting: str = "backslash",
    load_path: str | None = None,
    same_header: bool = False,
) -> Reports:
    """Write the top campaigns and each campaign's top channel to CSV directories, from a shared projection.

    All arguments, input paths and headers are validated before anything is written. Inputs are loaded as in
    ``build_projection``. ``quoting`` controls how quotes within ids are escaped: ``backslash`` or ``doubled``.
    """
    attribution_fn = resolve_attribution_policy(policy)
    if form not in REPORT_IMPLEMENTATIONS:
        raise ValueError(
            f"unknown report form {form!r}; choose from {', '.join(REPORT_IMPLEMENTATIONS)}"
        )
    build_campaign_report, build_channel_report = REPORT_IMPLEMENTATIONS[form]
    output_paths = [campaigns_path, channels_path]
    for path in output_paths:
        validate_write_target(spark, path, save_mode, quoting)
    _validate_disjoint_paths(
        spark,
        [clickstream_path, purchases_path],
        [*output_paths, load_path] if load_path else output_paths,
    )

    clicks, purchases = _load_inputs(
        spark, clickstream_path, purchases_path, load_path, same_header
    )
    projection = materialize(folded_projection(purchases, attribution_fn(clicks)))
    reports = dict(
        zip(
            output_paths,
            (
                build_campaign_report(projection, max_rate),
                build_channel_report(projection),
            ),
        )
    )
    for path, report in reports.items():
        write_report(report, path, save_mode, quoting)
    return Reports(
        *(
            read_report(spark, path, report.schema, quoting)
            for path, report in reports.items()
        )
    )


def _validate_disjoint_paths(
    spark: SparkSession, input_paths: list[str], output_paths: list[str]
) -> None:
    """Reject output paths that overlap an input or another output, since writing could overwrite or corrupt it."""
    for output_path, other_path in (
        *combinations(output_paths, 2),
        *product(output_paths, input_paths),
    ):
        if filesystem.holds(spark, output_path, other_path) or filesystem.holds(
            spark, other_path, output_path
        ):
            raise ValueError(f"the output folder {output_path} overlaps {other_path}")


def _load_inputs(
    spark: SparkSession,
    clickstream_path: str,
    purchases_path: str,
    load_path: str | None,
    same_header: bool,
    keep_extra: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse both feeds once and stage the data needed for attribution, along with the rejected records."""
    feeds = (clickstream_path, CLICKSTREAM_FEED, False), (
        purchases_path,
        PURCHASES_FEED,
        keep_extra,
    )
    events, ledger = (
        validate_records(
            read_records(
                spark,
                path,
                feed,
                same_header=same_header,
                keep_extra=keep_extra_columns,
            ),
            feed,
        )
        for path, feed, keep_extra_columns in feeds
    )
    events_to_stage = events.filter(is_attribution_event() | isnotnull("rejection"))
    clicks = prepare_clicks(events_to_stage, keep_extra=True).drop("attributes")
    staging_path = load_path or new_scratch_dir(spark, "loaded-feeds")
    return (
        write_load_outcomes(clicks, f"{staging_path}/{CLICKSTREAM_FEED.name}").accepted,
        write_load_outcomes(ledger, f"{staging_path}/{PURCHASES_FEED.name}").accepted,
    )
