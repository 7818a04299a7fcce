"""An archive of report runs that can recover from a failure between the two report writes."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from tapledger.operators.attribution.projection import (
    Policy,
    resolve_attribution_policy,
    folded_projection,
)
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.operators.reports.campaigns import top_campaigns
from tapledger.operators.reports.channels import top_channels
from tapledger.operators.reports.combined import (
    CAMPAIGN_REPORT_SCHEMA,
    CHANNEL_REPORT_SCHEMA,
    union_reports,
)
from tapledger.plans.lineage import materialize
from tapledger.schemas import build_schema
from tapledger.sources import filesystem
from tapledger.sources.parquet import read_folders

_REPORTS = {
    "top_campaigns": (top_campaigns, CAMPAIGN_REPORT_SCHEMA),
    "top_channels": (top_channels, CHANNEL_REPORT_SCHEMA),
}
_COMPLETION_MARKER_DIR = "_complete"


class ReportArchive:
    """Two Parquet report directories under ``path``, each with one subdirectory per run.

    A run is marked complete only after both writes. Resubmitting an incomplete run overwrites both of its
    subdirectories from the same input, so no rows are lost or duplicated and other runs are unaffected.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: str | Policy = "interval"
    ) -> None:
        self._spark = spark
        self._path = path
        self._attribute = resolve_attribution_policy(policy)

    def is_complete(self, run_id: str) -> bool:
        """Return whether the run's completion marker exists, meaning both reports were written."""
        return filesystem.exists(
            self._spark, self._location(_COMPLETION_MARKER_DIR, run_id)
        )

    def submit(self, run_id: str, events: DataFrame, purchases: DataFrame) -> list[str]:
        """Write both reports under ``run_id`` unless that run is complete, and return the names of those written."""
        return list(self.steps(run_id, events, purchases))

    def steps(
        self, run_id: str, events: DataFrame, purchases: DataFrame
    ) -> Iterator[str]:
        """Run the steps of ``submit`` one at a time, yielding each report's name after it is written."""
        if self.is_complete(run_id):
            return
        projection = materialize(
            folded_projection(purchases, self._attribute(prepare_clicks(events)))
        )
        for name, (build_report, _) in _REPORTS.items():
            report_df = build_report(projection).withColumn("runId", lit(run_id))
            report_df.write.mode("overwrite").parquet(self._location(name, run_id))
            yield name
        filesystem.touch(self._spark, self._location(_COMPLETION_MARKER_DIR, run_id))

    def reports(self) -> DataFrame:
        """Return the union of both reports across all completed runs."""
        run_dirs = filesystem.matching_names(
            self._spark, f"{self._path}/{_COMPLETION_MARKER_DIR}"
        )
        campaigns, channels = (
            read_folders(
                self._spark,
                [f"{self._path}/{name}/{run_dir}" for run_dir in run_dirs],
                build_schema(schema, runId=StringType()),
            )
            for name, (_, schema) in _REPORTS.items()
        )
        return union_reports(campaigns, channels, "runId")

    def _location(self, subdir: str, run_id: str) -> str:
        return f"{self._path}/{subdir}/run={quote(run_id, safe='')}"
