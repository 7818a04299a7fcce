"""Purchase attribution and marketing analytics for an app's clickstream, on Apache Spark.

This module exports the main job and its stages. The subpackages provide additional analyses
(``operators``), persisted tables (``jobs``), streaming jobs (``streaming``) and predictive models (``models``).
"""

from tapledger.jobs.marketing_report import build_projection, run_marketing_report
from tapledger.operators.attribution.interval import attribute_by_interval
from tapledger.operators.attribution.projection import (
    folded_projection,
    purchase_projection,
)
from tapledger.operators.attribution.sequence import attribute_by_sequence
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.operators.reports.campaigns import top_campaigns
from tapledger.operators.reports.channels import top_channels
from tapledger.operators.reports.statements import job_stages, run_sql
from tapledger.operators.sessions.frames import session_frames
from tapledger.session import build_session
from tapledger.sources.csv_reports import write_report

__all__ = [
    "attribute_by_interval",
    "attribute_by_sequence",
    "build_projection",
    "build_session",
    "folded_projection",
    "job_stages",
    "prepare_clicks",
    "purchase_projection",
    "run_marketing_report",
    "run_sql",
    "session_frames",
    "top_campaigns",
    "top_channels",
    "write_report",
]
