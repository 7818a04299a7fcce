"""Run the marketing report job: ``python -m tapledger --help``, or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tapledger.jobs.marketing_report import REPORT_IMPLEMENTATIONS, run_marketing_report
from tapledger.operators.attribution.projection import POLICIES
from tapledger.operators.reports.campaigns import DEFAULT_MAX_RANK
from tapledger.session import build_session
from tapledger.sources.csv_reports import ESCAPE_CHARS, SAVE_MODES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and write both reports."""
    parser = argparse.ArgumentParser(
        prog="tapledger",
        description="Report the top campaigns and each campaign's top channel.",
    )
    add_argument = parser.add_argument
    add_argument(
        "--clickstream-path", required=True, help="CSV file or folder of app events"
    )
    add_argument(
        "--purchases-path", required=True, help="CSV file or folder of ledger rows"
    )
    add_argument(
        "--output-top-campaign-path",
        dest="campaigns_path",
        required=True,
        help="campaign report folder",
    )
    add_argument(
        "--output-top-channel-path",
        dest="channels_path",
        required=True,
        help="channel report folder",
    )
    add_argument(
        "--output-save-mode",
        dest="save_mode",
        type=str.lower,
        choices=SAVE_MODES,
        default="overwrite",
    )
    add_argument(
        "--quoting",
        choices=ESCAPE_CHARS,
        default="backslash",
        help="how a quote within an id is written",
    )
    add_argument(
        "--policy",
        choices=POLICIES,
        default="interval",
        help="how purchases are credited to sessions",
    )
    add_argument(
        "--report-form",
        dest="form",
        choices=REPORT_IMPLEMENTATIONS,
        default="dataframe",
    )
    add_argument(
        "--max-rate",
        type=int,
        default=DEFAULT_MAX_RANK,
        help="worst rank in the campaign report",
    )
    add_argument(
        "--load-path", help="new folder for the parsed input and the rejected records"
    )
    add_argument(
        "--same-header",
        action="store_true",
        help="all files of a feed have one header, so look at only one",
    )
    args = parser.parse_args(argv)
    run_marketing_report(build_session(), **vars(args))


if __name__ == "__main__":
    main()
