"""Command-line interface for running the full yearly pipeline or a single stage."""

import argparse
import logging
from collections.abc import Sequence

from flagfall.errors import MissingInputError
from flagfall.operators.anomalies import Z_SCORE_THRESHOLD
from flagfall.operators.series import HORIZON_DAYS
from flagfall.plans import (
    analyses,
    anomalies,
    charts,
    forecasts,
    ingest,
    kpis,
    maintenance,
    profiling,
    quality,
    scoring,
    yearly,
)
from flagfall.plans.inputs import HOLD_OUT_MONTHS, DEFAULT_YEAR, StoredTrips
from flagfall.plans.outputs import OutputFolder
from flagfall.session import build_session, tune_shuffle_partitions
from flagfall.sources.filesystem import total_bytes

MAX_DISPLAY_ROWS = 500

# Command -> (help text, whether it requires --input). The others only read earlier output.
COMMANDS = {
    "explore": (
        "describe raw files and publish their audit under the strict rules",
        True,
    ),
    "check-files": (
        "show each monthly file's real columns and valid rows, and what cleaning would stop at",
        True,
    ),
    "year": (
        "run all stages of a year, or those that are unfinished or out of date",
        True,
    ),
    "clean": ("store the clean table and the quality report", True),
    "resume-cleaning": (
        "store the clean table a few months at a time, skipping finished ones",
        True,
    ),
    "aggregate": ("publish the KPI tables from the clean table", False),
    "anomalies": ("publish the unusual hours of the hourly series", False),
    "forecast": ("publish three demand forecasts from the daily KPI table", False),
    "score": ("score the published forecasts on the hold-out months", True),
    "charts": ("publish the data behind each chart from the KPI tables", True),
    "overlay": (
        "publish the data of the chart of history, forecasts and actuals",
        False,
    ),
    "reissues": ("replace the months that were published again", True),
    "late-trips": ("merge late trips and update the daily KPI table", True),
    "refresh": (
        "apply reissues and late trips, and bring all reports of the year up to date",
        True,
    ),
    "compact": (
        "rewrite the months of the clean table that are split into small files",
        False,
    ),
    "analyse": (
        "publish the route, zone, insight and model reports from the clean table",
        True,
    ),
    "exports": ("store the trips in CSV exports and quarantine unreadable lines", True),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a short error message if an input is missing."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    spark = build_session(args.cores)
    tune_shuffle_partitions(
        spark, total_bytes(spark, getattr(args, "input", args.output))
    )
    try:
        _run_command(args, OutputFolder(spark, args.output, args.year))
    except MissingInputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flagfall", description="Cab trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name, (help_text, requires_input) in COMMANDS.items():
        command = commands[name] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        if requires_input:
            command.add_argument("--input", required=True, help="the data folder")
        command.add_argument("--output", required=True, help="the output folder")
        command.add_argument("--year", type=int, default=DEFAULT_YEAR)
        command.add_argument(
            "--cores",
            type=int,
            help="run locally on this many cores; omit under spark-submit",
        )
    commands["explore"].add_argument(
        "--months", nargs="+", metavar="yyyy-MM", help="all by default"
    )
    commands["year"].add_argument("--stop-after", choices=yearly.STAGES)
    commands["resume-cleaning"].add_argument(
        "--months-per-step", type=int, default=maintenance.MONTHS_PER_STEP
    )
    commands["anomalies"].add_argument(
        "--threshold",
        type=float,
        default=Z_SCORE_THRESHOLD,
        help="in standard deviations",
    )
    commands["forecast"].add_argument(
        "--horizon", type=int, default=HORIZON_DAYS, help="in days"
    )
    commands["score"].add_argument(
        "--months",
        type=int,
        nargs="+",
        default=HOLD_OUT_MONTHS,
        help="of the next year",
    )
    return parser


def _run_command(args: argparse.Namespace, out: OutputFolder) -> None:
    match args.command:
        case "explore":
            for job in (
                profiling.source_file_shape,
                profiling.trip_preview,
                profiling.null_profile,
            ):
                job(out.spark, args.input, args.months).show(
                    MAX_DISPLAY_ROWS, truncate=40
                )
            quality.strict_qa_summary(out.spark, args.input, args.months, out.path)
        case "check-files":
            profiling.check_monthly_files(out.spark, args.input, out.year).show(
                MAX_DISPLAY_ROWS, truncate=False
            )
        case "year":
            executed_stages = yearly.run_year(
                out.spark, out.year, args.input, out.path, args.stop_after
            )
            print(
                f"Ran {', '.join(executed_stages)}."
                if executed_stages
                else "Nothing was left to do."
            )
        case "clean":
            quality.clean_and_audit(args.input, out)
        case "resume-cleaning":
            maintenance.resume_cleaning(
                out.spark, args.input, out.year, out.path, args.months_per_step
            ).show()
        case "aggregate":
            kpis.publish_kpi_tables(out)
        case "anomalies":
            anomalies.publish_anomaly_report(out, args.threshold)
        case "forecast":
            forecasts.publish_forecasts(out, args.horizon)
        case "score":
            scoring.publish_scores(args.input, out, args.months).show()
        case "charts":
            charts.publish_chart_datasets(args.input, out)
        case "overlay":
            scoring.publish_overlay(out)
        case "reissues":
            maintenance.replace_reissued_months(
                out.spark, args.input, out.year, out.path
            )
        case "late-trips":
            maintenance.upsert_daily_kpis(out.spark, args.input, out.year, out.path)
        case "refresh":
            yearly.refresh_year_reports(out.spark, args.input, out.year, out.path)
        case "compact":
            maintenance.compact_clean_table(out.clean_table).show(MAX_DISPLAY_ROWS)
        case "analyse":
            analyses.publish_analyses(
                StoredTrips(out.clean_table.path, args.input), out
            )
        case "exports":
            ingest.parse_trip_exports(out.spark, args.input, out.path)
