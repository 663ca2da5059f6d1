"""Yearly pipeline from raw files to reports, with resumable stages that rerun when the clean table changes."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from flagfall.errors import MissingInputError
from flagfall.functions.calendar import format_months
from flagfall.operators import kpi
from flagfall.operators.cleaning import prepare_trips
from flagfall.plans.analyses import publish_analyses
from flagfall.plans.anomalies import publish_anomaly_report
from flagfall.plans.charts import publish_chart_datasets
from flagfall.plans.forecasts import publish_forecasts
from flagfall.plans.inputs import DEFAULT_YEAR, StoredTrips
from flagfall.plans.kpis import publish_kpi_tables
from flagfall.plans.maintenance import apply_late_trips, apply_reissues
from flagfall.plans.outputs import OutputFolder
from flagfall.plans.quality import audit_issues_in_force, clean_and_audit
from flagfall.plans.scoring import publish_overlay, publish_scores
from flagfall.sources import filesystem
from flagfall.sources.tables import read_late_trips, read_reissued_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its outputs. It reads from the data directory or from upstream outputs.

    If the clean table has changed since its last run, the stage is rerun, using ``refresh`` if defined.
    """

    run: Callable[[str, OutputFolder], object]
    outputs: Sequence[str]
    refresh: Callable[[str, OutputFolder], object] | None = None


STAGES = {
    "clean": Stage(
        clean_and_audit, ["clean_trips", "qa_summary"], audit_issues_in_force
    ),
    "aggregate": Stage(lambda _, out: publish_kpi_tables(out), kpi.TABLES),
    "anomalies": Stage(lambda _, out: publish_anomaly_report(out), ["anomaly_report"]),
    "forecast": Stage(
        lambda _, out: publish_forecasts(out), ["forecast_history", "demand_forecast"]
    ),
    "score": Stage(publish_scores, ["forecast_by_model", "model_scorecard"]),
}

# Optional stages that are kept up to date once requested. Each lists one output whose existence marks it as requested.
DOWNSTREAM_STAGES = {
    "charts": Stage(publish_chart_datasets, ["top_zones"]),
    "overlay": Stage(lambda _, out: publish_overlay(out), ["forecast_overlay"]),
    "analyse": Stage(
        lambda data_dir, out: publish_analyses(
            StoredTrips(out.clean_table.path, data_dir), out
        ),
        ["zone_concentration"],
    ),
}


def run_year(
    spark: SparkSession,
    year: int,
    data_dir: str,
    output_dir: str,
    stop_after: str | None = None,
) -> list[str]:
    """Run the incomplete or stale stages, up to and including ``stop_after``, and return their names.

    Without ``stop_after``, also refresh any previously requested ``DOWNSTREAM_STAGES`` that are stale.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"There is no stage {stop_after!r}; the stages are {', '.join(STAGES)}."
        )
    out = OutputFolder(spark, output_dir, year)
    progress_log = out.ledger("stages")
    latest_runs = _get_latest_stage_runs(out)
    run_no = progress_log.next_run_no()
    executed_stages = []
    out.clean_table.recover()
    for name, stage in STAGES.items():
        if (
            name in latest_runs
            and latest_runs[name].get("table_version", 0) == out.table_version()
        ):
            log.info(
                "Skipping stage %s of %d, which run %d finished",
                name,
                year,
                latest_runs[name]["run_no"],
            )
        else:
            log.info("Running stage %s of %d", name, year)
            (stage.refresh if name in latest_runs and stage.refresh else stage.run)(
                data_dir, out
            )
            progress_log.record(
                f"{name}.{run_no:06d}", run_no=run_no, table_version=out.table_version()
            )
            executed_stages.append(name)
        if name == stop_after:
            return executed_stages
    return executed_stages + _refresh_downstream_stages(data_dir, out)


def build_run_manifest(out: OutputFolder) -> DataFrame:
    """List each output of the completed stages with its stored row count and the run that wrote it."""
    latest_runs = _get_latest_stage_runs(out)
    if not latest_runs:
        raise MissingInputError(f"No stage of {out.year} has finished in {out.path}.")

    def build_manifest_row(output_name: str, stage: str) -> DataFrame:
        output_df = (
            out.clean_trips()
            if output_name == "clean_trips"
            else out.report(output_name)
        )
        return output_df.select(
            lit(output_name).alias("output_name"),
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            lit(latest_runs[stage]["run_no"]).alias("run_no"),
        )

    return reduce(
        DataFrame.unionByName,
        (
            build_manifest_row(name, stage)
            for stage in latest_runs
            for name in STAGES[stage].outputs
        ),
    )


def full_year_run(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
    pause_after: str = "aggregate",
) -> DataFrame:
    """Process a year in two runs, by default the trip-level stages and then the reports, and return the manifest."""
    out = OutputFolder(spark, output_dir, year)
    run_year(spark, year, data_dir, out.path, stop_after=pause_after)
    run_year(spark, year, data_dir, out.path)
    return build_run_manifest(out)


def refresh_year_reports(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the reissues and late-arriving trips in ``data_dir`` to a completed year and refresh all its reports.

    Runs the pipeline first if the year is incomplete. Returns the union of the stored KPI tables, quality and
    anomaly reports, and forecasts.
    """
    out = OutputFolder(spark, output_dir, year)
    if _get_latest_stage_runs(out).keys() < STAGES.keys():
        run_year(spark, year, data_dir, out.path)
    apply_reissues(read_reissued_trips(spark, data_dir, format_months(year)), out)
    apply_late_trips(
        prepare_trips(read_late_trips(spark, data_dir, format_months(year))), out
    )
    run_year(spark, year, data_dir, out.path)
    value_columns = [
        "trip_pct",
        "money_pct",
        "total_rows",
        "total_dropped_count",
        "anomaly_type",
        "baseline",
        "linear_reg",
    ]
    report_names = [*kpi.TABLES, "qa_summary", "anomaly_report", "demand_forecast"]
    return out.stacked_reports(
        report_names, "output_name", [*kpi.MEASURES, *value_columns]
    )


def _refresh_downstream_stages(data_dir: str, out: OutputFolder) -> list[str]:
    """Rerun the requested downstream stages, unless refreshed since the latest stage run, and return their names."""
    progress_log = out.ledger("follow_ups")
    last_run_no = out.ledger("stages").next_run_no() - 1
    if progress_log.next_run_no() > last_run_no:
        return []
    paths = {
        name: out.report_path(stage.outputs[0])
        for name, stage in DOWNSTREAM_STAGES.items()
    }
    requested_stages = [
        name for name, path in paths.items() if filesystem.exists(out.spark, path)
    ]
    for name in requested_stages:
        log.info("Bringing %s of %d up to date", name, out.year)
        DOWNSTREAM_STAGES[name].run(data_dir, out)
    progress_log.record(f"{last_run_no:06d}", run_no=last_run_no)
    return requested_stages


def _get_latest_stage_runs(out: OutputFolder) -> dict[str, dict]:
    """Return the progress log entry for the latest run of each stage."""
    entries = sorted(
        out.ledger("stages").entries().items(), key=lambda entry: entry[1]["run_no"]
    )
    return {entry_name.partition(".")[0]: details for entry_name, details in entries}
