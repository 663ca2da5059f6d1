"""Idempotent maintenance jobs that keep stored tables consistent after interrupted runs or source data changes."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from flagfall.functions.calendar import format_months
from flagfall.functions.file_names import matches_months
from flagfall.operators import kpi, revisions
from flagfall.operators.cleaning import (
    clean_trips,
    dedupe_trips,
    prepare_trips,
    filter_valid_trips,
)
from flagfall.plans.inputs import DEFAULT_YEAR, load_year_raw_trips
from flagfall.plans.outputs import OutputFolder
from flagfall.schema import create_small_df
from flagfall.session import cached, checkpoint_df
from flagfall.sources.clean_table import TARGET_FILE_BYTES, CleanTable
from flagfall.sources.forecast_table import ForecastTable
from flagfall.sources.tables import (
    read_filed_forecasts,
    read_late_trips,
    read_reissued_trips,
)

log = logging.getLogger(__name__)

FIRST_REVISION = 1
MONTHS_PER_STEP = 6


def resume_cleaning(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
    months_per_step: int = MONTHS_PER_STEP,
) -> DataFrame:
    """Clean the year's months not yet completed in ``output_dir`` and return a summary of all completed months."""
    out = OutputFolder(spark, output_dir, year)
    clean_unfinished_months(
        load_year_raw_trips(spark, data_dir, year), out, months_per_step
    )
    return cleaning_progress(out)


def clean_unfinished_months(
    raw_trips: DataFrame, out: OutputFolder, months_per_step: int = MONTHS_PER_STEP
) -> None:
    """Clean the months missing from the progress log, overwriting any partial output from an interrupted run.

    Months are committed and logged in batches of ``months_per_step``, so an interruption loses at most one batch.
    """
    progress_log = out.ledger("cleaned_months")
    completed_months = progress_log.entries()
    run_no = progress_log.next_run_no()
    pending_trips = raw_trips.where(
        matches_months(
            [
                month
                for month in format_months(out.year)
                if month not in completed_months
            ]
        )
    )
    raw_counts = dict(sorted(pending_trips.groupBy("source_month").count().collect()))
    for start in range(0, len(raw_counts), months_per_step):
        months = list(raw_counts)[start : start + months_per_step]
        log.info("Cleaning %s", ", ".join(months))
        out.clean_table.replace_months(
            clean_trips(raw_trips.where(matches_months(months))), months
        )
        for month in months:
            progress_log.record(month, run_no=run_no, raw_rows=raw_counts[month])


def cleaning_progress(out: OutputFolder) -> DataFrame:
    """Return the raw and clean row counts, revenue and run number for each completed month."""
    entries = out.ledger("cleaned_months").table(
        "source_month", {"raw_rows": "bigint", "run_no": "int"}
    )
    monthly_kpis = kpi.aggregate_kpis(
        out.clean_trips(), ["source_month"], ["trips", "total_money"]
    )
    progress = entries.join(monthly_kpis, "source_month", "left").fillna(0)
    return progress.select(
        "source_month",
        "raw_rows",
        col("trips").alias("clean_rows"),
        "total_money",
        "run_no",
    )


def apply_reissues(reissued_trips: DataFrame, out: OutputFolder) -> None:
    """Overwrite each month with its latest revision that has valid trips, unless that or a newer one is stored.

    The month's late-arriving trips are preserved, including those that duplicated rows found only in the old revision.
    """
    valid_trips = filter_valid_trips(prepare_trips(reissued_trips, keep=["issue_no"]))
    latest_revisions = revisions.get_latest_revisions(valid_trips)
    current = out.clean_table.issues(list(latest_revisions))
    updates = {
        month: rev
        for month, rev in latest_revisions.items()
        if month not in current or rev > current[month]
    }
    if updates:
        log.info("Replacing months by these issues: %s", updates)
        late_trips = out.late_table.read(updates).withColumn(
            "issue_no", revisions.revision_for_month(updates)
        )
        trips = dedupe_trips(
            revisions.filter_by_revision(valid_trips, updates).unionByName(late_trips),
            within=["issue_no"],
        )
        out.clean_table.replace_months(trips, updates)


def apply_late_trips(late_trips: DataFrame, out: OutputFolder) -> DataFrame:
    """Save the valid rows of prepared ``late_trips`` for future reissues, merge them, and return the inserted trips."""
    with cached(filter_valid_trips(late_trips)) as valid_trips:
        out.late_table.insert_new(valid_trips, load_id=uuid4().hex)
        return out.clean_table.insert_new(valid_trips, load_id=uuid4().hex)


def replace_reissued_months(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite reissued months and return the resulting revision, trip count and revenue for each date."""
    out = _ensure_clean_table(spark, data_dir, year, output_dir)
    apply_reissues(read_reissued_trips(spark, data_dir, format_months(year)), out)
    daily_kpis = kpi.aggregate_kpis(
        out.clean_trips(), ["date", "source_month"], ["trips", "total_money"]
    )
    revision = coalesce(
        revisions.revision_for_month(out.clean_table.issues(format_months(year))),
        lit(FIRST_REVISION),
    )
    return daily_kpis.select(
        "date", "source_month", revision.alias("issue_no"), "trips", "total_money"
    )


def reissue_changes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the daily changes that applying the reissued months would cause, without writing anything."""
    valid_trips = filter_valid_trips(
        prepare_trips(
            read_reissued_trips(spark, data_dir, format_months(year)), keep=["issue_no"]
        )
    )
    latest = revisions.get_latest_revisions(valid_trips)
    original_trips = filter_valid_trips(
        prepare_trips(
            load_year_raw_trips(spark, data_dir, year).where(
                matches_months(list(latest))
            )
        )
    )
    changes = revisions.summarize_reissue_changes(
        original_trips, revisions.filter_by_revision(valid_trips, latest)
    )
    metric_columns = changes.drop("source_month", "date").columns
    return changes.select(
        "date", revisions.revision_for_month(latest).alias("issue_no"), *metric_columns
    )


def merge_late_trips(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert valid late-arriving trips missing from the clean table and return merge statistics per month."""
    out = _ensure_clean_table(spark, data_dir, year, output_dir)
    late_trips = prepare_trips(read_late_trips(spark, data_dir, format_months(year)))
    inserted_trips = apply_late_trips(late_trips, out)
    return revisions.summarize_merge(late_trips, inserted_trips, out.clean_trips())


def upsert_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge late-arriving trips, refresh the published daily KPI table, and return it with each row's upsert state."""
    out = _ensure_clean_table(spark, data_dir, year, output_dir)
    if not out.has_report("kpi_daily"):
        out.publish("kpi_daily", kpi.kpi_daily(out.clean_trips()), out.table_version())
    apply_late_trips(
        prepare_trips(read_late_trips(spark, data_dir, format_months(year))), out
    )
    return refresh_daily_kpis(out)


def refresh_daily_kpis(out: OutputFolder) -> DataFrame:
    """Recompute and upsert KPIs for the days modified in the clean table since the daily KPI table was built.

    This also picks up reissues, and merges from runs that were interrupted before the upsert.
    """
    version = out.table_version()
    changed_days = out.clean_table.changes.days_since(
        out.report_version("kpi_daily"), out.year
    )
    recomputed = kpi.aggregate_kpis(out.clean_table.read_days(changed_days), ["date"])
    upserted = checkpoint_df(
        revisions.upsert_daily_kpis(out.report("kpi_daily"), recomputed, changed_days)
    )
    out.publish("kpi_daily", upserted, version)
    return upserted


def compact_clean_table(
    table: CleanTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files left by incremental loads and return trip and file statistics per month."""
    table.recover()
    files_before = table.files()
    compacted_months = table.compact(target_bytes)
    stats_schema = {
        "source_month": "string",
        **dict.fromkeys(["files_before", "files_after", "bytes_after"], "bigint"),
    }
    file_stats = [
        dict(
            zip(
                stats_schema,
                [month, len(files_before[month]), len(files), sum(files.values())],
            )
        )
        for month, files in table.files().items()
    ]
    monthly_kpis = kpi.aggregate_kpis(
        table.read(), ["source_month"], ["trips", "total_money"]
    )
    summary = monthly_kpis.join(
        create_small_df(table.spark, file_stats, stats_schema), "source_month"
    )
    return summary.withColumn("rewritten", col("source_month").isin(compacted_months))


def upsert_filed_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the filed forecast log into the current forecasts table and return that table.

    The log is split into ``deliveries`` batches of equal time span, committed one at a time, oldest first.
    """
    table = ForecastTable(
        spark, OutputFolder(spark, output_dir).table_path("current_forecasts")
    )
    for batch in revisions.split_by_time(
        read_filed_forecasts(spark, data_dir), "filed_at", deliveries
    ):
        table.upsert(batch)
    return table.read()


def _ensure_clean_table(
    spark: SparkSession, data_dir: str, year: int, output_dir: str | None
) -> OutputFolder:
    """Return the output folder, first populating its clean table if it has no trips for the year."""
    out = OutputFolder(spark, output_dir, year)
    out.clean_table.recover()
    if not out.has_clean_trips():
        out.store_year(data_dir)
    return out
