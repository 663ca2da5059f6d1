"""Jobs that clean trips and audit the dropped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.functions.calendar import format_months
from flagfall.functions.file_names import matches_months
from flagfall.operators import audit, cleaning
from flagfall.operators.revisions import filter_by_revision
from flagfall.operators.rules import STRICT_RULE_SET
from flagfall.plans.inputs import (
    DEFAULT_YEAR,
    Source,
    load_monthly_raw_trips,
    load_year_raw_trips,
    load_clean_trips,
)
from flagfall.plans.outputs import OutputFolder
from flagfall.session import checkpoint_df
from flagfall.sources.tables import read_raw_trips, read_reissued_trips


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with defaults applied and source month, duration and speed added."""
    return cleaning.prepare_trips(read_raw_trips(spark, data_dir))


def flag_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with a pass/fail flag for each standard rule."""
    return cleaning.flag_trips(prepare_trips(spark, data_dir))


def flag_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with a pass/fail flag for each strict rule."""
    return cleaning.flag_trips(
        cleaning.prepare_trips(read_raw_trips(spark, data_dir), STRICT_RULE_SET),
        STRICT_RULE_SET,
    )


def clean_trips(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Write deduplicated valid trips by month, for the whole year or for ``months``, which must each have a file.

    A rerun overwrites these partitions, even those that no longer have clean trips. Returns the year's stored trips.
    """
    out = OutputFolder(spark, output_dir, year)
    trips = cleaning.clean_trips(
        load_year_raw_trips(spark, data_dir, year, months), by_day=True
    )
    out.clean_table.replace_months(
        trips,
        format_months(year) if months is None else format_months(year, months),
        by_day=True,
    )
    return out.clean_trips()


def qa_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each standard rule's failure rate and the dropped row count for each month of a year."""
    prepared = cleaning.prepare_trips(load_year_raw_trips(spark, data_dir, year))
    return OutputFolder(spark, output_dir, year).publish(
        "qa_summary", audit.qa_summary(prepared)
    )


def clean_and_audit(data_dir: str, out: OutputFolder) -> None:
    """Store the clean table and publish the quality report, shuffling the trips for only one of them."""
    prepared = cleaning.prepare_trips(
        load_year_raw_trips(out.spark, data_dir, out.year)
    )
    out.store_year(data_dir)
    out.publish(
        "qa_summary", audit.qa_report(audit.qa_counts(prepared, out.clean_trips()))
    )


def audit_issues_in_force(data_dir: str, out: OutputFolder) -> None:
    """Bring the quality report in line with the issue that each month is stored from. Late rows don't count."""
    current_revisions = out.clean_table.issues(format_months(out.year))
    reissue_log = out.ledger("reissued_months")
    for month in current_revisions.keys() - reissue_log.entries().keys():
        reissue_log.record(month)
    # Only months that were ever reissued can have changed. If publishing was interrupted, audit all months.
    is_published = out.has_report("qa_summary")
    months = list(reissue_log.entries()) if is_published else format_months(out.year)
    if not months:
        return
    trips = load_year_raw_trips(out.spark, data_dir, out.year).where(
        matches_months(sorted(set(months) - current_revisions.keys()))
    )
    if current_revisions:
        reissued_trips = filter_by_revision(
            read_reissued_trips(out.spark, data_dir, list(current_revisions)),
            current_revisions,
        )
        trips = trips.unionByName(reissued_trips.drop("issue_no"))
    report = audit.qa_summary(cleaning.prepare_trips(trips))
    if is_published:
        report = checkpoint_df(report)
        existing_rows = out.report("qa_summary").where(
            ~col("month").isin(months) | col("month").isin(list(current_revisions))
        )
        report = checkpoint_df(
            existing_rows.join(report, "month", "anti").unionByName(report)
        )
    out.publish("qa_summary", report)


def strict_qa_summary(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish counts and percentages of strict-rule failures for all months, or the given ``months`` (yyyy-MM)."""
    prepared = cleaning.prepare_trips(
        load_monthly_raw_trips(spark, data_dir, months), STRICT_RULE_SET
    )
    return OutputFolder(spark, output_dir).publish(
        "strict_qa_summary", audit.qa_summary_detailed(prepared, STRICT_RULE_SET)
    )


def dropped_trips(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a year's dropped trips to a quarantine table, with the rules each one failed, for traceability."""
    dropped = audit.dropped_trips(
        cleaning.prepare_trips(load_year_raw_trips(spark, data_dir, year))
    )
    rebalanced = dropped.hint("rebalance", "source_month")
    return OutputFolder(spark, output_dir, year).store(
        f"dropped_trips_{year}", rebalanced, ["source_month"]
    )


def validity_counts(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Count rows per monthly file for each combination of standard and strict validation results."""
    return audit.validity_counts(
        cleaning.prepare_trips(load_monthly_raw_trips(spark, data_dir, months))
    )


def vendor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by month, meter vendor and rule, including how many rows fail only that rule."""
    return audit.vendor_quality(
        cleaning.prepare_trips(load_monthly_raw_trips(spark, data_dir))
    )


def fare_reconciliation(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile billed totals with the sum of their charges by month and vendor. No quality rule checks this."""
    return audit.fare_reconciliation(load_clean_trips(spark, source, year))


def refund_impact(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute how much of each month's clean revenue is offset by refund rows, which cleaning drops."""
    return audit.refund_impact(
        cleaning.prepare_trips(load_year_raw_trips(spark, data_dir, year))
    )


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count otherwise valid trips dropped for being in the wrong month's file, and those missing from the correct one."""
    return audit.misfiled_trips(prepare_trips(spark, data_dir))
