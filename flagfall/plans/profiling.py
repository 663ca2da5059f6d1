"""Jobs that profile and validate raw trip files, either all of them or those for the given ``months``."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from flagfall import schema
from flagfall.functions.calendar import format_months
from flagfall.functions.file_names import month_of_name
from flagfall.operators import profiling
from flagfall.operators.cleaning import passes, prepare_trips, filter_valid_trips
from flagfall.operators.rules import STRICT_RULE_SET
from flagfall.operators.sampling import exact_stratified_sample
from flagfall.plans.inputs import DEFAULT_YEAR, load_monthly_raw_trips
from flagfall.schema import PICKUP
from flagfall.session import cached, run_concurrently
from flagfall.sources.monthly_files import (
    find_monthly_files,
    find_missing_columns,
    read_with_file_schema,
    scan_files,
)
from flagfall.sources.tables import has_combined_raw_table, read_raw_trips

log = logging.getLogger(__name__)

FILE_CHECK_SCHEMA: schema.Schema = {
    "source_month": "string",
    "status": "string",
    "row_count": "bigint",
    "column_count": "int",
    "column_names": "string",
    "missing_columns": "string",
    "valid_rows": "bigint",
}


def check_monthly_files(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = range(1, 13),
) -> DataFrame:
    """Report each monthly file's actual columns and valid row count before cleaning, plus one row per missing month.

    ``status`` is 'ok' or the reason cleaning would fail: 'missing_file', 'missing_column' if a column without a
    default is absent, or 'unreadable' for a corrupt file or value. A failure in one file does not stop other checks.
    """

    def check_file(file_name: str) -> dict:
        row = {"source_month": month_of_name(file_name), "status": "unreadable"}
        try:
            file_df = read_with_file_schema(spark, f"{data_dir}/{file_name}")
            missing_columns = find_missing_columns(file_df)
            row |= {
                "column_count": len(file_df.columns),
                "column_names": ",".join(file_df.columns),
            }
            row |= {
                "missing_columns": ",".join(missing_columns),
                "row_count": file_df.count(),
            }
            if not set(missing_columns) <= schema.COLUMN_DEFAULTS.keys():
                return row | {"status": "missing_column"}
            (valid_count,) = (
                prepare_trips(scan_files(spark, data_dir, [file_name]))
                .select(count_if(passes()))
                .first()
            )
            return row | {"status": "ok", "valid_rows": valid_count}
        except (PySparkException, Py4JJavaError) as error:
            log.warning("Cannot read %s/%s: %s", data_dir, file_name, error)
            return row

    expected_months = format_months(year, months)
    rows = run_concurrently(
        spark, check_file, find_monthly_files(spark, data_dir, expected_months)
    )
    missing_months = set(expected_months) - {row["source_month"] for row in rows}
    rows += [
        {"source_month": month, "status": "missing_file"} for month in missing_months
    ]
    return schema.create_small_df(
        spark, sorted(rows, key=lambda row: row["source_month"]), FILE_CHECK_SCHEMA
    )


def source_file_shape(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Return each raw file's row count, actual columns, pickup time range and counts of rows outside its month."""
    file_names = (
        []
        if has_combined_raw_table(spark, data_dir)
        else find_monthly_files(spark, data_dir, months)
    )
    columns_by_file = {
        name: read_with_file_schema(spark, f"{data_dir}/{name}").columns
        for name in file_names
    }
    return profiling.profile_source_files(
        read_raw_trips(spark, data_dir, months, any_columns=True), columns_by_file
    )


def trip_preview(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    rows: int = 5,
) -> DataFrame:
    """Return a deterministic preview of the first trips in each raw file, unmodified."""
    return profiling.preview_trips(read_raw_trips(spark, data_dir, months), rows)


def null_profile(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Count nulls per monthly file and column, before and after defaults are applied."""
    return profiling.null_profile(load_monthly_raw_trips(spark, data_dir, months))


def approx_column_profile(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Return each numeric column's range and approximate distinct count per monthly file, to detect drift."""
    return profiling.column_profile(load_monthly_raw_trips(spark, data_dir, months))


def sample_valid_trips(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    fraction: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample an exact fraction of each month's trips that pass the strict rules, to plot amount over time."""
    valid_trips = filter_valid_trips(
        prepare_trips(read_raw_trips(spark, data_dir, months), STRICT_RULE_SET),
        STRICT_RULE_SET,
    )
    with cached(
        valid_trips.select("source_month", PICKUP, "total_amount")
    ) as population:
        return exact_stratified_sample(population, ["source_month"], fraction, seed)
