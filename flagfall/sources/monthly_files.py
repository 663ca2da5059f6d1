"""Read monthly Parquet files with schema drift: column names, types and presence vary between files."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, to_timestamp_ntz

from flagfall import schema
from flagfall.errors import MissingInputError
from flagfall.functions.calendar import format_months
from flagfall.functions.file_names import month_of_name
from flagfall.functions.reuse import pushdown_barrier
from flagfall.operators.cleaning import nullify_non_finite
from flagfall.session import run_concurrently
from flagfall.sources import filesystem


def find_monthly_files(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None
) -> list[str]:
    """List the names of a folder's monthly files, optionally filtered to the given months."""
    month_by_file = {
        name: month_of_name(name) for name in filesystem.list_names(spark, folder)
    }
    return [
        name
        for name, month in month_by_file.items()
        if month and (months is None or month in months)
    ]


def require_months(
    folder: str, required_months: Sequence[str], found_months: Collection[str]
) -> None:
    """Raise ``MissingInputError`` listing any required months that were not found."""
    missing = sorted(set(required_months) - set(found_months))
    if missing:
        raise MissingInputError(f"{folder} has no trip file for {', '.join(missing)}.")


def scan_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Read a year's available months with ``scan_months``. At least one month must have a file."""
    return scan_months(
        spark,
        folder,
        list(
            map(month_of_name, find_monthly_files(spark, folder, format_months(year)))
        ),
    )


def scan_months(spark: SparkSession, folder: str, months: Sequence[str]) -> DataFrame:
    """Read the given months' trips, replacing NaN and infinities with null. Each month must have a file."""
    file_names = find_monthly_files(spark, folder, months)
    require_months(folder, months, list(map(month_of_name, file_names)))
    return nullify_non_finite(scan_files(spark, folder, file_names))


def scan_files(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str],
    any_columns: bool = False,
) -> DataFrame:
    """Read the given files' trip columns plus ``source_file`` and ``source_month``, without deduplicating.

    The Parquet reader can't read a column as integers from one file and as doubles from the next, so each
    file is read with its own schema and then conformed to the declared one. The file name is a literal
    in the plan, so a downstream filter on the name or month prunes that file's scan entirely.

    A file missing a column that has no default would yield no valid trips. This raises an error naming
    the file and the column, unless ``any_columns`` is set.
    """
    if not file_names:
        raise MissingInputError(
            f"{folder} has no trip files named *_yyyy-MM.parquet for the wanted months."
        )
    return scan_paths(spark, [f"{folder}/{name}" for name in file_names], any_columns)


def scan_paths(
    spark: SparkSession, paths: Sequence[str], any_columns: bool = False
) -> DataFrame:
    """Read one or more files by full path, with the same behaviour as ``scan_files``."""

    def scan_file(path: str) -> DataFrame:
        file_name = path.rpartition("/")[2]
        raw_df = read_with_file_schema(spark, path)
        missing_required = [
            column
            for column in find_missing_columns(raw_df)
            if column not in schema.COLUMN_DEFAULTS
        ]
        if missing_required and not any_columns:
            raise MissingInputError(
                f"{path} has no column {', '.join(missing_required)}."
            )
        month = lit(month_of_name(file_name)).cast("string")
        return conform_to_schema(raw_df).select(
            lit(file_name).alias("source_file"), month.alias("source_month"), "*"
        )

    return reduce(DataFrame.union, run_concurrently(spark, scan_file, paths))


def read_with_file_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file using its own schema."""
    return spark.read.parquet(filesystem.literal_path(path))


def find_missing_columns(trips: DataFrame) -> list[str]:
    """Return the trip columns missing from ``trips`` in schema order, matching names case-insensitively."""
    existing_columns = {name.lower() for name in trips.columns}
    return [name for name in schema.TRIP_SCHEMA if name not in existing_columns]


def conform_to_schema(trips: DataFrame, time_format: str | None = None) -> DataFrame:
    """Select and cast exactly the declared trip columns, matching names case-insensitively.

    Missing columns are filled with null. String timestamps are parsed with ``time_format``, or as ISO by
    default. A fractional value in an integer column or an unparseable string fails the job instead of being coerced.
    """
    trips = trips.toDF(*(name.lower() for name in trips.columns))
    source_types = dict(trips.dtypes)
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.TRIP_SCHEMA.items()
        if name not in source_types
    }
    mismatched_columns = [
        name
        for name, dtype in schema.TRIP_SCHEMA.items()
        if source_types.get(name, dtype) != dtype
    ]
    if mismatched_columns:
        converted = (
            _cast_column(name, source_types[name], time_format).alias(name)
            for name in mismatched_columns
        )
        unchanged = (
            name
            for name, dtype in schema.TRIP_SCHEMA.items()
            if source_types.get(name) == dtype
        )
        trips = trips.select(*unchanged, pushdown_barrier(*converted))
    return trips.withColumns(null_columns).select(*schema.TRIP_SCHEMA)


def _cast_column(name: str, source_type: str, time_format: str | None) -> Column:
    """Cast a column to its declared type, failing at execution time on values that can't be cast safely."""
    target_type = schema.TRIP_SCHEMA[name]
    if target_type == "timestamp_ntz" and source_type == "string" and time_format:
        converted = to_timestamp_ntz(name, lit(time_format))
    elif target_type in schema.INTEGER_TYPES:
        numeric_sql = f"try_cast({name} AS double)" if source_type == "string" else name
        converted = expr(
            f"if({numeric_sql} = try_cast({numeric_sql} AS {target_type}), try_cast({numeric_sql} AS {target_type}), NULL)"
        )
    else:
        converted = expr(f"try_cast({name} AS {target_type})")
    has_value_sql = (
        f"abs({name}) < double('inf')"
        if source_type in ("float", "double")
        else f"{name} IS NOT NULL"
    )
    raise_error_sql = f"raise_error('{name} holds ' || {name} || ', which is not a valid {target_type}.')"
    return coalesce(converted, expr(f"if({has_value_sql}, {raise_error_sql}, NULL)"))
