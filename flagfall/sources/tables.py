"""Read the input tables of a data folder, each with its declared schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from flagfall import schema
from flagfall.errors import MissingInputError
from flagfall.functions.file_names import month_of_name, matches_months
from flagfall.operators.cleaning import with_source_month
from flagfall.sources import filesystem, monthly_files
from flagfall.sources.csv_reports import read_csv


def read_table(spark: SparkSession, path: str, columns: schema.Schema) -> DataFrame:
    """Read a Parquet file or folder with the given schema. Raise ``MissingInputError`` if it doesn't exist."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"There is no table at {path}.")
    return spark.read.schema(schema.to_ddl(columns)).parquet(
        filesystem.literal_path(path)
    )


def read_raw_trips(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    any_months: bool = False,
    any_columns: bool = False,
) -> DataFrame:
    """Read raw trips with ``source_file`` and ``source_month``, optionally filtered to the given months.

    The folder contains either one combined table, ``raw_trips.parquet``, or the monthly files as published.
    Each given month must have a file unless ``any_months`` is set, and each file must have all required
    columns unless ``any_columns`` is set.
    """
    required_months = [] if any_months or months is None else months
    if not has_combined_raw_table(spark, data_dir):
        file_names = monthly_files.find_monthly_files(spark, data_dir, months)
        monthly_files.require_months(
            data_dir, required_months, list(map(month_of_name, file_names))
        )
        return monthly_files.scan_files(spark, data_dir, file_names, any_columns)
    combined_df = read_table(
        spark, f"{data_dir}/raw_trips.parquet", schema.RAW_TRIPS_SCHEMA
    )
    if required_months:
        # limit(1) lets each task stop scanning at the first row that matches its month.
        existence_checks = (
            combined_df.where(matches_months([month])).select(lit(month)).limit(1)
            for month in required_months
        )
        found_months = [
            month for (month,) in reduce(DataFrame.union, existence_checks).collect()
        ]
        monthly_files.require_months(data_dir, required_months, found_months)
    return with_source_month(combined_df, months)


def has_combined_raw_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the folder stores its raw trips as one table rather than as monthly files."""
    return filesystem.exists(spark, f"{data_dir}/raw_trips.parquet")


def read_reissued_trips(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read trips from republished monthly files, versioned by ``issue_no``."""
    return with_source_month(
        read_table(
            spark, f"{data_dir}/reissued_trips.parquet", schema.REISSUED_TRIPS_SCHEMA
        ),
        months,
    )


def read_late_trips(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read late-arriving trips that were delivered outside their monthly file."""
    return with_source_month(
        read_table(spark, f"{data_dir}/late_trips.parquet", schema.LATE_TRIPS_SCHEMA),
        months,
    )


def read_trip_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip exports, where each row holds the text of one CSV file."""
    return read_table(
        spark, f"{data_dir}/trip_exports.parquet", schema.TRIP_EXPORTS_SCHEMA
    )


def read_filed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all forecast entries filed by external planners."""
    return read_table(
        spark, f"{data_dir}/filed_forecasts.parquet", schema.FILED_FORECASTS_SCHEMA
    )


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone list line by line, from ``zone_lookup.parquet`` or else a file named ``*zone_lookup.csv``.

    The CSV file has a header and then id, borough, name and service zone, in that order.
    """
    parquet_path = f"{data_dir}/zone_lookup.parquet"
    if filesystem.exists(spark, parquet_path):
        return read_table(spark, parquet_path, schema.ZONE_LOOKUP_SCHEMA)
    csv_files = [
        name
        for name in filesystem.list_names(spark, data_dir)
        if name.endswith("zone_lookup.csv")
    ]
    if len(csv_files) != 1:
        raise MissingInputError(
            f"{data_dir} needs zone_lookup.parquet or exactly one *zone_lookup.csv."
        )
    lookup_df = read_csv(
        spark, f"{data_dir}/{csv_files[0]}", schema.ZONE_SCHEMA, check_header=False
    )
    # A multiline CSV file is not splittable, so these IDs increase in file order.
    return lookup_df.select((monotonically_increasing_id() + 1).alias("line_no"), "*")
