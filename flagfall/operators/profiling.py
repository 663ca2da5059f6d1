"""Profile raw trips: row counts, time ranges, missing values, value ranges and row previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    expr,
    inline,
    lit,
    lower,
    row_number,
    size,
    try_element_at,
    when,
)

from flagfall import schema
from flagfall.functions.calendar import month_start
from flagfall.functions.file_names import source_month
from flagfall.functions.trip import signed_speed, trip_duration
from flagfall.operators.cleaning import nullify_non_finite
from flagfall.schema import PICKUP

# 2^14 HyperLogLog registers give a standard error of 0.8%, and negligible error at low cardinality.
DISTINCT_SKETCH_BITS = 14


def null_profile(
    raw_df: DataFrame, keys: Sequence[str] = ("source_month",)
) -> DataFrame:
    """Count null, NaN and infinite values per group and column, before and after filling defaults."""
    trips = (
        nullify_non_finite(raw_df)
        .withColumn("trip_duration", trip_duration())
        .withColumn("avg_speed", signed_speed())
    )
    columns = [*schema.TRIP_SCHEMA, "trip_duration", "avg_speed"]
    profile = _aggregate_per_column(
        trips, keys, columns, {"nulls_before": "count(*) - count({0})"}
    )
    has_default = col("column_name").isin(*schema.COLUMN_DEFAULTS, "avg_speed")
    return profile.withColumn(
        "nulls_after", when(has_default, 0).otherwise(col("nulls_before"))
    )


def column_profile(
    raw_df: DataFrame, keys: Sequence[str] = ("source_month",)
) -> DataFrame:
    """Return the count, range and approximate distinct count of finite values per group and numeric column."""
    # HLL sketches don't support doubles, so hash the values first. Adding 0 normalizes -0 to 0.
    hash_expr = "if({0} IS NULL, NULL, xxhash64({0} + 0D))"
    agg_templates = {
        "known_rows": "count({0})",
        "min_value": "double(min({0}))",
        "max_value": "double(max({0}))",
        "distinct_values": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))",
    }
    return _aggregate_per_column(
        nullify_non_finite(raw_df), keys, schema.NUMERIC_COLUMNS, agg_templates
    )


def profile_source_files(
    raw_df: DataFrame, columns_by_file: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return each file's row count, columns, pickup time range and counts of pickups outside its month.

    ``columns_by_file`` maps file names to their original columns, for files normalized to a common schema on read.
    """
    columns_map = create_map(
        *(lit(part) for entry in (columns_by_file or {}).items() for part in entry)
    )
    common_columns = lit(
        [name for name in raw_df.columns if name in schema.TRIP_SCHEMA]
    )
    columns = coalesce(
        try_element_at(columns_map.cast("map<string, array<string>>"), "source_file"),
        common_columns,
    )
    pickup_months = raw_df.groupBy(
        "source_file", month_start(PICKUP).alias("pickup_month")
    ).agg(
        count("*").alias("trips"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )

    def build_count_sql(comparison: str) -> str:
        predicate = f"pickup_month {comparison} date(source_month)"
        return f"sum(if({predicate}, trips, 0)) FILTER (WHERE source_month IS NOT NULL)"

    return (
        pickup_months.withColumn("source_month", source_month())
        .groupBy("source_file", "source_month")
        .agg(
            F.sum("trips").alias("row_count"),
            size(columns).alias("column_count"),
            lower(array_join(columns, ",")).alias("column_names"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            expr(build_count_sql("<")).alias("rows_before_month"),
            expr(build_count_sql(">")).alias("rows_after_month"),
        )
    )


def preview_trips(raw_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each file's earliest trips by pickup time, breaking ties on all other columns for determinism.

    Each task applies the per-file limit before the shuffle, so no task has to receive a whole file.
    """
    pickup_window = Window.partitionBy("source_file").orderBy(
        *map(asc_nulls_last, schema.PICKUP_FIRST_COLUMNS)
    )
    ranked_df = raw_df.select(
        "source_file",
        row_number().over(pickup_window).alias("position"),
        *schema.TRIP_SCHEMA,
    )
    return ranked_df.where(col("position") <= num_rows)


def _aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_templates: Mapping[str, str],
) -> DataFrame:
    """Aggregate to one row per group and column in a single pass. In each SQL template, {0} is the column name."""

    def build_struct_sql(column: str) -> str:
        fields = ", ".join(
            f"{template.format(column)} AS {name}"
            for name, template in agg_templates.items()
        )
        return f"struct('{column}' AS column_name, {fields})"

    summaries = expr(f"array({', '.join(map(build_struct_sql, columns))})").alias(
        "summaries"
    )
    return df.groupBy(*keys).agg(summaries).select(*keys, inline("summaries"))
