"""Handle changes to published data: revised months, late-arriving trips and resubmitted forecasts."""

from collections.abc import Collection, Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    map_from_arrays,
    row_number,
    struct,
    to_date,
    try_element_at,
)

from flagfall.operators.cleaning import TRIP_DEDUP_KEYS, passes, nullify_non_finite
from flagfall.operators.kpi import MEASURES, add_pct_of_total
from flagfall.schema import PICKUP

# Relative tolerance for floating-point differences caused by summation order.
FLOAT_TOLERANCE = 1e-11


def get_latest_revisions(valid_df: DataFrame) -> dict[str, int]:
    """Return the highest ``issue_no`` with a valid trip for each source month."""
    return dict(valid_df.groupBy("source_month").agg(F.max("issue_no")).collect())


def filter_by_revision(df: DataFrame, revisions: Mapping[str, int]) -> DataFrame:
    """Keep only the rows from the given revision of each month."""
    predicates = (
        f"(source_month = '{month}' AND issue_no = {issue_no})"
        for month, issue_no in revisions.items()
    )
    return df.where(" OR ".join(predicates) or "false")


def revision_for_month(revisions: Mapping[str, int]) -> Column:
    """Look up the revision for a row's ``source_month``, returning null if there is none."""
    revision_map = map_from_arrays(
        lit(list(revisions)).cast("array<string>"), lit(list(revisions.values()))
    )
    return try_element_at(revision_map, "source_month").cast("int")


def summarize_reissue_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two sets of valid trips, returning kept, removed and added counts and revenue per pickup date.

    A corrected trip counts as one removal and one addition. Either input may contain duplicates:
    a single shuffle both deduplicates and matches the inputs.
    """
    combined_df = before_df.select(
        *TRIP_DEDUP_KEYS, lit(False).alias("is_after")
    ).unionByName(after_df.select(*TRIP_DEDUP_KEYS, lit(True).alias("is_after")))
    trips = combined_df.groupBy(*TRIP_DEDUP_KEYS).agg(
        expr("any(NOT is_after) AS was"), expr("any(is_after) AS stays")
    )
    return trips.groupBy("source_month", to_date(PICKUP).alias("date")).agg(
        expr("count_if(was AND stays) AS trips_kept"),
        expr("count_if(NOT stays) AS trips_removed"),
        expr("count_if(NOT was) AS trips_added"),
        expr("sum(if(was, total_amount, 0)) AS money_before"),
        expr("sum(if(stays, total_amount, 0)) AS money_after"),
    )


def summarize_merge(
    late_df: DataFrame, inserted_df: DataFrame, merged_df: DataFrame
) -> DataFrame:
    """Compute monthly merge metrics from the prepared late rows, the inserted trips and the merged table."""
    metrics = (
        late_df.select(
            "source_month",
            lit(1).alias("late_rows"),
            (~passes()).cast("int").alias("late_invalid"),
        )
        .unionByName(
            inserted_df.select("source_month", lit(1).alias("late_inserted")),
            allowMissingColumns=True,
        )
        .unionByName(
            merged_df.select(
                "source_month",
                lit(1).alias("rows_after"),
                col("total_amount").alias("total_money"),
            ),
            allowMissingColumns=True,
        )
    )
    monthly_totals = (
        metrics.groupBy("source_month")
        .agg(*(F.sum(name).alias(name) for name in metrics.columns[1:]))
        .fillna(0)
    )
    return monthly_totals.selectExpr(
        "source_month",
        "rows_after - late_inserted AS rows_before",
        "late_rows",
        "late_invalid",
        "late_rows - late_invalid - late_inserted AS late_repeated",
        "late_inserted",
        "rows_after",
        "total_money",
    )


def upsert_daily_kpis(
    existing_df: DataFrame, recomputed_df: DataFrame, affected_dates: Collection[date]
) -> DataFrame:
    """Upsert the recomputed KPIs for ``affected_dates``, recalculate percentages and add each day's ``row_state``.

    Affected dates with no remaining trips are deleted. Days whose measures match within tolerance are marked 'kept'.
    """
    old_df = existing_df.select("date", struct(*MEASURES).alias("old"))
    new_df = recomputed_df.select("date", struct(*MEASURES).alias("new"))
    has_changed = " OR ".join(
        f"abs(new.{name} - old.{name}) > {FLOAT_TOLERANCE} * abs(old.{name})"
        for name in MEASURES
    )
    row_state = expr(
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {has_changed} THEN 'updated' ELSE 'kept' END"
    )
    merged_df = old_df.join(new_df, "date", "full").where(
        col("new").isNotNull() | ~col("date").isin(list(affected_dates))
    )
    daily_kpis = merged_df.select(
        "date", row_state.alias("row_state"), coalesce("new", "old").alias("kpi")
    )
    return add_pct_of_total(daily_kpis.select("date", "kpi.*", "row_state")).select(
        "date", *MEASURES, "trip_pct", "money_pct", "row_state"
    )


def split_by_time(df: DataFrame, time_column: str, num_splits: int) -> list[DataFrame]:
    """Split the rows into equal intervals of ``time_column``, oldest first. The column must be non-null."""
    min_time, max_time = df.select(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        return []
    boundaries = [
        f"TIMESTAMP_NTZ '{min_time + (max_time - min_time) * i / num_splits}'"
        for i in range(num_splits)
    ]
    predicates = [
        f"{time_column} >= {start} AND {time_column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        df.where(predicate)
        for predicate in [*predicates, f"{time_column} >= {boundaries[-1]}"]
    ]


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest entry per run and forecast date, breaking ties by the highest ``entry_id``.

    Each task keeps only its latest entry per run and date before the shuffle.
    """
    recency_window = Window.partitionBy("run_id", "forecast_date").orderBy(
        desc("filed_at"), desc("entry_id")
    )
    cleaned_df = nullify_non_finite(
        forecast_log.where(col("forecast_date").isNotNull())
    )
    return (
        cleaned_df.withColumn("recency", row_number().over(recency_window))
        .where("recency = 1")
        .drop("recency")
    )
