"""Detect anomalous hours by comparing each with the same weekday and hour in other weeks.

The input is an hourly time series as produced by ``kpi_hourly_timeseries``. ``keys`` lists the
columns that identify each series. A slot is a (series, weekday, hour) group with one row per
week, so window and array sizes do not grow with the number of trips.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    expr,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from flagfall.functions.numeric import has_variation
from flagfall.functions.reuse import bind
from flagfall.functions.trip import revenue_per_mile
from flagfall.operators.joins import null_safe_join
from flagfall.schema import Schema

Z_SCORE_THRESHOLD = 3.0
# Scores within this tolerance of the threshold are treated as equal to it and are not flagged.
SCORE_TOLERANCE = 1e-9

HIGH_DEMAND = "High Demand"
LOW_DEMAND = "Low Demand"
TRAFFIC_JAM = "Traffic Jam"
HIGH_PRICE = "High Price"
NORMAL = "Normal"

# Maps each z-score column to its source measure.
Z_SCORE_MEASURES = {
    "z_trips": "trips",
    "z_speed": "speed_mean",
    "z_rev_mile": "revenue_per_mile",
}

SLOT_KEYS = ("dow", "hour")
REPORT_SCHEMA: Schema = {
    "date": "date",
    "dow": "int",
    "hour": "int",
    "trips": "bigint",
    "speed_mean": "double",
    "revenue_per_mile": "double",
    **dict.fromkeys(Z_SCORE_MEASURES, "double"),
    "anomaly_type": "string",
}


def seasonal_zscores(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each hour's z-scores against all rows in its slot, including itself. Zero-variance slots score 0."""
    slot_window = Window.partitionBy(*keys, *SLOT_KEYS)
    return _compute_zscores(
        _select_measures(series, keys).select(
            "*", *_baseline_columns(lambda agg_expr: agg_expr.over(slot_window))
        ),
        keys,
    )


def seasonal_baselines(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each measure's mean and sample standard deviation per slot. Zero-variance slots get a null deviation."""
    return (
        _select_measures(series, keys)
        .groupBy(*keys, *SLOT_KEYS)
        .agg(*_baseline_columns(lambda agg_expr: agg_expr))
    )


def zscores_against_baselines(
    series: DataFrame, baselines: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute z-scores against ``seasonal_baselines`` from another period. Zero-variance or unmatched slots score 0."""
    return _compute_zscores(
        null_safe_join(
            _select_measures(series, keys), baselines, [*keys, *SLOT_KEYS], "left"
        ),
        keys,
    )


def label_anomalies(
    scored: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Add a flag for each anomaly check and an ``anomaly_type`` label. High speeds and low prices are not flagged."""
    cutoff = threshold + SCORE_TOLERANCE
    volume_flag = F.abs("z_trips") > cutoff
    congestion_flag = col("z_speed") < -cutoff
    price_flag = col("z_rev_mile") > cutoff
    labels = concat_ws(
        ", ",
        when(volume_flag, demand_direction()),
        when(congestion_flag, TRAFFIC_JAM),
        when(price_flag, HIGH_PRICE),
    )
    return scored.withColumns(
        {
            "anomaly_volume": volume_flag,
            "anomaly_congestion": congestion_flag,
            "anomaly_price": price_flag,
            "anomaly_type": when(
                volume_flag | congestion_flag | price_flag, labels
            ).otherwise(NORMAL),
        }
    )


def filter_anomalous_hours(
    scored: DataFrame, threshold: float = Z_SCORE_THRESHOLD, keys: Sequence[str] = ()
) -> DataFrame:
    """Label the scored hours and return only the anomalous ones."""
    return (
        label_anomalies(scored, threshold)
        .where(col("anomaly_type") != NORMAL)
        .select(*keys, *REPORT_SCHEMA)
    )


def anomaly_report(
    series: DataFrame, threshold: float = Z_SCORE_THRESHOLD, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the hours with anomalous demand, slow traffic or high revenue per mile."""
    return filter_anomalous_hours(seasonal_zscores(series, keys), threshold, keys)


def demand_direction() -> Column:
    """Return the high or low demand label based on the sign of ``z_trips``."""
    return when(col("z_trips") > 0, HIGH_DEMAND).otherwise(LOW_DEMAND)


def clipped_volume_anomalies(
    series: DataFrame, threshold: float = Z_SCORE_THRESHOLD, keys: Sequence[str] = ()
) -> DataFrame:
    """Detect demand anomalies by iterative sigma clipping: remove outliers and rescore until none remain.

    An extreme outlier inflates its slot's standard deviation and masks smaller ones. Slots are independent, so each
    is iterated to convergence within one row, and the job needs a single shuffle regardless of the number of passes.
    """
    hours = sort_array(
        collect_list(struct("date", col("trips").cast("bigint").alias("trips")))
    )
    slots = series.groupBy(*keys, weekday("date").alias("dow"), "hour").agg(
        hours.alias("hours")
    )
    empty_flagged = array().cast(
        "array<struct<date: date, trips: bigint, round_no: int, z_trips: double>>"
    )
    initial_state = struct(
        col("hours").alias("left"),
        empty_flagged.alias("flagged"),
        lit(False).alias("settled"),
    )

    def clip(state: Column, pass_no: Column) -> Column:
        def split_outliers(scored: Column) -> Column:
            def is_outlier(hour: Column) -> Column:
                return F.abs(hour.z_trips) > threshold + SCORE_TOLERANCE

            remaining = F.filter(
                state.left, lambda _, index: ~is_outlier(scored[index])
            )
            flagged = concat(state.flagged, F.filter(scored, is_outlier))
            return struct(
                remaining.alias("left"),
                flagged.alias("flagged"),
                (~exists(scored, is_outlier)).alias("settled"),
            )

        return when(state.settled, state).otherwise(
            bind(_score_hour_array(state.left, pass_no), split_outliers)
        )

    # Every pass except the last flags at least one hour, so the number of hours bounds the number of passes.
    flagged = aggregate(sequence(lit(1), size("hours")), initial_state, clip).flagged
    return slots.select(*keys, *SLOT_KEYS, inline(flagged)).select(
        *keys,
        "date",
        *SLOT_KEYS,
        "trips",
        "round_no",
        "z_trips",
        demand_direction().alias("direction"),
    )


def _select_measures(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    dow = weekday("date").alias("dow")
    rev_per_mile = revenue_per_mile().alias("revenue_per_mile")
    return series.select(
        *keys, "date", dow, "hour", "trips", "speed_mean", rev_per_mile
    )


def _baseline_columns(per_slot: Callable[[Column], Column]) -> list[Column]:
    columns = []
    for measure in Z_SCORE_MEASURES.values():
        is_nonconstant = has_variation(
            per_slot(F.min(measure)), per_slot(F.max(measure))
        )
        columns.append(per_slot(avg(measure)).alias(f"{measure}_usual"))
        columns.append(
            when(is_nonconstant, per_slot(stddev_samp(measure))).alias(
                f"{measure}_deviation"
            )
        )
    return columns


def _compute_zscores(with_baselines: DataFrame, keys: Sequence[str]) -> DataFrame:
    scores = (
        expr(
            f"coalesce(try_divide({measure} - {measure}_usual, {measure}_deviation), 0D) AS {score}"
        )
        for score, measure in Z_SCORE_MEASURES.items()
    )
    return with_baselines.select(
        *keys, "date", *SLOT_KEYS, *Z_SCORE_MEASURES.values(), *scores
    )


def _score_hour_array(hours: Column, pass_no: Column) -> Column:
    """Add the pass number and the trip-count z-score, computed within the array, to each element of ``hours``."""

    def sum_over_hours(term: Callable[[Column], Column]) -> Column:
        return aggregate(hours, lit(0.0), lambda acc, hour: acc + term(hour))

    def score_with_mean(mean: Column) -> Column:
        def score_with_stddev(stddev: Column) -> Column:
            def add_zscore(hour: Column) -> Column:
                z_trips = coalesce(try_divide(hour.trips - mean, stddev), lit(0.0))
                return hour.withField("round_no", pass_no).withField("z_trips", z_trips)

            return transform(hours, add_zscore)

        sum_of_squares = sum_over_hours(lambda hour: (hour.trips - mean) ** 2)
        return bind(
            sqrt(try_divide(sum_of_squares, size(hours) - 1)), score_with_stddev
        )

    return bind(
        try_divide(sum_over_hours(lambda hour: hour.trips), size(hours)),
        score_with_mean,
    )
