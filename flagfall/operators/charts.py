"""Reshape KPI tables into chart datasets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, month, row_number, to_date

from flagfall.functions.labels import (
    MONTHS,
    PAYMENT_TYPES,
    WEEKDAYS,
    decode_labels,
    hour_label,
)
from flagfall.functions.trip import revenue_per_trip

PAYMENT_COLUMNS = {
    code: f"pay_{label.lower().replace(' ', '_')}"
    for code, label in PAYMENT_TYPES.items()
}
HOUR_COLUMNS = {hour: f"h{hour:02d}" for hour in range(24)}


def daily_revenue(kpi: DataFrame) -> DataFrame:
    """Sum revenue per date from any KPI table with a ``date`` column."""
    return kpi.groupBy("date").agg(F.sum("total_money").alias("total_money"))


def revenue_vs_trips(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Return daily trip counts and revenue from ``first`` to ``last``, inclusive."""
    return daily.where(col("date").between(first.isoformat(), last.isoformat())).select(
        "date", "trips", "total_money"
    )


def payment_pivot(monthly_by_payment: DataFrame) -> DataFrame:
    """Pivot by payment type, with one revenue row and one trip count row per month. Empty cells are null."""
    return (
        monthly_by_payment.unpivot(
            ["month", "payment_type"], ["total_money", "trips"], "measure", "value"
        )
        .groupBy(
            "month",
            "measure",
            decode_labels(month(to_date("month")), MONTHS).alias("month_name"),
        )
        .pivot("payment_type", list(PAYMENT_COLUMNS))
        .sum("value")
        .toDF("month", "measure", "month_name", *PAYMENT_COLUMNS.values())
    )


def speed_by_hour(hourly: DataFrame) -> DataFrame:
    """Compute the congestion index: the unweighted mean speed across days of the week for each hour."""
    speeds = hourly.groupBy("hour").agg(avg("speed_mean").alias("speed_mean"))
    return speeds.select("hour", hour_label("hour").alias("hour_label"), "speed_mean")


def week_profile(hourly: DataFrame) -> DataFrame:
    """Number the hour-of-week rows (at most 168) in order and flag the first row of each day."""
    week_window = Window.orderBy("dow", "hour")
    return hourly.select(
        "dow",
        _day_label(),
        "hour",
        "trips",
        (row_number().over(week_window) - 1).alias("position"),
        (~lag("dow").over(week_window).eqNullSafe(col("dow"))).alias("starts_day"),
    )


def distinct_days(hourly: DataFrame) -> DataFrame:
    """Return the days of the week that have trips, Monday first, for use as axis labels."""
    return hourly.select("dow", _day_label()).distinct().orderBy("dow")


def heatmap_trips(hourly: DataFrame) -> DataFrame:
    """Pivot trip counts into a day-of-week by hour grid. Empty cells are null."""
    return _pivot_heatmap(hourly, col("trips"))


def heatmap_revenue_per_trip(hourly: DataFrame) -> DataFrame:
    """Pivot revenue per trip into a day-of-week by hour grid. Empty cells are null."""
    return _pivot_heatmap(hourly, revenue_per_trip())


def duration_band(weekly: DataFrame) -> DataFrame:
    """Return the weekly median and 95th percentile of trip duration."""
    return weekly.select("week_start", "duration_p50", "duration_p95")


def _day_label() -> Column:
    return decode_labels("dow", WEEKDAYS).alias("day")


def _pivot_heatmap(hourly: DataFrame, metric: Column) -> DataFrame:
    pivoted = hourly.groupBy("dow").pivot("hour", list(HOUR_COLUMNS)).agg(F.max(metric))
    return pivoted.toDF("dow", *HOUR_COLUMNS.values()).select(
        "dow", _day_label(), *HOUR_COLUMNS.values()
    )
