"""Hourly demand forecast per pickup zone, from a weekly profile adjusted for seasonality and holidays."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    weekday,
    when,
)

from flagfall.operators.kpi import add_calendar_keys
from flagfall.operators.series import (
    HORIZON_DAYS,
    DAYS_PER_WEEK,
    explode_future_dates,
    add_holiday_flag,
)
from flagfall.session import checkpoint_df

# Prior strength: a zone's observed count in a slot gets 50% weight when this many trips are expected there.
PRIOR_TRIPS = 25.0
RECENT_DAYS = 56


def forecast_hourly_demand(
    trips: DataFrame, start_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast hourly ``predicted_trips`` for each pickup zone in ``trips``, for ``horizon`` days from ``start_date``.

    A single pass aggregates trips into counts per zone and hour-of-week slot, and counts per date. All downstream
    tables are bounded in size by the number of zones and dates.
    """
    slot_keys = ["pulocationid", "dow", "hour"]
    counts = checkpoint_df(
        add_calendar_keys(trips, ["date", "dow", "hour"])
        .groupingSets([slot_keys, ["date", "dow"]], *slot_keys, "date")
        .agg(count("*").alias("trips"))
    )
    daily_counts = counts.where(col("date").isNotNull()).select("date", "dow", "trips")
    weekly_profile = _weekly_demand_profile(
        counts.where(col("date").isNull()).drop("date")
    )
    return weekly_profile.join(
        _day_weights(daily_counts, start_date, horizon), "dow"
    ).select(
        "pulocationid",
        "date",
        "hour",
        (col("usual_trips") * col("weight")).alias("predicted_trips"),
    )


def _weekly_demand_profile(slot_counts: DataFrame) -> DataFrame:
    """Estimate each zone's trips in all 168 slots, shrinking sparse counts toward the city profile scaled to the zone."""
    grid = (
        slot_counts.select("pulocationid")
        .distinct()
        .withColumn("dow", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
    )

    def sum_over(column: str, *keys: Column | str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    def apply_shrinkage(observed: Column, expected: Column) -> Column:
        return col("usual_trips") * (observed + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)

    city_share = (
        sum_over("trips", "dow", "hour") / slot_counts.select(F.sum("trips")).scalar()
    )
    pooling_keys = ("pulocationid", "hour", col("dow") >= 5)
    return (
        grid.join(slot_counts, grid.columns, "left")
        .fillna(0, ["trips"])
        .withColumn("city_share", city_share)
        .withColumn(
            "usual_trips", col("city_share") * sum_over("trips", "pulocationid")
        )
        .withColumn(
            "usual_trips",
            apply_shrinkage(
                sum_over("trips", *pooling_keys), sum_over("usual_trips", *pooling_keys)
            ),
        )
        .withColumn("usual_trips", apply_shrinkage(col("trips"), col("usual_trips")))
    )


def _day_weights(daily_counts: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Return a ``weight`` per forecast date that scales a slot's total across all weeks to that date's trips."""
    weekday_window = Window.partitionBy("dow")
    daily_levels = add_holiday_flag(daily_counts).withColumn(
        "level", col("trips") / avg("trips").over(weekday_window)
    )
    is_regular_day = col("is_holiday") == 0
    is_recent = col("date") >= (start_date - timedelta(RECENT_DAYS)).isoformat()

    def average_level(condition: Column) -> Column:
        return coalesce(avg(when(condition, col("level"))), lit(1.0))

    history = daily_levels.select(
        lit(start_date - timedelta(1)).alias("last_date"),
        array(*(count_if(col("dow") == dow) for dow in range(DAYS_PER_WEEK))).alias(
            "weeks"
        ),
        array(
            *(
                average_level(is_regular_day & (F.month("date") == month))
                for month in range(1, 13)
            )
        ).alias("by_month"),
        average_level(is_regular_day & is_recent).alias("recent"),
        (average_level(~is_regular_day) / average_level(is_regular_day)).alias(
            "on_holiday"
        ),
    )
    # Average the demand level of the same month last year with that of recent weeks.
    seasonal_factor = expr("(by_month[month(date) - 1] + recent) / 2")
    weight = seasonal_factor * expr(
        "if(is_holiday = 1, on_holiday, 1) / greatest(weeks[weekday(date)], 1)"
    )
    future_dates = add_holiday_flag(explode_future_dates(history, horizon))
    return future_dates.select(
        "date", weekday("date").alias("dow"), weight.alias("weight")
    )
