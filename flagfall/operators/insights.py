"""Metrics that validate patterns seen in the charts: low-revenue months, holiday dips and high-value early hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    hour,
    lit,
    stddev_pop,
    try_divide,
    weekday,
    when,
    year,
)

from flagfall.functions.calendar import month_start, month_text
from flagfall.functions.numeric import percent, has_variation
from flagfall.functions.trip import revenue_per_trip
from flagfall.operators.zones import join_zone_attribute
from flagfall.schema import PICKUP

AIRPORT_SERVICE_ZONE = "Airports"


def revenue_gap_by_month(daily_kpis: DataFrame) -> DataFrame:
    """Compare each month's revenue per trip with its year's, and correlate its daily revenue with daily trips."""
    both_vary = has_variation(F.min("trips"), F.max("trips")) & has_variation(
        F.min("total_money"), F.max("total_money")
    )
    stddev_product = stddev_pop("trips") * stddev_pop("total_money")
    monthly_stats = daily_kpis.groupBy(
        year("date").alias("year"), month_text("date").alias("month")
    ).agg(
        count("*").alias("days"),
        F.sum("trips").alias("month_trips"),
        F.sum("total_money").alias("month_money"),
        when(
            both_vary, try_divide(covar_pop("trips", "total_money"), stddev_product)
        ).alias("correlation"),
    )
    year_window = Window.partitionBy("year")
    monthly_avg_revenue = revenue_per_trip("month_money", "month_trips")
    yearly_avg_revenue = revenue_per_trip(
        F.sum("month_money").over(year_window), F.sum("month_trips").over(year_window)
    )
    return monthly_stats.select(
        "month",
        "days",
        monthly_avg_revenue.alias("revenue_per_trip"),
        (percent(monthly_avg_revenue, yearly_avg_revenue) - 100).alias("gap_pct"),
        "correlation",
    )


def holiday_dips(daily_kpis: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each holiday's trips and revenue with the non-holiday average for the same month and weekday."""
    # Use a union instead of two joins so the daily table is read only once.
    flagged_days = (
        daily_kpis.select("date", "trips", "total_money", lit(False).alias("holiday"))
        .union(holidays.select("date", lit(0), lit(0.0), lit(True)))
        .groupBy("date")
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "total_money")),
            F.max("holiday").alias("holiday")
        )
    )

    def compute_baseline(measure: str) -> Column:
        month_weekday_window = Window.partitionBy(month_start("date"), weekday("date"))
        return avg(when(~col("holiday"), col(measure))).over(month_weekday_window)

    return (
        flagged_days.withColumns(
            {
                "usual_trips": compute_baseline("trips"),
                "usual_money": compute_baseline("total_money"),
            }
        )
        .where("holiday")
        .drop("holiday")
        .withColumn("trips_pct_of_usual", percent("trips", "usual_trips"))
        .withColumn("money_pct_of_usual", percent("total_money", "usual_money"))
    )


def hour_value_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return revenue per trip by pickup hour, with a breakdown for trips to or from an airport."""
    trips = join_zone_attribute(
        trips, zones, "pulocationid", "service_zone", "pickup_service"
    )
    trips = join_zone_attribute(
        trips, zones, "dolocationid", "service_zone", "dropoff_service"
    )
    airport = lit(AIRPORT_SERVICE_ZONE)
    is_airport_trip = airport.eqNullSafe(col("pickup_service")) | airport.eqNullSafe(
        col("dropoff_service")
    )
    return trips.groupBy(hour(PICKUP).alias("hour")).agg(
        count("*").alias("trips"),
        avg("total_amount").alias("revenue_per_trip"),
        avg("trip_distance").alias("distance_mean"),
        percent(count_if(is_airport_trip), count("*")).alias("airport_pct"),
        avg(when(is_airport_trip, col("total_amount"))).alias(
            "airport_revenue_per_trip"
        ),
        avg(when(~is_airport_trip, col("total_amount"))).alias(
            "other_revenue_per_trip"
        ),
    )
