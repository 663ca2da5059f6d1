"""Jobs that quantify the patterns seen in the charts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from flagfall.operators import insights, zones
from flagfall.operators.kpi import aggregate_kpis
from flagfall.operators.series import holiday_dimension
from flagfall.plans.inputs import (
    DEFAULT_YEAR,
    Source,
    load_zone_dimension,
    load_clean_trips,
)


def revenue_gap_by_month(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """For each month, compare revenue per trip with the annual average and correlate daily revenue with trip volume."""
    return insights.revenue_gap_by_month(_daily_totals(spark, source, year))


def holiday_dips(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Measure the drop in trips and revenue on each of the year's holidays."""
    year_bounds = spark.range(1).select(
        explode(lit([date(year, 1, 1), date(year, 12, 31)])).alias("date")
    )
    return insights.holiday_dips(
        _daily_totals(spark, source, year), holiday_dimension(year_bounds, "date")
    )


def hour_value_profile(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Profile revenue per trip by hour to show whether long airport trips raise it during off-peak hours."""
    return insights.hour_value_profile(
        load_clean_trips(spark, source, year), load_zone_dimension(spark, source)
    )


def zone_concentration(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the minimum number of zones that account for half of all trips, for the year and for each month."""
    return zones.zone_concentration(load_clean_trips(spark, source, year))


def _daily_totals(spark: SparkSession, source: Source, year: int) -> DataFrame:
    return aggregate_kpis(
        load_clean_trips(spark, source, year), ["date"], ["trips", "total_money"]
    )
