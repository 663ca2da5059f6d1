"""Jobs that build chart datasets, either individually from trips or all at once from KPI tables."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import charts, density, kpi, zones
from flagfall.plans.inputs import (
    DEFAULT_YEAR,
    Source,
    load_zone_dimension,
    cached_clean_trips,
    load_clean_trips,
)
from flagfall.plans.kpis import publish_kpi_tables
from flagfall.plans.outputs import OutputFolder
from flagfall.schema import PICKUP
from flagfall.session import run_concurrently

CHARTED_KPI_TABLES = (
    "kpi_daily",
    "kpi_weekly",
    "kpi_hourly",
    "kpi_monthly_pickup",
    "kpi_monthly_dropoff",
    "kpi_monthly_payment_type",
)


def publish_chart_datasets(source: Source, out: OutputFolder) -> dict[str, DataFrame]:
    """Publish all chart datasets from the published KPI tables and the zone lookup, and return them keyed by name."""
    daily, weekly, hourly, pickups, dropoffs, payments = map(
        out.report, CHARTED_KPI_TABLES
    )
    totals = zones.zone_totals(pickups, "pickup").unionByName(
        zones.zone_totals(dropoffs, "dropoff")
    )
    pareto = zones.zone_pareto(totals, load_zone_dimension(out.spark, source))
    builders: dict[str, Callable[[], DataFrame]] = {
        "daily_distance_density": lambda: density.kernel_density(
            daily, "distance_mean"
        ),
        "daily_distance_histogram": lambda: _distance_histogram(daily),
        "zone_pareto": lambda: pareto,
        "top_zones": lambda: zones.top_zones(pareto),
        "revenue_vs_trips": lambda: charts.revenue_vs_trips(
            daily, date(out.year, 1, 1), date(out.year, 12, 31)
        ),
        "payment_pivot": lambda: charts.payment_pivot(payments),
        "speed_by_hour": lambda: charts.speed_by_hour(hourly),
        "week_profile": lambda: charts.week_profile(hourly),
        "heatmap_revenue_per_trip": lambda: charts.heatmap_revenue_per_trip(hourly),
        "heatmap_trips": lambda: charts.heatmap_trips(hourly),
        "duration_band": lambda: charts.duration_band(weekly),
    }
    return dict(
        zip(
            builders,
            run_concurrently(
                out.spark, lambda name: out.publish(name, builders[name]()), builders
            ),
        )
    )


def chart_datasets(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all chart datasets from a year's raw trips and return the row and null counts of each written dataset."""
    out = OutputFolder(spark, output_dir, year)
    out.store_year(data_dir)
    publish_kpi_tables(out, CHARTED_KPI_TABLES)

    def profile_dataset(name: str, df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
        return df.selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        )

    published = publish_chart_datasets(data_dir, out)
    return reduce(
        DataFrame.unionByName,
        (profile_dataset(name, df) for name, df in published.items()),
    )


def daily_revenue(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate revenue by pickup date."""
    return charts.daily_revenue(
        _aggregate_chart_measures(spark, source, year, ["date"])
    )


def revenue_vs_trips(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return daily revenue and trip counts from ``first`` to ``last``, defaulting to the whole year."""
    daily = _aggregate_chart_measures(spark, source, year, ["date"])
    return charts.revenue_vs_trips(
        daily, first or date(year, 1, 1), last or date(year, 12, 31)
    )


def payment_pivot(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pivot monthly revenue and trip counts by payment type."""
    return charts.payment_pivot(
        _aggregate_chart_measures(spark, source, year, ["month", "payment_type"])
    )


def zone_pareto(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank all pickup and drop-off zones by trip count, with zone names and cumulative share of annual trips."""
    return zones.zone_pareto(
        zones.count_trips_by_side(load_clean_trips(spark, source, year)),
        load_zone_dimension(spark, source),
    )


def top_zones(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    count: int = zones.TOP_ZONE_COUNT,
) -> DataFrame:
    """Return the top ``count`` pickup zones and the top ``count`` drop-off zones by trip count."""
    return zones.top_zones(zone_pareto(spark, source, year), count)


def speed_by_hour(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute average speed by hour of day, used as a congestion index."""
    monthly = kpi.aggregate_kpis(
        load_clean_trips(spark, source, year), kpi.GRAINS["kpi_hourly"], ["speed_mean"]
    )
    return charts.speed_by_hour(kpi.merge_months(monthly))


def week_profile(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return trip counts for each hour of the week, ordered by day of week and hour."""
    return charts.week_profile(
        _aggregate_chart_measures(spark, source, year, ["dow", "hour"])
    )


def heatmap_revenue_per_trip(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pivot revenue per trip into one row per day of week and one column per hour."""
    return charts.heatmap_revenue_per_trip(
        _aggregate_chart_measures(spark, source, year, ["dow", "hour"])
    )


def heatmap_trips(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pivot trip counts into one row per day of week and one column per hour."""
    return charts.heatmap_trips(
        _aggregate_chart_measures(spark, source, year, ["dow", "hour"])
    )


def daily_distance_histogram(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute a density histogram of daily mean trip distance."""
    return _distance_histogram(_aggregate_chart_measures(spark, source, year, ["date"]))


def daily_distance_density(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute a kernel density estimate of daily mean trip distance."""
    return density.kernel_density(
        _aggregate_chart_measures(spark, source, year, ["date"]), "distance_mean"
    )


def approx_trip_distance_density(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute a kernel density estimate of per-trip distance. Truncating the kernel tails is the only approximation."""
    return density.kernel_density(
        load_clean_trips(spark, source, year), "trip_distance"
    )


def duration_band(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the weekly median and 95th-percentile trip duration."""
    with cached_clean_trips(spark, source, year, [PICKUP, "trip_duration"]) as trips:
        weekly_by_month = kpi.aggregate_kpis(
            trips, kpi.GRAINS["kpi_weekly"], ["duration_p50", "duration_p95"]
        )
    return charts.duration_band(kpi.merge_months(weekly_by_month))


def _aggregate_chart_measures(
    spark: SparkSession, source: Source, year: int, keys: Sequence[str]
) -> DataFrame:
    """Aggregate only the KPI measures the charts use, avoiding the extra passes needed for percentiles."""
    return kpi.aggregate_kpis(
        load_clean_trips(spark, source, year),
        keys,
        ["trips", "total_money", "distance_mean"],
    )


def _distance_histogram(daily: DataFrame) -> DataFrame:
    return density.density_histogram(daily, "distance_mean").withColumnRenamed(
        "count", "days"
    )
