"""Jobs that build a year's KPI tables, either individually or all at once."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import kpi, sketches
from flagfall.operators.zones import join_zone_attribute
from flagfall.plans.inputs import (
    DEFAULT_YEAR,
    Source,
    StoredTrips,
    load_zone_dimension,
    cached_clean_trips,
    load_clean_trips,
)
from flagfall.plans.outputs import OutputFolder
from flagfall.session import run_concurrently


def publish_kpi_tables(
    out: OutputFolder, table_names: Sequence[str] = kpi.TABLES
) -> None:
    """Publish KPI tables from the clean table, which must have data for the year."""
    version = out.table_version()
    tables = kpi.build_kpi_tables(
        load_clean_trips(out.spark, StoredTrips(out.clean_table.path), out.year),
        table_names,
    )
    run_concurrently(
        out.spark, lambda name: out.publish(name, tables[name], version), table_names
    )


def kpi_tables(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean a year's trips, publish all eight KPI tables and return their union with a concatenated key per row."""
    out = OutputFolder(spark, output_dir, year)
    out.store_year(data_dir)
    publish_kpi_tables(out)
    return out.stacked_reports(
        kpi.TABLES, "kpi_table", [*kpi.MEASURES, "trip_pct", "money_pct"]
    )


def kpi_daily(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute volume, revenue, duration, speed and distance KPIs by pickup date, with shares of the annual totals."""
    return _build_percentile_kpis(spark, source, year, kpi.kpi_daily)


def kpi_weekly(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by week. For a week that spans two months, the statistics of its two partial weeks are averaged."""
    return _build_percentile_kpis(spark, source, year, kpi.kpi_weekly)


def kpi_weekly_pooled(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by week, aggregating directly over all of each week's trips."""
    return _build_percentile_kpis(
        spark, source, year, partial(kpi.kpi_weekly, pooled=True)
    )


def kpi_hourly(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by day of week and hour, averaging the statistics across the year's months."""
    return _build_percentile_kpis(spark, source, year, kpi.kpi_hourly)


def kpi_hourly_pooled(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by day of week and hour, aggregating directly over the whole year's trips."""
    return _build_percentile_kpis(
        spark, source, year, partial(kpi.kpi_hourly, pooled=True)
    )


def kpi_monthly(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute KPIs by pickup month and any additional grouping columns in ``by``."""
    return _build_percentile_kpis(
        spark, source, year, partial(kpi.kpi_monthly, by=by), by
    )


def kpi_monthly_pickup(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by month and pickup zone."""
    return kpi_monthly(spark, source, year, ["pulocationid"])


def kpi_monthly_dropoff(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by pickup month and drop-off zone."""
    return kpi_monthly(spark, source, year, ["dolocationid"])


def kpi_monthly_payment_type(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by month and payment type."""
    return kpi_monthly(spark, source, year, ["payment_type"])


def kpi_routes(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute KPIs by pickup and drop-off zone pair, enriched with zone names."""
    route_keys = ["pulocationid", "dolocationid"]
    zones = load_zone_dimension(spark, source)
    routes = _build_percentile_kpis(spark, source, year, kpi.kpi_routes, route_keys)
    routes = join_zone_attribute(routes, zones, "pulocationid", alias="pickup_name")
    routes = join_zone_attribute(routes, zones, "dolocationid", alias="dropoff_name")
    return routes.select(
        *route_keys,
        "pickup_name",
        "dropoff_name",
        *kpi.MEASURES,
        "trip_pct",
        "money_pct",
    )


def kpi_hourly_timeseries(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute trip count, speed, revenue and distance for every hour of the year that has trips."""
    return kpi.kpi_hourly_timeseries(load_clean_trips(spark, source, year))


def approx_kpi_percentiles(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate monthly percentiles with at most 0.1% rank error, in a single pass and without caching the trips."""
    trips = load_clean_trips(spark, source, year).withColumnRenamed(
        "source_month", "month"
    )
    return sketches.approx_kpi_percentiles(trips, ["month"])


def approx_merged_percentiles(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a duration sketch per date, then merge the sketches into weekly, monthly and annual percentiles."""
    daily_sketches = sketches.build_daily_duration_sketches(
        load_clean_trips(spark, source, year)
    )
    stored_sketches = OutputFolder(spark, output_dir, year).store(
        f"duration_summaries_{year}", daily_sketches
    )
    return sketches.merge_duration_sketches(stored_sketches)


def _build_percentile_kpis(
    spark: SparkSession,
    source: Source,
    year: int,
    build: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    with cached_clean_trips(
        spark, source, year, [*keys, *kpi.MEASURED_COLUMNS]
    ) as trips:
        return build(trips)
