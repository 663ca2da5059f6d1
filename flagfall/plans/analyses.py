"""Build the route, zone, insight and model reports from a stored clean table, so trips are cleaned only once."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans import anomalies, insights, kpis, maintenance, quality, zone_models
from flagfall.plans.inputs import DEFAULT_YEAR, StoredTrips
from flagfall.plans.outputs import OutputFolder
from flagfall.session import run_concurrently

ANALYSES = {
    "kpi_routes": kpis.kpi_routes,
    "kpi_weekly_pooled": kpis.kpi_weekly_pooled,
    "kpi_hourly_pooled": kpis.kpi_hourly_pooled,
    "zone_forecast_arima": zone_models.zone_forecast_arima,
    "zone_forecast_linear": zone_models.zone_forecast_linear,
    "zone_daily_series": zone_models.zone_daily_series,
    "zone_anomaly_report": anomalies.zone_anomaly_report,
    "zone_concentration": insights.zone_concentration,
    "hour_value_profile": insights.hour_value_profile,
    "revenue_gap_by_month": insights.revenue_gap_by_month,
    "holiday_dips": insights.holiday_dips,
    "fare_reconciliation": quality.fare_reconciliation,
}

# The main report columns, included in the combined overview.
OVERVIEW_COLUMNS = (
    *(
        "trips",
        "total_money",
        "duration_p50",
        "duration_p95",
        "speed_mean",
        "pickup_name",
        "dropoff_name",
    ),
    *(
        "zones_for_half",
        "revenue_per_trip",
        "airport_pct",
        "trips_pct_of_usual",
        "over_money",
        "under_money",
    ),
    *("anomaly_type", "historical", "linear_reg", "status"),
)


def publish_analyses(source: StoredTrips, output: OutputFolder) -> None:
    """Publish every analysis for the output folder's year. Only the zone lookup is read from the data directory."""
    run_concurrently(
        output.spark,
        lambda name: output.publish(
            name, ANALYSES[name](output.spark, source, output.year)
        ),
        ANALYSES,
    )


def analyse_stored_trips(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the year's clean and late-arriving trips, publish all analyses and return a union of their main metrics."""
    output = OutputFolder(spark, output_dir, year)
    maintenance.merge_late_trips(spark, data_dir, year, output.path)
    publish_analyses(StoredTrips(output.clean_table.path, data_dir), output)
    return output.stacked_reports(list(ANALYSES), "output_name", OVERVIEW_COLUMNS)
