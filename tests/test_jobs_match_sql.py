"""Compare each SQL-expressible job with its reference query on a full year, a dirtier year and handwritten edge cases."""

import pytest

from flagfall.plans import (
    anomalies,
    anomalies_sql,
    charts,
    charts_sql,
    forecasts,
    forecasts_sql,
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    kpis,
    kpis_sql,
    maintenance,
    maintenance_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    zone_models,
    zone_models_sql,
)
from tests.compare import assert_matches_sql

JOBS = {
    quality.clean_trips: quality_sql.CLEAN_TRIPS,
    quality.qa_summary: quality_sql.QA_SUMMARY,
    quality.strict_qa_summary: quality_sql.STRICT_QA_SUMMARY,
    quality.prepare_trips: quality_sql.PREPARE_TRIPS,
    quality.flag_trips: quality_sql.FLAG_TRIPS,
    quality.flag_trips_strict: quality_sql.FLAG_TRIPS_STRICT,
    quality.dropped_trips: quality_sql.DROPPED_TRIPS,
    quality.validity_counts: quality_sql.VALIDITY_COUNTS,
    quality.vendor_quality: quality_sql.VENDOR_QUALITY,
    quality.fare_reconciliation: quality_sql.FARE_RECONCILIATION,
    quality.refund_impact: quality_sql.REFUND_IMPACT,
    quality.misfiled_trips: quality_sql.MISFILED_TRIPS,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.source_file_shape: profiling_sql.SOURCE_FILE_SHAPE,
    profiling.trip_preview: profiling_sql.TRIP_PREVIEW,
    ingest.zone_dimension: ingest_sql.ZONE_DIMENSION,
    maintenance.replace_reissued_months: maintenance_sql.REPLACE_REISSUED_MONTHS,
    maintenance.reissue_changes: maintenance_sql.REISSUE_CHANGES,
    maintenance.merge_late_trips: maintenance_sql.MERGE_LATE_TRIPS,
    maintenance.upsert_daily_kpis: maintenance_sql.UPSERT_DAILY_KPIS,
    maintenance.upsert_filed_forecasts: maintenance_sql.CURRENT_FILED_FORECASTS,
    kpis.kpi_tables: kpis_sql.KPI_TABLES,
    kpis.kpi_daily: kpis_sql.KPI_DAILY,
    kpis.kpi_monthly: kpis_sql.KPI_MONTHLY,
    kpis.kpi_weekly: kpis_sql.KPI_WEEKLY,
    kpis.kpi_hourly: kpis_sql.KPI_HOURLY,
    kpis.kpi_monthly_pickup: kpis_sql.KPI_MONTHLY_PICKUP,
    kpis.kpi_monthly_dropoff: kpis_sql.KPI_MONTHLY_DROPOFF,
    kpis.kpi_monthly_payment_type: kpis_sql.KPI_MONTHLY_PAYMENT_TYPE,
    kpis.kpi_hourly_timeseries: kpis_sql.KPI_HOURLY_TIMESERIES,
    kpis.kpi_weekly_pooled: kpis_sql.KPI_WEEKLY_POOLED,
    kpis.kpi_hourly_pooled: kpis_sql.KPI_HOURLY_POOLED,
    kpis.kpi_routes: kpis_sql.KPI_ROUTES,
    charts.chart_datasets: charts_sql.CHART_DATASETS,
    charts.revenue_vs_trips: charts_sql.REVENUE_VS_TRIPS,
    charts.payment_pivot: charts_sql.PAYMENT_PIVOT,
    charts.zone_pareto: charts_sql.ZONE_PARETO,
    charts.top_zones: charts_sql.TOP_ZONES,
    charts.speed_by_hour: charts_sql.SPEED_BY_HOUR,
    charts.week_profile: charts_sql.WEEK_PROFILE,
    charts.heatmap_revenue_per_trip: charts_sql.HEATMAP_REVENUE_PER_TRIP,
    charts.heatmap_trips: charts_sql.HEATMAP_TRIPS,
    charts.daily_distance_histogram: charts_sql.DAILY_DISTANCE_HISTOGRAM,
    charts.daily_distance_density: charts_sql.DAILY_DISTANCE_DENSITY,
    charts.approx_trip_distance_density: charts_sql.TRIP_DISTANCE_DENSITY,
    charts.duration_band: charts_sql.DURATION_BAND,
    charts.daily_revenue: charts_sql.DAILY_REVENUE,
    anomalies.anomaly_report: anomalies_sql.ANOMALY_REPORT,
    anomalies.seasonal_zscores: anomalies_sql.SEASONAL_ZSCORES,
    anomalies.zone_anomaly_report: anomalies_sql.ZONE_ANOMALY_REPORT,
    anomalies.anomaly_episodes: anomalies_sql.ANOMALY_EPISODES,
    anomalies.zones_behind_anomalies: anomalies_sql.ZONES_BEHIND_ANOMALIES,
    anomalies.clipped_volume_anomalies: anomalies_sql.CLIPPED_VOLUME_ANOMALIES,
    insights.revenue_gap_by_month: insights_sql.REVENUE_GAP_BY_MONTH,
    insights.holiday_dips: insights_sql.HOLIDAY_DIPS,
    insights.hour_value_profile: insights_sql.HOUR_VALUE_PROFILE,
    insights.zone_concentration: insights_sql.ZONE_CONCENTRATION,
    forecasts.holiday_dimension: forecasts_sql.HOLIDAY_DIMENSION,
    forecasts.forecast_history: forecasts_sql.FORECAST_HISTORY,
    forecasts.forecast_features: forecasts_sql.FORECAST_FEATURES,
    forecasts.forecast_baseline: forecasts_sql.FORECAST_BASELINE,
    zone_models.zone_daily_series: zone_models_sql.ZONE_DAILY_SERIES,
    zone_models.zone_forecast_baseline: zone_models_sql.ZONE_FORECAST_BASELINE,
    scoring.daily_actuals: scoring_sql.DAILY_ACTUALS,
    scoring.filed_forecast_scorecard: scoring_sql.FILED_FORECAST_SCORECARD,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, any_dir):
    assert_matches_sql(job(spark, any_dir), any_dir, JOBS[job])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_with_nulls_and_duplicates(spark, job, odd_dir):
    assert_matches_sql(job(spark, odd_dir), odd_dir, JOBS[job])
