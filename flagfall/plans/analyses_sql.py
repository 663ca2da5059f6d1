"""Reference DuckDB queries for the analyses of 2019's clean and late-arriving trips, excluding the two fitted models."""

from flagfall.plans import (
    anomalies_sql,
    insights_sql,
    kpis_sql,
    quality_sql,
    zone_models_sql,
)
from flagfall.plans.maintenance_sql import MERGED_TRIPS

QUERIES_WITH_LATE_TRIPS = {
    name: sql.replace(quality_sql.CLEAN_TRIPS, MERGED_TRIPS)
    for name, sql in {
        "kpi_routes": kpis_sql.KPI_ROUTES,
        "kpi_weekly_pooled": kpis_sql.KPI_WEEKLY_POOLED,
        "kpi_hourly_pooled": kpis_sql.KPI_HOURLY_POOLED,
        "zone_daily_series": zone_models_sql.ZONE_DAILY_SERIES,
        "zone_anomaly_report": anomalies_sql.ZONE_ANOMALY_REPORT,
        "zone_concentration": insights_sql.ZONE_CONCENTRATION,
        "hour_value_profile": insights_sql.HOUR_VALUE_PROFILE,
        "revenue_gap_by_month": insights_sql.REVENUE_GAP_BY_MONTH,
        "holiday_dips": insights_sql.HOLIDAY_DIPS,
        "fare_reconciliation": quality_sql.FARE_RECONCILIATION,
    }.items()
}
