"""DuckDB reference queries for the KPI jobs' 2019 results."""

from flagfall.plans.ingest_sql import ZONE_DIMENSION
from flagfall.plans.quality_sql import CLEAN_TRIPS

DAY_NAME = "['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][dow + 1]"


def calendar_keys_sql(trips: str) -> str:
    """Build SQL that adds calendar keys derived from each trip's pickup timestamp."""
    return f"""
    SELECT *, tpep_pickup_datetime::DATE AS date, strftime(tpep_pickup_datetime, '%Y-%m') AS month,
        date_trunc('week', tpep_pickup_datetime)::DATE AS week_start,
        isodow(tpep_pickup_datetime)::INT - 1 AS dow, hour(tpep_pickup_datetime)::INT AS hour
    FROM ({trips})"""


KEYED_TRIPS = calendar_keys_sql(CLEAN_TRIPS)


def hourly_series_sql(trips: str, keys: str = "") -> str:
    """The hourly series of keyed trips. ``keys`` lists series columns, each with its comma."""
    return f"""
    SELECT {keys} date, hour, count(*) AS trips, avg(avg_speed) AS speed_mean, sum(total_amount) AS total_money,
        sum(trip_distance) AS distance_sum
    FROM ({trips}) GROUP BY ALL"""


def measures_sql(keys: str, trips: str = KEYED_TRIPS) -> str:
    """Build SQL that computes the twelve KPI measures over trips with calendar keys, grouped by ``keys``."""
    return f"""
    SELECT {keys}, count(*) AS trips,
        quantile_cont(trip_duration, 0.5) AS duration_p50, quantile_cont(trip_duration, 0.95) AS duration_p95,
        avg(trip_duration) AS duration_mean, quantile_cont(avg_speed, 0.5) AS speed_p50, avg(avg_speed) AS speed_mean,
        sum(total_amount) AS total_money, avg(passenger_count) AS passenger_mean,
        sum(passenger_count)::BIGINT AS passenger_sum, sum(trip_distance) AS distance_sum,
        quantile_cont(trip_distance, 0.5) AS distance_p50, avg(trip_distance) AS distance_mean
    FROM ({trips}) GROUP BY ALL"""


def _merge_months_sql(keys: str) -> str:
    return f"""
    SELECT {keys}, sum(trips)::BIGINT AS trips, sum(total_money) AS total_money,
        sum(passenger_sum)::BIGINT AS passenger_sum, sum(distance_sum) AS distance_sum,
        avg(COLUMNS('^(duration_.*|speed_.*|distance_p50)$'))
    FROM ({measures_sql(f"month, {keys}")}) GROUP BY ALL"""


def pct_of_total_sql(kpi_query: str) -> str:
    """Build SQL that adds each KPI row's percentage of annual trips and revenue."""
    return f"""
    SELECT *, 100 * trips / sum(trips) OVER () AS trip_pct, 100 * total_money / sum(total_money) OVER () AS money_pct
    FROM ({kpi_query})"""


KPI_DAILY = pct_of_total_sql(measures_sql("date"))
KPI_WEEKLY = pct_of_total_sql(_merge_months_sql("week_start"))
KPI_WEEKLY_POOLED = pct_of_total_sql(measures_sql("week_start"))
KPI_HOURLY = pct_of_total_sql(
    f"SELECT *, {DAY_NAME} AS day FROM ({_merge_months_sql('dow, hour')})"
)
KPI_HOURLY_POOLED = pct_of_total_sql(measures_sql("dow, hour"))
KPI_MONTHLY = pct_of_total_sql(measures_sql("month"))
KPI_MONTHLY_PICKUP = pct_of_total_sql(measures_sql("month, pulocationid"))
KPI_MONTHLY_DROPOFF = pct_of_total_sql(measures_sql("month, dolocationid"))
KPI_MONTHLY_PAYMENT_TYPE = pct_of_total_sql(measures_sql("month, payment_type"))
KPI_HOURLY_TIMESERIES = hourly_series_sql(KEYED_TRIPS)

KPI_ROUTES = f"""
WITH zones AS ({ZONE_DIMENSION})
SELECT pulocationid, dolocationid, a.zone_name AS pickup_name, b.zone_name AS dropoff_name,
    routes.* EXCLUDE (pulocationid, dolocationid)
FROM ({pct_of_total_sql(measures_sql("pulocationid, dolocationid"))}) routes
LEFT JOIN zones a ON a.locationid = pulocationid
LEFT JOIN zones b ON b.locationid = dolocationid
"""

KPI_TABLES = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS kpi_table, concat_ws('|', {keys}) AS row_key, * EXCLUDE ({keys} {label_cols}) FROM ({query})"
    for name, keys, label_cols, query in [
        ("kpi_daily", "date", "", KPI_DAILY),
        ("kpi_weekly", "week_start", "", KPI_WEEKLY),
        ("kpi_monthly", "month", "", KPI_MONTHLY),
        ("kpi_hourly", "dow, hour", ", day", KPI_HOURLY),
        ("kpi_monthly_pickup", "month, pulocationid", "", KPI_MONTHLY_PICKUP),
        ("kpi_monthly_dropoff", "month, dolocationid", "", KPI_MONTHLY_DROPOFF),
        (
            "kpi_monthly_payment_type",
            "month, payment_type",
            "",
            KPI_MONTHLY_PAYMENT_TYPE,
        ),
        ("kpi_hourly_timeseries", "date, hour", "", KPI_HOURLY_TIMESERIES),
    ]
)
