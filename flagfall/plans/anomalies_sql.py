"""DuckDB reference queries for the anomaly jobs' 2019 results."""

from flagfall.plans.kpis_sql import (
    KEYED_TRIPS,
    KPI_HOURLY_TIMESERIES,
    hourly_series_sql,
)

SCORED_MEASURES = {
    "z_trips": "trips",
    "z_speed": "speed_mean",
    "z_rev_mile": "revenue_per_mile",
}


def hourly_metrics_sql(series: str, keys: str = "") -> str:
    """An hourly series with its weekday and revenue per mile."""
    return f"""
    SELECT {keys} date, isodow(date)::INT - 1 AS dow, hour, trips, speed_mean,
        if(distance_sum = 0, 0, total_money / distance_sum) AS revenue_per_mile
    FROM ({series})"""


def label_anomalies_sql(scored: str) -> str:
    """Build SQL that adds volume, congestion and price anomaly flags and a combined label to z-scored hours."""
    return f"""
    SELECT *, abs(z_trips) > 3 + 1e-9 AS anomaly_volume, z_speed < -3 - 1e-9 AS anomaly_congestion,
        z_rev_mile > 3 + 1e-9 AS anomaly_price,
        coalesce(nullif(concat_ws(', ',
            CASE WHEN anomaly_volume THEN if(z_trips > 0, 'High Demand', 'Low Demand') END,
            CASE WHEN anomaly_congestion THEN 'Traffic Jam' END,
            CASE WHEN anomaly_price THEN 'High Price' END), ''), 'Normal') AS anomaly_type
    FROM ({scored})"""


def filter_anomalies_sql(scored: str) -> str:
    """Build SQL that labels z-scored hours and keeps only the anomalies."""
    return f"""
    SELECT * EXCLUDE (anomaly_volume, anomaly_congestion, anomaly_price)
    FROM ({label_anomalies_sql(scored)}) WHERE anomaly_type != 'Normal'"""


def _zscores_sql(keys: str = "") -> str:
    zscore_exprs = ", ".join(
        f"""if(max({measure}) OVER slot - min({measure}) OVER slot > 1e-12 * max({measure}) OVER slot,
            ({measure} - avg({measure}) OVER slot) / stddev_samp({measure}) OVER slot, 0) AS {zscore_col}"""
        for zscore_col, measure in SCORED_MEASURES.items()
    )
    series = hourly_metrics_sql(hourly_series_sql(KEYED_TRIPS, keys), keys)
    return f"SELECT *, {zscore_exprs} FROM ({series}) WINDOW slot AS (PARTITION BY {keys} dow, hour)"


SEASONAL_ZSCORES = label_anomalies_sql(_zscores_sql())
ANOMALY_REPORT = filter_anomalies_sql(_zscores_sql())
ZONE_ANOMALY_REPORT = filter_anomalies_sql(_zscores_sql("pulocationid,"))

CLIPPED_VOLUME_ANOMALIES = f"""
WITH RECURSIVE passes AS (
    SELECT date, dow, hour, trips, 0 AS round_no, 0::DOUBLE AS z_trips FROM ({hourly_metrics_sql(KPI_HOURLY_TIMESERIES)})
    UNION ALL
    SELECT date, dow, hour, trips, round_no + 1,
        coalesce((trips - avg(trips) OVER slot) / nullif(stddev_samp(trips) OVER slot, 0), 0)
    FROM (
        SELECT * FROM passes
        QUALIFY round_no = 0 OR max(abs(z_trips)) OVER (PARTITION BY dow, hour) > 3 + 1e-9
    )
    WHERE abs(z_trips) <= 3 + 1e-9
    WINDOW slot AS (PARTITION BY dow, hour)
)
SELECT *, if(z_trips > 0, 'High Demand', 'Low Demand') AS direction FROM passes WHERE abs(z_trips) > 3 + 1e-9
"""

ANOMALY_EPISODES = f"""
WITH scored AS (SELECT *, date + to_hours(hour) AS begins FROM ({SEASONAL_ZSCORES})),
clock AS (SELECT unnest(generate_series(min(begins), max(begins), INTERVAL 1 HOUR)) AS begins FROM scored),
marked AS (
    SELECT begins, trips, coalesce(anomaly_type, 'No Trips') AS label,
        begins - to_hours(row_number() OVER (ORDER BY begins)) AS episode
    FROM clock LEFT JOIN scored USING (begins)
    WHERE anomaly_type IS DISTINCT FROM 'Normal'
)
SELECT min(begins) AS first_hour, max(begins) AS last_hour, count(*) AS hours,
    count(*) - count(trips) AS silent_hours, coalesce(sum(trips), 0)::BIGINT AS trips,
    concat_ws(', ',
        max('High Demand') FILTER (contains(label, 'High Demand')),
        max('Low Demand') FILTER (contains(label, 'Low Demand')),
        max('Traffic Jam') FILTER (contains(label, 'Traffic Jam')),
        max('High Price') FILTER (contains(label, 'High Price')),
        max('No Trips') FILTER (label = 'No Trips')) AS labels
FROM marked GROUP BY episode
"""

ZONES_BEHIND_ANOMALIES = f"""
WITH hours AS (
    SELECT date, dow, hour, count(*) OVER (PARTITION BY dow, hour) AS weeks,
        if(z_trips > 0, 'High Demand', 'Low Demand') AS direction
    FROM ({SEASONAL_ZSCORES}) QUALIFY anomaly_volume
), zones AS (
    SELECT hours.date, hour, direction, pulocationid, weeks, count(*) AS slot_trips,
        count(*) FILTER (rides.date = hours.date) AS trips
    FROM hours JOIN ({KEYED_TRIPS}) rides USING (dow, hour) GROUP BY ALL
)
SELECT date, hour,
    (row_number() OVER (PARTITION BY date, hour ORDER BY abs(trips * weeks - slot_trips) DESC, pulocationid))::INT
        AS driver_rank,
    direction, pulocationid, trips, slot_trips / weeks AS usual_trips, trips - slot_trips / weeks AS excess
FROM zones
WHERE if(direction = 'High Demand', trips * weeks > slot_trips, trips * weeks < slot_trips)
QUALIFY driver_rank <= 5
"""
