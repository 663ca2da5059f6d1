"""DuckDB reference queries for the chart jobs' 2019 results."""

from flagfall.plans.ingest_sql import ZONE_DIMENSION
from flagfall.plans.kpis_sql import (
    DAY_NAME,
    KEYED_TRIPS,
    KPI_DAILY,
    KPI_HOURLY,
    KPI_WEEKLY,
)


def _heatmap_sql(aggregate: str) -> str:
    hour_exprs = ", ".join(
        f"nullif({aggregate} FILTER (hour = {hour}), 0) AS h{hour:02d}"
        for hour in range(24)
    )
    return (
        f"SELECT dow, {DAY_NAME} AS day, {hour_exprs} FROM ({KEYED_TRIPS}) GROUP BY dow"
    )


def _density_curve_sql(values: str) -> str:
    return f"""
    WITH sample AS (
        SELECT v, min(v) OVER () AS lowest, max(v) OVER () AS highest,
            stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
        FROM ({values}) named(v)
    ), paired AS (
        SELECT *, lowest - 3 * h + (point - 1) * (highest - lowest + 6 * h) / 199 AS x
        FROM (SELECT *, unnest(range(1, 201))::INT AS point FROM sample WHERE lowest < highest)
    )
    SELECT point, any_value(x) AS x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM paired GROUP BY point"""


DAILY_REVENUE = f"SELECT date, total_money FROM ({KPI_DAILY})"
REVENUE_VS_TRIPS = f"SELECT date, trips, total_money FROM ({KPI_DAILY})"
DURATION_BAND = f"SELECT week_start, duration_p50, duration_p95 FROM ({KPI_WEEKLY})"
HEATMAP_TRIPS = _heatmap_sql("count(*)")
HEATMAP_REVENUE_PER_TRIP = _heatmap_sql("avg(total_amount)")
DAILY_DISTANCE_DENSITY = _density_curve_sql(f"SELECT distance_mean FROM ({KPI_DAILY})")
TRIP_DISTANCE_DENSITY = _density_curve_sql(f"SELECT trip_distance FROM ({KEYED_TRIPS})")

PAYMENT_PIVOT = f"""
SELECT month, measure, strftime(any_value(date), '%b') AS month_name,
    sum(amount) FILTER (payment_type = 0) AS pay_unknown, sum(amount) FILTER (payment_type = 1) AS pay_credit_card,
    sum(amount) FILTER (payment_type = 2) AS pay_cash, sum(amount) FILTER (payment_type = 3) AS pay_no_charge,
    sum(amount) FILTER (payment_type = 4) AS pay_dispute
FROM (SELECT *, unnest(['total_money', 'trips']) AS measure, unnest([total_amount, 1]) AS amount FROM ({KEYED_TRIPS}))
GROUP BY month, measure
"""

TRIP_ENDS = f"""
SELECT month, unnest(['pickup', 'dropoff']) AS side, unnest([pulocationid, dolocationid]) AS locationid
FROM ({KEYED_TRIPS})
"""

ZONE_PARETO = f"""
SELECT side, locationid, (row_number() OVER ranking)::INT AS zone_rank, trips,
    100 * sum(trips) OVER ranking / sum(trips) OVER (PARTITION BY side) AS cumulative_pct, zone_name
FROM (SELECT side, locationid, count(*) AS trips FROM ({TRIP_ENDS}) GROUP BY ALL)
LEFT JOIN ({ZONE_DIMENSION}) USING (locationid)
WINDOW ranking AS (PARTITION BY side ORDER BY trips DESC, locationid)
"""

TOP_ZONES = f"SELECT * FROM ({ZONE_PARETO}) WHERE zone_rank <= 50"

SPEED_BY_HOUR = f"""
SELECT hour, printf('%02d:00', hour) AS hour_label, avg(speed_mean) AS speed_mean FROM ({KPI_HOURLY}) GROUP BY hour
"""

WEEK_PROFILE = f"""
SELECT dow, day, hour, trips, (row_number() OVER (ORDER BY dow, hour))::INT - 1 AS position,
    hour = min(hour) OVER (PARTITION BY dow) AS starts_day
FROM ({KPI_HOURLY})
"""

DAILY_DISTANCE_HISTOGRAM = f"""
WITH sample AS MATERIALIZED (SELECT distance_mean AS v FROM ({KPI_DAILY})),
span AS (
    SELECT count(*) AS n, min(v) - if(min(v) = max(v), 0.5, 0) AS lowest,
        if(min(v) = max(v), 1, max(v) - min(v)) / 36 AS width
    FROM sample HAVING count(*) > 0
), bins AS (
    SELECT *, lowest + (bin - 1) * width AS lo, lowest + bin * width AS hi
    FROM (SELECT *, unnest(range(1, 37))::INT AS bin FROM span)
)
SELECT bin, lo, hi, count(v) AS days, count(v) / any_value(n * width) AS density
FROM bins LEFT JOIN sample ON v >= lo AND (v < hi OR bin = 36)
GROUP BY bin, lo, hi
"""

CHART_DATASETS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, count(*) AS row_count,
        coalesce(sum(list_sum(list_value(*COLUMNS(*)))), 0)::BIGINT AS null_cells
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({query}))"""
    for name, query in {
        "revenue_vs_trips": REVENUE_VS_TRIPS,
        "payment_pivot": PAYMENT_PIVOT,
        "zone_pareto": ZONE_PARETO,
        "top_zones": TOP_ZONES,
        "speed_by_hour": SPEED_BY_HOUR,
        "week_profile": WEEK_PROFILE,
        "heatmap_revenue_per_trip": HEATMAP_REVENUE_PER_TRIP,
        "heatmap_trips": HEATMAP_TRIPS,
        "daily_distance_histogram": DAILY_DISTANCE_HISTOGRAM,
        "daily_distance_density": DAILY_DISTANCE_DENSITY,
        "duration_band": DURATION_BAND,
    }.items()
)
