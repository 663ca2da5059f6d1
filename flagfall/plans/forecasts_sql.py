"""DuckDB reference queries for the holiday calendar, the citywide 2019 series and its seasonal naive forecast."""

from flagfall.plans.kpis_sql import KEYED_TRIPS

HOLIDAYS = """
WITH days AS (
    SELECT day::DATE AS day, strftime(day, '%m-%d') AS month_day,
        strftime(day, '%b %a ') || ((dayofmonth(day) + 6) // 7) AS nth
    FROM (SELECT unnest(generate_series(DATE '1969-01-01', DATE '2101-01-01', INTERVAL 1 DAY)) AS day)
), named AS (
    SELECT day + CASE isodow(day) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS date, CASE
        WHEN month_day = '01-01' THEN 'New Year''s Day'
        WHEN nth = 'Jan Mon 3' AND year(day) >= 1986 THEN 'Martin Luther King Jr. Day'
        WHEN nth = 'Feb Mon 3' THEN 'Washington''s Birthday'
        WHEN nth LIKE 'May Mon %' AND month(day + 7) = 6 THEN 'Memorial Day'
        WHEN month_day = '06-19' AND year(day) >= 2021 THEN 'Juneteenth'
        WHEN month_day = '07-04' THEN 'Independence Day'
        WHEN nth = 'Sep Mon 1' THEN 'Labor Day'
        WHEN nth = 'Oct Mon 2' THEN 'Columbus Day'
        WHEN month_day = '11-11' THEN 'Veterans Day'
        WHEN nth = 'Nov Thu 4' THEN 'Thanksgiving Day'
        WHEN month_day = '12-25' THEN 'Christmas Day'
    END AS holiday_name
    FROM days
)
SELECT * FROM named WHERE holiday_name IS NOT NULL
"""

HOLIDAY_DIMENSION = f"""
SELECT * FROM ({HOLIDAYS})
WHERE date BETWEEN (SELECT min(tpep_pickup_datetime)::DATE FROM raw_trips)
    AND (SELECT max(tpep_pickup_datetime)::DATE FROM raw_trips)
"""


def daily_series_sql(key_expr: str) -> str:
    """Build SQL for a gap-filled daily series with a circular 7-day lag per ``key_expr``, aliased as ``series``."""
    return f"""
    WITH counts AS (SELECT {key_expr} AS series, date, count(*) AS trips FROM ({KEYED_TRIPS}) GROUP BY ALL),
    spine AS (
        SELECT series, min(date) AS first_date, max(date) AS last_date,
            unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM counts GROUP BY series
    ), filled AS (
        SELECT spine.*, if(counts.date = spine.date, trips, NULL) AS trips, counts.trips AS historical
        FROM spine ASOF JOIN counts ON spine.series = counts.series AND spine.date >= counts.date
    )
    SELECT today.*, if(today.last_date - today.first_date >= 6, earlier.historical, NULL) AS lag_7
    FROM filled today LEFT JOIN filled earlier ON earlier.series = today.series AND earlier.date = if(
        today.date - today.first_date >= 7, today.date - 7, today.last_date - 6 + (today.date - today.first_date)::INT
    )"""


def baseline_forecast_sql(key_expr: str) -> str:
    """Build SQL for a 60-day seasonal naive forecast of each series from ``daily_series_sql``."""
    return f"""
    WITH history AS ({daily_series_sql(key_expr)}),
    steps AS (
        SELECT series, max(date) AS last_date, least(count(*), 365)::INT AS n, unnest(range(60))::INT AS step
        FROM history GROUP BY series
    )
    SELECT steps.series, steps.last_date + step + 1 AS date, step, trips::DOUBLE AS baseline
    FROM steps JOIN history ON history.series = steps.series AND history.date = steps.last_date - n + 1 + step % n"""


_CITY_SERIES_KEY = "'city'"
FORECAST_HISTORY = (
    f"SELECT date, trips, historical FROM ({daily_series_sql(_CITY_SERIES_KEY)})"
)
FORECAST_BASELINE = (
    f"SELECT date, step, baseline FROM ({baseline_forecast_sql(_CITY_SERIES_KEY)})"
)

FORECAST_FEATURES = f"""
SELECT date, (date IN (SELECT date FROM ({HOLIDAYS})))::INT AS is_holiday,
    {", ".join(f"(isodow(date) = {day + 1})::INT AS day_{day}" for day in range(7))},
    {", ".join(f"(month(date) = {month})::INT AS month_{month}" for month in range(1, 13))},
    lag_7, historical AS target
FROM ({daily_series_sql(_CITY_SERIES_KEY)})
WHERE lag_7 IS NOT NULL
"""
