"""DuckDB reference queries for the insight jobs' 2019 results."""

from flagfall.plans.charts_sql import TRIP_ENDS
from flagfall.plans.forecasts_sql import HOLIDAYS
from flagfall.plans.ingest_sql import ZONE_DIMENSION
from flagfall.plans.kpis_sql import KEYED_TRIPS, KPI_DAILY

REVENUE_GAP_BY_MONTH = f"""
WITH daily AS ({KPI_DAILY})
SELECT strftime(date, '%Y-%m') AS month, count(*) AS days, sum(total_money) / sum(trips) AS revenue_per_trip,
    100 * (sum(total_money) / sum(trips) / (SELECT sum(total_money) / sum(trips) FROM daily) - 1) AS gap_pct,
    CASE WHEN min(trips) < max(trips) AND min(total_money) < max(total_money) THEN corr(trips, total_money) END
        AS correlation
FROM daily GROUP BY 1
"""

HOLIDAY_DIPS = f"""
WITH daily AS ({KPI_DAILY}), holidays AS (SELECT date FROM ({HOLIDAYS}) WHERE year(date) = 2019),
compared AS (
    SELECT holidays.date, coalesce(own.trips, 0) AS trips, coalesce(own.total_money, 0) AS total_money,
        avg(other.trips) AS usual_trips, avg(other.total_money) AS usual_money
    FROM holidays
    LEFT JOIN daily own USING (date)
    LEFT JOIN (SELECT * FROM daily ANTI JOIN holidays USING (date)) other
        ON month(other.date) = month(holidays.date) AND isodow(other.date) = isodow(holidays.date)
    GROUP BY 1, 2, 3
)
SELECT *, 100 * trips / usual_trips AS trips_pct_of_usual, 100 * total_money / usual_money AS money_pct_of_usual
FROM compared
"""

HOUR_VALUE_PROFILE = f"""
WITH airports AS (SELECT locationid FROM ({ZONE_DIMENSION}) WHERE service_zone = 'Airports')
SELECT hour, count(*) AS trips, avg(total_amount) AS revenue_per_trip, avg(trip_distance) AS distance_mean,
    100 * avg(airport::INT) AS airport_pct, avg(total_amount) FILTER (airport) AS airport_revenue_per_trip,
    avg(total_amount) FILTER (NOT airport) AS other_revenue_per_trip
FROM (SELECT *, pulocationid IN (FROM airports) OR dolocationid IN (FROM airports) AS airport FROM ({KEYED_TRIPS}))
GROUP BY hour
"""

ZONE_CONCENTRATION = f"""
WITH totals AS (
    SELECT side, period, locationid, count(*) AS trips
    FROM (SELECT *, unnest([month, '2019']) AS period FROM ({TRIP_ENDS})) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(trips) OVER ranking AS so_far,
        sum(trips) OVER (PARTITION BY side, period) AS overall
    FROM totals WINDOW ranking AS (PARTITION BY side, period ORDER BY trips DESC, locationid)
)
SELECT side, period, count(*) AS zones, min(place) FILTER (2 * so_far >= overall) AS zones_for_half,
    min(locationid) FILTER (place = 1) AS top_zone, 100 * max(trips) / sum(trips) AS top_zone_pct
FROM ranked GROUP BY ALL
"""
