"""DuckDB SQL for the January and February 2020 actuals and the scores of submitted forecasts."""

from flagfall.plans.maintenance_sql import CURRENT_FILED_FORECASTS
from flagfall.plans.quality_sql import SOURCE_MONTH

HOLD_OUT_ROWS = f"""
SELECT tpep_pickup_datetime::DATE AS date, pulocationid
FROM raw_trips
WHERE {SOURCE_MONTH} IN ('2020-01', '2020-02') AND strftime(tpep_pickup_datetime, '%Y-%m') = {SOURCE_MONTH}
"""

DAILY_ACTUALS = (
    f"SELECT date, count(*) AS real_data FROM ({HOLD_OUT_ROWS}) GROUP BY date"
)

FILED_FORECAST_SCORECARD = f"""
WITH zone_actuals AS (SELECT date, pulocationid, count(*) AS trips FROM ({HOLD_OUT_ROWS}) GROUP BY ALL),
guesses AS (
    SELECT run_id, if(entries.pulocationid IS NULL, city.real_data, zone.trips) AS actual,
        unnest(['model_a', 'model_b', 'model_c']) AS model, unnest([model_a, model_b, model_c]) AS guess
    FROM ({CURRENT_FILED_FORECASTS}) entries
    LEFT JOIN ({DAILY_ACTUALS}) city ON city.date = forecast_date
    LEFT JOIN zone_actuals zone ON zone.date = forecast_date AND zone.pulocationid = entries.pulocationid
)
SELECT run_id, model, count(*) AS days, count(*) - count(guess) AS missing_days,
    if(missing_days = 0, sqrt(avg(pow(actual - guess, 2))), NULL) AS rmse,
    if(missing_days = 0, avg(abs(actual - guess)), NULL) AS mae,
    if(missing_days = 0, 100 * avg(abs(actual - guess) / actual), NULL) AS mape
FROM guesses WHERE actual > 0 GROUP BY run_id, model
"""
