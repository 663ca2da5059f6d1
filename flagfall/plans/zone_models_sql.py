"""DuckDB SQL for the 2019 daily series and baseline forecasts per zone."""

from flagfall.plans.forecasts_sql import daily_series_sql, baseline_forecast_sql

ZONE_DAILY_SERIES = f"""
SELECT series AS pulocationid, date, trips, historical, lag_7 FROM ({daily_series_sql("pulocationid")})
"""

ZONE_FORECAST_BASELINE = f"SELECT series AS pulocationid, date, step, baseline FROM ({baseline_forecast_sql('pulocationid')})"
