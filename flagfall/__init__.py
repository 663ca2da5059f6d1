"""Cab trip analytics on Spark: cleaning, KPIs, anomalies, forecasts and chart data."""

__version__ = "0.1.0"
