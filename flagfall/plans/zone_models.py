"""Modeling jobs at the pickup zone and individual trip level."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import arima, duration_model, forecasting, series, zone_patterns
from flagfall.operators.arima_solver import Order
from flagfall.operators.hourly_demand import forecast_hourly_demand
from flagfall.operators.series import HORIZON_DAYS
from flagfall.operators.zones import join_zone_attribute
from flagfall.plans.inputs import (
    ZONE_KEYS,
    DEFAULT_YEAR,
    Source,
    load_zone_dimension,
    cached_clean_trips,
    load_daily_history,
    load_clean_trips,
)
from flagfall.session import checkpoint_df


def zone_daily_series(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return daily trip counts per zone, gap-filled between that zone's first and last day, with a 7-day lag."""
    return series.add_circular_lag(
        load_daily_history(spark, source, year, ZONE_KEYS), ZONE_KEYS
    )


def zone_forecast_baseline(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each zone with a baseline that repeats its previous year."""
    return series.forecast_baseline(
        load_daily_history(spark, source, year, ZONE_KEYS), horizon, ZONE_KEYS
    )


def zone_forecast_linear(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each zone with a separate linear regression."""
    return forecasting.linear_forecast(
        checkpoint_df(load_daily_history(spark, source, year, ZONE_KEYS)),
        horizon,
        ZONE_KEYS,
    )


def pooled_zone_forecast(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each zone that has at least a week of history, using one regression pooled across all zones."""
    history = checkpoint_df(load_daily_history(spark, source, year, ZONE_KEYS))
    return (
        forecasting.pooled_linear_forecast(history, horizon, ZONE_KEYS)
        .where("status = 'ok'")
        .drop("status")
    )


def zone_forecast_arima(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each zone with a separate seasonal ARIMA model. ``status`` explains any missing forecast."""
    forecast = forecasting.arima_forecast(
        load_daily_history(spark, source, year, ZONE_KEYS), horizon, ZONE_KEYS
    )
    return forecast.select(
        *ZONE_KEYS, "date", "step", "status", "arima", *arima.parameter_columns(), "mse"
    )


def zone_arima_order_search(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    candidates: Sequence[Order] = arima.CANDIDATE_ORDERS,
) -> DataFrame:
    """Select each zone's best ARIMA order from ``candidates`` and report its improvement over the default order."""
    return arima.search_orders(
        load_daily_history(spark, source, year, ZONE_KEYS), ZONE_KEYS, candidates
    )


def zone_hourly_demand_forecast(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast hourly trips per zone for the first ``horizon`` days of the next year."""
    return forecast_hourly_demand(
        load_clean_trips(spark, source, year), date(year + 1, 1, 1), horizon
    )


def zone_flow_rank(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the stationary distribution of cabs across zones from the year's trip flows."""
    shares = zone_patterns.zone_flow_rank(load_clean_trips(spark, source, year))
    enriched_df = join_zone_attribute(
        shares, load_zone_dimension(spark, source), "locationid"
    )
    return enriched_df.select(
        "locationid", "zone_name", "trips_out", "trips_in", "flow_share"
    )


def zone_profile_clusters(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by time-of-day demand profile, such as commuter, office and nightlife zones."""
    return zone_patterns.zone_profile_clusters(
        load_clean_trips(spark, source, year), clusters
    )


def trip_duration_model(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Train a model on ``year`` and predict the duration of every clean trip in the next year."""
    columns = [*duration_model.INPUT_COLUMNS, "trip_duration"]
    with cached_clean_trips(spark, source, year, columns) as train_df:
        model = duration_model.fit_duration_model(train_df)
    return model.predict(load_clean_trips(spark, source, year + 1).select(*columns))
