"""Fit several demand models to every series and collect their forecasts for comparison."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from flagfall.operators import arima, regression, series
from flagfall.operators.joins import null_safe_join
from flagfall.operators.series import HORIZON_DAYS

# Maps each model's forecast column to its display name in reports.
MODELS = {"baseline": "Baseline", "linear_reg": "Linear_Reg", "arima": "ARIMA"}


def linear_forecast(
    history: DataFrame, horizon: int = HORIZON_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit a separate linear regression to each series and forecast with it."""
    history = series.repartition_series(history, keys)
    models = regression.fit_linear(
        regression.build_training_features(history, keys), keys
    )
    return regression.forecast_linear(history, models, horizon, keys)


def pooled_linear_forecast(
    history: DataFrame, horizon: int = HORIZON_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit one pooled regression across all series, then forecast each series from its own last week."""
    history = series.repartition_series(history, keys)
    model = regression.fit_linear(regression.build_training_features(history, keys))
    return regression.forecast_linear(history, model, horizon, keys)


def arima_forecast(
    history: DataFrame, horizon: int = HORIZON_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit a separate seasonal ARIMA model to each series and forecast with it."""
    return arima.forecast_sarimax(arima.fit_sarimax(history, keys), horizon)


def forecast_all(
    history: DataFrame,
    horizon: int = HORIZON_DAYS,
    keys: Sequence[str] = (),
    models: Sequence[str] = tuple(MODELS),
) -> DataFrame:
    """Return one row per series and forecast day, with a column per model. Each model rescans ``history``."""
    forecasters = {
        "baseline": series.forecast_baseline,
        "linear_reg": linear_forecast,
        "arima": arima_forecast,
    }
    join_keys = [*keys, "date"]
    forecasts = (
        forecasters[model](history, horizon, keys).select(*join_keys, model)
        for model in models
    )
    return reduce(
        lambda left, right: null_safe_join(left, right, join_keys, "left"), forecasts
    )
