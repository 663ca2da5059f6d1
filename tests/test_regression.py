import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import lit, map_from_arrays

from flagfall.operators import forecasting, regression, series
from flagfall.plans import forecasts, zone_models
from flagfall.session import checkpoint_df
from tests import brute_force
from tests.builders import make_daily_counts_df, values


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float), expected, rtol=1e-7, atol=1e-7
    )


def test_city_fit_and_forecast_match_ordinary_least_squares(spark, any_dir):
    history = brute_force.city_trips(any_dir).ffill()
    coefficients = dict(forecasts.linear_demand_fit(spark, any_dir).collect())
    assert_close(
        [coefficients.pop(term) for term in regression.TERMS],
        brute_force.fit_linear_regression(history),
    )
    assert not coefficients

    forecast = forecasts.forecast_linear(spark, any_dir).toPandas().sort_values("step")
    assert list(forecast.date) == list(brute_force.forecast_dates(history).date)
    assert list(forecast.step) == list(range(60))
    assert_close(forecast.linear_reg, brute_force.linear_forecast(history))


def test_fitted_values_match_mllib(spark, data_dir):
    features = checkpoint_df(forecasts.forecast_features(spark, data_dir))
    independent_terms = [
        term
        for term in regression.TERMS
        if term not in ("intercept", "day_0", "month_1")
    ]
    vectors = VectorAssembler(
        inputCols=independent_terms, outputCol="features"
    ).transform(features)
    model = LinearRegression(labelCol="target", solver="normal").fit(vectors)
    predictions = model.transform(vectors).drop("features").toPandas()
    (coefficients,) = regression.fit_linear(features).first()
    assert_close(
        predictions.assign(intercept=1)[list(coefficients)]
        @ list(coefficients.values()),
        predictions.prediction,
    )


def test_each_zone_is_forecast_independently(spark, any_dir):
    histories = {
        zone: trips.ffill() for zone, trips in brute_force.zone_trips(any_dir).items()
    }
    zone_forecasts = (
        zone_models.zone_forecast_linear(spark, any_dir)
        .toPandas()
        .sort_values("date")
        .groupby("pulocationid")
    )
    assert zone_forecasts.groups.keys() == histories.keys()
    for zone, rows in zone_forecasts:
        assert set(rows.status) == {"ok" if len(histories[zone]) >= 7 else "too_short"}
        assert list(rows.date) == list(brute_force.forecast_dates(histories[zone]).date)
        assert_close(rows.linear_reg, brute_force.linear_forecast(histories[zone]))


def test_pooled_model_shares_coefficients_across_zones(spark, any_dir):
    histories = {
        zone: trips.ffill()
        for zone, trips in brute_force.zone_trips(any_dir).items()
        if len(trips) >= 7
    }
    pooled_coefficients = brute_force.fit_linear_regression(*histories.values())
    zone_forecasts = (
        zone_models.pooled_zone_forecast(spark, any_dir)
        .toPandas()
        .sort_values("date")
        .groupby("pulocationid")
    )
    assert zone_forecasts.groups.keys() == histories.keys()
    for zone, rows in zone_forecasts:
        assert_close(
            rows.linear_reg,
            brute_force.linear_forecast(histories[zone], pooled_coefficients),
        )


def test_underdetermined_fits_use_minimum_norm_solution(spark):
    samples = {
        "one week": [3, 9, 4, 7, 1, 8, 2],
        "eight days": [3, 9, 4, 7, 1, 8, 2, 6],
        "constant": [4] * 40,
        "periodic": [3, 9, 4, 7, 1, 8, 2] * 10,
    }
    history = series.build_daily_history(
        make_daily_counts_df(spark, **samples), ["name"]
    )
    for name, coefficients in regression.fit_linear(
        regression.build_training_features(history, ["name"]), ["name"]
    ).collect():
        expected = brute_force.fit_linear_regression(
            brute_force.as_series(samples[name])
        )
        assert_close([coefficients[term] for term in regression.TERMS], expected)


def test_large_daily_counts_preserve_precision(spark):
    counts = np.random.default_rng(2).poisson(200, 365)
    history = series.build_daily_history(
        make_daily_counts_df(spark, huge=counts * 10**10)
    )
    forecast = forecasting.linear_forecast(history).orderBy("date").toPandas()
    assert_close(
        forecast.linear_reg / 1e10,
        brute_force.linear_forecast(brute_force.as_series(counts)),
    )


def test_recursive_forecast_uses_predictions_as_weekly_lag(spark):
    weights = dict.fromkeys(regression.TERMS, 0.0) | {"intercept": 10.0, "lag_7": 0.5}
    coefficients = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    model = spark.range(1).select(coefficients.alias("coefficients"))
    forecast = regression.forecast_linear(
        series.build_daily_history(make_daily_counts_df(spark, a=[100] * 9)),
        model,
        horizon=21,
    )
    assert values(forecast, "step", "linear_reg") == list(
        enumerate([60] * 7 + [40] * 7 + [30] * 7)
    )


@pytest.mark.parametrize("counts", [[], [5, 6, 7]])
def test_history_shorter_than_a_week_produces_no_model(spark, counts):
    history = series.build_daily_history(make_daily_counts_df(spark, a=counts))
    assert (
        regression.explode_coefficients(
            regression.fit_linear(regression.build_training_features(history))
        ).collect()
        == []
    )
