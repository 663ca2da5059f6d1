from datetime import date

import numpy as np
import pytest

from flagfall.operators import arima, series
from flagfall.plans import forecasts, scoring, zone_models
from tests import brute_force
from tests.brute_force import ARIMA_TERMS, DenseArimaModel
from tests.builders import make_daily_counts_df, values


def simulate_arima(ar, ma, days, seed, noise_std=0.05):
    """Return the cumulative sum of a simulated ARMA process with the given lag polynomials."""
    shocks = np.convolve(
        np.random.default_rng(seed).normal(0, noise_std, days + 500), ma
    )[: days + 500]
    diffs = [0.0] * len(ar)
    for shock in shocks:
        diffs.append(shock - np.dot(ar[1:], diffs[: -len(ar) : -1]))
    return np.cumsum(diffs[-days:])


def assert_maximizes_likelihood(history, rows) -> DenseArimaModel:
    (parameters,) = rows[ARIMA_TERMS].drop_duplicates().to_dict("records")
    reference = DenseArimaModel(history, **parameters)
    assert reference.admissible
    assert brute_force.max_local_likelihood_gain(history, parameters) < 0.02
    np.testing.assert_allclose(rows.mse, reference.mse, rtol=1e-6)
    return reference


def test_city_fit_maximizes_exact_likelihood(spark, any_dir):
    history = brute_force.city_trips(any_dir).ffill()
    fit_pdf = forecasts.seasonal_arima_fit(spark, any_dir).toPandas()
    assert list(fit_pdf.days) == [len(history)]
    assert fit_pdf.log_likelihood[0] == pytest.approx(
        assert_maximizes_likelihood(history, fit_pdf).log_likelihood, abs=1e-5
    )


def test_city_forecast_matches_conditional_expectation(spark, any_dir):
    history = brute_force.city_trips(any_dir).ffill()
    forecast_pdf = (
        forecasts.forecast_arima(spark, any_dir).toPandas().sort_values("step")
    )
    reference = assert_maximizes_likelihood(history, forecast_pdf)
    forecast_dates = brute_force.forecast_dates(history)
    assert list(forecast_pdf.date) == list(forecast_dates.date)
    assert list(forecast_pdf.is_holiday) == list(
        forecast_dates.isin(brute_force.HOLIDAYS)
    )
    np.testing.assert_allclose(
        forecast_pdf.log_forecast, reference.log_forecast, atol=1e-6
    )
    np.testing.assert_allclose(
        forecast_pdf.arima,
        np.exp(reference.log_forecast + reference.mse / 4),
        rtol=1e-6,
    )


def test_each_zone_has_maximum_likelihood_fit_or_failure_status(spark, small_dir):
    histories = {
        zone: trips.ffill() for zone, trips in brute_force.zone_trips(small_dir).items()
    }
    forecasts_by_zone = (
        zone_models.zone_forecast_arima(spark, small_dir)
        .toPandas()
        .sort_values("step")
        .groupby("pulocationid")
    )
    assert forecasts_by_zone.groups.keys() == histories.keys()
    for zone, rows in forecasts_by_zone:
        history = histories[zone]
        expected_status = (
            "too_short"
            if len(history) < 28
            else "constant" if history.nunique() == 1 else "ok"
        )
        assert list(rows.status) == [expected_status] * 60
        if expected_status == "ok":
            reference = assert_maximizes_likelihood(history, rows)
            np.testing.assert_allclose(
                rows.arima,
                np.exp(reference.log_forecast + reference.mse / 4),
                rtol=1e-5,
            )
        else:
            assert rows[["arima", "mse", *ARIMA_TERMS]].isna().all(axis=None)


def test_failed_fits_report_status_without_affecting_other_series(spark):
    holiday_effect_only = 1 + brute_force.as_series([0] * 60).index.isin(
        brute_force.HOLIDAYS
    )
    daily_df = make_daily_counts_df(
        spark,
        exact=holiday_effect_only,
        flat=[3] * 28,
        short=range(1, 28),
        weekly=[3, 9, 4, 7, 1, 8, 2] * 4,
    )
    models_df = arima.fit_sarimax(
        series.build_daily_history(daily_df, ["name"]), ["name"]
    )
    forecast_df = arima.forecast_sarimax(models_df, 1, bias_weight=0)
    assert values(forecast_df, "name", "status", "arima") == [
        ("exact", "not_converged", None),
        ("flat", "constant", None),
        ("short", "too_short", None),
        ("weekly", "ok", pytest.approx(3, rel=0.02)),
    ]


@pytest.mark.parametrize("days", [28, 60])
def test_singular_fit_on_noiseless_series_is_rejected_and_logged(spark, caplog, days):
    history_df = series.build_daily_history(
        make_daily_counts_df(spark, a=[1, 2] * (days // 2))
    )
    assert forecasts.fit_city_arima(history_df).collect() == []
    assert "not_converged" in caplog.text


def test_failed_city_fit_is_logged(spark, caplog):
    holiday_effect_only = 1 + brute_force.as_series([0] * 60).index.isin(
        brute_force.HOLIDAYS
    )
    assert (
        forecasts.fit_city_arima(
            series.build_daily_history(
                make_daily_counts_df(spark, a=holiday_effect_only)
            )
        ).collect()
        == []
    )
    assert "60 days of history, so it has no forecast: not_converged" in caplog.text


def test_prediction_intervals_match_conditional_variance_and_report_coverage(
    spark, any_dir
):
    history = brute_force.city_trips(any_dir).ffill()
    actuals = brute_force.city_actuals(any_dir)
    intervals_by_level = (
        scoring.forecast_intervals(spark, any_dir)
        .toPandas()
        .sort_values("step")
        .groupby("level")
    )
    for (_, rows), z in zip(intervals_by_level, (1.2815516, 1.9599640), strict=True):
        reference = assert_maximizes_likelihood(history, rows)
        observed = actuals.reindex(brute_force.forecast_dates(history))
        lower = np.exp(reference.log_forecast - z * reference.log_se)
        upper = np.exp(reference.log_forecast + z * reference.log_se)
        np.testing.assert_allclose(
            rows[["log_se", "lower_bound", "upper_bound"]].T,
            [reference.log_se, lower, upper],
            1e-5,
        )
        assert list(rows.covered.isna()) == list(observed.isna())
        np.testing.assert_allclose(
            rows.coverage_pct,
            100 * observed.between(lower, upper).sum() / observed.count(),
        )
