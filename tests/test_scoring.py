from datetime import date

import numpy as np
import pandas as pd
import pytest

from flagfall.errors import MissingInputError
from flagfall.operators import evaluation
from flagfall.plans import forecasts, quality, scoring
from flagfall.plans.outputs import OutputFolder
from tests import brute_force
from tests.builders import get_file_mtimes, make_df, make_trip, values, write_tables
from tests.compare import assert_same_rows

METRIC_COLUMNS = ["days", "missing_days", "rmse", "mae", "mape"]


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float),
        np.asarray(expected, dtype=float),
        rtol=1e-7,
        atol=1e-7,
    )


def to_date_indexed_pandas(df) -> pd.DataFrame:
    pdf = df.toPandas()
    return pdf.set_index(pd.to_datetime(pdf.pop("date"))).sort_index()


def compute_baseline_and_linear_forecasts(trips: pd.Series) -> dict:
    return {
        "Baseline": brute_force.seasonal_naive_forecast(trips),
        "Linear_Reg": brute_force.linear_forecast(trips.ffill()),
    }


def test_scores_match_hand_computed_values(spark):
    rows = [("a", 0, 2), ("a", 10, 8), ("a", 20, 24), ("a", None, None)]
    rows += [("zero", 0, 1), ("gap", 5, None), ("gap", 5, 5)]
    predictions_df = make_df(
        spark, rows, name="string", real_data="bigint", guess="double"
    )
    scores = evaluation.score_models(predictions_df, ["guess"], ["name"])
    assert values(scores, "name", *METRIC_COLUMNS) == [
        ("a", 3, 0, pytest.approx(8**0.5), pytest.approx(8 / 3), pytest.approx(20)),
        ("gap", 2, 1, None, None, None),
        ("zero", 1, 0, 1, 1, None),
    ]


def test_mark_best_prefers_simpler_model_on_tie(spark):
    rmse_by_case = {
        "tie": (1.0000005, 1.0),
        "clear": (1.1, 1.0),
        "one": (None, 9.0),
        "none": (None, None),
    }
    rows = [
        (name, *score)
        for name, rmses in rmse_by_case.items()
        for score in zip(("Baseline", "Linear_Reg"), rmses)
    ]
    result_df = evaluation.mark_best(
        make_df(spark, rows, name="string", model="string", rmse="double"), ["name"]
    )
    assert values(result_df.where("is_best IS NOT false"), "name", "model") == [
        ("clear", "Linear_Reg"),
        ("one", "Linear_Reg"),
        ("tie", "Baseline"),
    ]


def test_city_forecasts_scores_and_charts_match_reference(spark, any_dir):
    trips = brute_force.city_trips(any_dir)
    actuals = brute_force.city_actuals(any_dir)
    arima = to_date_indexed_pandas(forecasts.forecast_arima(spark, any_dir)).arima
    expected = pd.DataFrame(
        {**compute_baseline_and_linear_forecasts(trips), "ARIMA": arima}
    )
    wide_forecasts = to_date_indexed_pandas(forecasts.demand_forecast(spark, any_dir))
    assert list(wide_forecasts.index) == list(expected.index)
    assert_close(wide_forecasts, expected)

    scorecard = scoring.model_scorecard(spark, any_dir).toPandas().set_index("model")
    assert sorted(scorecard.index) == sorted(expected)
    for model in expected:
        days, _, *errors = brute_force.scores(actuals, expected[model])
        assert_close(scorecard.loc[model], [days, *errors])

    joined = expected.join(actuals.dropna().rename("Real_Data"), how="inner")
    pivoted = to_date_indexed_pandas(scoring.forecast_by_model(spark, any_dir)).pivot(
        columns="model"
    )
    assert_close(pivoted.predicted[expected.columns], joined[expected.columns])
    assert_close(pivoted.real_data, joined[["Real_Data"] * 3])

    overlay = to_date_indexed_pandas(scoring.forecast_overlay(spark, any_dir))
    assert len(overlay) == 30 + joined.size
    for name, expected_series in {"Historical": trips.ffill()[-30:], **joined}.items():
        assert list(overlay[overlay.series == name].index) == list(
            expected_series.index
        )
        assert_close(overlay[overlay.series == name].value, expected_series)


def test_scoring_is_idempotent(spark, small_dir, tmp_path):
    initial_scores = scoring.model_scorecard(
        spark, small_dir, output_dir=str(tmp_path)
    ).toArrow()
    assert_same_rows(
        scoring.publish_scores(small_dir, OutputFolder(spark, str(tmp_path))),
        initial_scores,
    )
    with pytest.raises(MissingInputError, match="2020-03"):
        scoring.publish_scores(
            small_dir, OutputFolder(spark, str(tmp_path)), months=[1, 3]
        )


def test_short_series_uses_only_baseline_and_unmatched_dates_score_null(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_trips=[
            make_trip(),
            make_trip("2020-01-05 08:00:00"),
            make_trip("2020-02-05 08:00:00"),
        ],
    )
    assert values(forecasts.demand_forecast(spark, data_dir, horizon=1)) == [
        (date(2019, 1, 16), 1, None, None)
    ]
    assert (
        values(scoring.model_scorecard(spark, data_dir).drop("model"))
        == [(0, None, None, None)] * 3
    )


def test_forecast_rerun_reflects_changed_trips_and_reuses_only_current_kpis(
    spark, tmp_path
):
    one_trip_dir, two_trip_dir = (
        write_tables(
            tmp_path / str(n), raw_trips=[make_trip(), make_trip(minutes=12)][:n]
        )
        for n in (1, 2)
    )
    output = OutputFolder(spark, str(tmp_path / "out"))

    def run_baseline_forecast(data_dir):
        return values(
            forecasts.demand_forecast(
                spark, data_dir, horizon=1, output_dir=output.path
            ),
            "baseline",
        )

    assert (
        run_baseline_forecast(one_trip_dir),
        run_baseline_forecast(two_trip_dir),
    ) == ([1], [2])
    quality.clean_trips(spark, one_trip_dir, output_dir=output.path)
    assert run_baseline_forecast(one_trip_dir) == [1]
    mtimes_before = get_file_mtimes(output.report_path("kpi_daily"))
    assert run_baseline_forecast(one_trip_dir) == [1]
    assert get_file_mtimes(output.report_path("kpi_daily")) == mtimes_before


def test_bias_corrections_are_scored_on_raw_and_clean_counts(spark, any_dir):
    forecast = to_date_indexed_pandas(forecasts.forecast_arima(spark, any_dir))
    corrections = {
        "published": forecast.mse / 4,
        "uncorrected": 0,
        "half_variance": forecast.sigma2 / 2,
    }
    counts = {
        "raw": brute_force.city_actuals(any_dir),
        "clean": brute_force.city_actuals(any_dir, clean=True),
    }
    scorecard = (
        scoring.arima_bias_scorecard(spark, any_dir)
        .toPandas()
        .set_index(["actuals", "correction"])
    )
    assert len(scorecard) == len(counts) * len(corrections)
    for actuals_source, correction in scorecard.index:
        expected = brute_force.scores(
            counts[actuals_source],
            np.exp(forecast.log_forecast + corrections[correction]),
        )
        assert_close(
            scorecard.loc[(actuals_source, correction), METRIC_COLUMNS], expected
        )


def test_zone_scores_match_reference(spark, any_dir):
    trips_by_zone = brute_force.zone_trips(any_dir)
    actuals_by_zone = brute_force.zone_actuals(any_dir)
    scorecard = (
        scoring.zone_model_scorecard(spark, any_dir)
        .toPandas()
        .set_index(["pulocationid", "model"])
        .sort_index()
    )
    assert len(scorecard) == 2 * len(trips_by_zone)
    for zone, trips in trips_by_zone.items():
        actuals = actuals_by_zone.get(zone, pd.Series(dtype=float))
        expected = [
            brute_force.scores(actuals, forecast)
            for forecast in compute_baseline_and_linear_forecasts(trips).values()
        ]
        assert_close(scorecard.loc[zone][METRIC_COLUMNS], expected)
        baseline_rmse, linear_rmse = (metrics[2] for metrics in expected)
        baseline_is_best = (
            not np.isnan(baseline_rmse) and not baseline_rmse > linear_rmse + 1e-6
        )
        assert list(scorecard.loc[zone].is_best) == [
            baseline_is_best,
            not baseline_is_best and not np.isnan(linear_rmse),
        ]


def test_backtest_does_not_leak_future_data(spark, any_dir):
    trips = brute_force.city_trips(any_dir)
    origins = [day for day in trips.index[6:-60] if day.is_month_end]
    scores = (
        scoring.rolling_backtest(spark, any_dir)
        .toPandas()
        .set_index(["origin", "model"])
    )
    assert len(scores) == 2 * len(origins) > 0
    for origin in origins:
        for model, forecast in compute_baseline_and_linear_forecasts(
            trips[:origin]
        ).items():
            assert_close(
                scores.loc[(origin.date(), model), METRIC_COLUMNS],
                brute_force.scores(trips, forecast),
            )
