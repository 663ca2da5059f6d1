from datetime import date

import pytest

from flagfall.operators import series
from tests import brute_force
from tests.builders import make_daily_counts_df, make_df, values

KEYS = ["name"]


def collect_column(df, column):
    return [row[column] for row in df.orderBy("name", "date").collect()]


def test_missing_dates_are_added_and_forward_filled_per_series(spark):
    history = series.build_daily_history(
        make_daily_counts_df(spark, a=[5, None, None, 9], b=[None, 2]), KEYS
    )
    assert collect_column(history, "trips") == [5, None, None, 9, 2]
    assert collect_column(history, "historical") == [5, 5, 5, 9, 2]


def test_circular_lag_fills_first_week_from_last_week(spark):
    history = series.build_daily_history(
        make_daily_counts_df(spark, a=range(1, 11), b=range(1, 8), c=range(1, 7)), KEYS
    )
    lags = collect_column(series.add_circular_lag(history, KEYS), "lag_7")
    assert lags == [4, 5, 6, 7, 8, 9, 10, 1, 2, 3, *range(1, 8), *[None] * 6]


def test_baseline_forecast_repeats_short_series_and_preserves_gaps(spark):
    history = series.build_daily_history(
        make_daily_counts_df(spark, a=[5, None, 9], b=[4], c=range(1, 401)), KEYS
    )
    forecast = series.forecast_baseline(history, 4, KEYS)
    assert collect_column(forecast, "baseline") == [
        5,
        None,
        9,
        5,
        4,
        4,
        4,
        4,
        36,
        37,
        38,
        39,
    ]
    assert collect_column(forecast, "date")[:2] == [date(2019, 1, 4), date(2019, 1, 5)]
    with pytest.raises(ValueError, match="horizon"):
        series.forecast_baseline(history, 0, KEYS)


def test_last_n_days_is_applied_per_series(spark):
    assert collect_column(
        series.last_n_days(make_daily_counts_df(spark, a=[1, 2, 3], b=[7]), 2, KEYS),
        "trips",
    ) == [2, 3, 7]


def test_backtest_origin_requires_week_of_history_and_full_horizon(spark):
    daily_counts = make_daily_counts_df(
        spark,
        date(2019, 1, 25),
        enough=[1] * 17,
        late=[None, *[1] * 16],
        short=[1] * 16,
    )
    splits = series.build_backtest_splits(
        series.build_daily_history(daily_counts, KEYS), 10, KEYS
    )
    assert values(splits.groupBy("name", "origin").count()) == [
        ("enough", date(2019, 1, 31), 7)
    ]


def test_holidays_match_pandas(spark):
    dates_df = make_df(
        spark, [(date(1970, 1, 1),), (date(2100, 12, 31),), (None,)], day="date"
    )
    holidays = series.holiday_dimension(dates_df, "day")
    assert values(holidays, "date") == list(brute_force.HOLIDAYS.date)
    assert holidays.select("holiday_name").distinct().count() == 11


def test_holiday_dimension_is_empty_when_all_dates_are_null(spark):
    assert (
        series.holiday_dimension(make_df(spark, [(None,)], day="date"), "day").collect()
        == []
    )
