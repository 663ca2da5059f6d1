from datetime import date, datetime, timedelta

import pytest

from flagfall.operators import anomalies, incidents
from flagfall.plans.outputs import REPORTS
from tests.builders import make_df, values

MONDAY = date(2019, 1, 7)


def series(spark, rows):
    return make_df(spark, rows, **REPORTS["kpi_hourly_timeseries"].columns)


def make_weekly_slot_rows(
    trip_counts, hour=8, start_date=MONDAY, speed=lambda week: 12.0
):
    """Build hourly KPI rows for the same weekday and hour in consecutive weeks."""
    return [
        (start_date + timedelta(7 * week), hour, count, speed(week), 50.0, 10.0)
        for week, count in enumerate(trip_counts)
    ]


def test_detects_high_and_low_demand(spark):
    hourly_df = series(
        spark,
        make_weekly_slot_rows([10] * 15 + [100], hour=8)
        + make_weekly_slot_rows([100] * 15 + [10], hour=9),
    )
    assert values(
        anomalies.anomaly_report(hourly_df), "hour", "z_trips", "anomaly_type"
    ) == [
        (8, pytest.approx(3.75), "High Demand"),
        (9, pytest.approx(-3.75), "Low Demand"),
    ]
    assert anomalies.anomaly_report(hourly_df, threshold=3.75).collect() == []


def test_constant_and_single_row_slots_score_zero_despite_floating_point_error(spark):
    noisy_rows = make_weekly_slot_rows(
        [5] * 20, speed=lambda week: 0.3 if week == 0 else 0.1 + 0.2
    )
    scores_df = anomalies.seasonal_zscores(
        series(spark, noisy_rows + make_weekly_slot_rows([7], hour=9))
    )
    assert set(values(scores_df, *anomalies.Z_SCORE_MEASURES)) == {(0, 0, 0)}


def test_labels_are_one_sided_for_speed_and_price(spark):
    scores_df = make_df(
        spark,
        [(3, -3, 3), (0, 4, -4), (4, -4, 4), (-4, 0, 4)],
        **dict.fromkeys(anomalies.Z_SCORE_MEASURES, "double")
    )
    assert [
        row.anomaly_type for row in anomalies.label_anomalies(scores_df).collect()
    ] == [
        "Normal",
        "Normal",
        "High Demand, Traffic Jam, High Price",
        "Low Demand, High Price",
    ]


def test_slot_without_baseline_scores_zero(spark):
    baselines_df = anomalies.seasonal_baselines(
        series(spark, make_weekly_slot_rows([9, 10, 11]))
    )
    scores_df = anomalies.zscores_against_baselines(
        series(
            spark, make_weekly_slot_rows([15]) + make_weekly_slot_rows([500], hour=3)
        ),
        baselines_df,
    )
    assert values(scores_df, "hour", "z_trips") == [(3, 0), (8, 5)]


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    outliers = [10**power for power in range(2, 14)]
    flagged_df = anomalies.clipped_volume_anomalies(
        series(
            spark,
            make_weekly_slot_rows([10] * 30 + outliers)
            + make_weekly_slot_rows([1], hour=9),
        )
    )
    assert values(flagged_df, "round_no", "trips") == list(
        enumerate(reversed(outliers), start=1)
    )


def test_episode_spans_midnight_and_includes_hours_without_trips(spark):
    rows = [
        row
        for day in range(7)
        for hour in range(24)
        for row in make_weekly_slot_rows([10] * 16, hour, MONDAY + timedelta(day))
    ]
    anomalous_hour = (date(2019, 1, 31), 22)
    missing_hours = [
        (date(2019, 1, 31), 23),
        (date(2019, 2, 1), 0),
        (date(2019, 3, 10), 2),
    ]
    rows = [
        (*row[:2], 1, 2.0, *row[4:]) if row[:2] == anomalous_hour else row
        for row in rows
        if row[:2] not in missing_hours
    ]
    assert values(incidents.anomaly_episodes(series(spark, rows))) == [
        (
            datetime(2019, 1, 31, 22),
            datetime(2019, 2, 1, 0),
            3,
            2,
            1,
            "Low Demand, Traffic Jam, No Trips",
        ),
        (datetime(2019, 3, 10, 2), datetime(2019, 3, 10, 2), 1, 1, 0, "No Trips"),
    ]
