"""Test audit and diagnostic reports on small synthetic trip datasets against hand-computed values."""

from datetime import date, timedelta

import pytest

from flagfall.plans import anomalies, insights, quality
from tests.builders import make_trip, values, write_tables


def test_each_refund_cancels_at_most_one_trip(spark, tmp_path):
    matching_trips = [make_trip(), make_trip(), make_trip(payment_type=2)]
    refund = make_trip(total_amount=-12.0)
    expensive_trip = make_trip("2019-01-16 08:00:00", total_amount=36.0)
    unmatched_refund = make_trip("2019-02-01 08:00:00", total_amount=-5.0)
    rows = [
        *matching_trips,
        refund,
        refund,
        expensive_trip,
        expensive_trip | {"total_amount": -30.0},
        unmatched_refund,
    ]
    monthly_df = quality.refund_impact(spark, write_tables(tmp_path, raw_trips=rows))
    assert values(monthly_df) == [
        ("2019-01", 3, 2, 1, 60, 12, 20),
        ("2019-02", 0, 1, 0, 0, 0, None),
    ]


def test_trip_misfiled_in_two_months_counts_as_lost_once(spark, tmp_path):
    misfiled_trips = [
        make_trip(filed=month, minutes=minutes)
        for month in ("2019-02", "2019-03", "2019-03")
        for minutes in (10, 20)
    ]
    input_dir = write_tables(
        tmp_path,
        raw_trips=[
            *misfiled_trips,
            make_trip(minutes=20),
            make_trip(filed="2019-02", vendorid=3),
        ],
    )
    assert values(quality.misfiled_trips(spark, input_dir)) == [
        ("2019-02", "2019-01", 2, 1, 12),
        ("2019-03", "2019-01", 2, 0, 0),
    ]


def test_fare_reconciliation_uses_half_cent_tolerance(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        raw_trips=[
            make_trip(total_amount=total) for total in (12.0, 12.004, 14.5, 12.25, 11.0)
        ],
    )
    assert values(quality.fare_reconciliation(spark, input_dir)) == [
        ("2019-01", 1, 5, 2, 2.75, 1, 1)
    ]


def test_holiday_baseline_uses_same_weekday_and_month(spark, tmp_path):
    trip_counts = {"07-04": 1, "07-11": 3, "07-18": 5, "07-05": 9, "08-01": 9}
    rows = [
        make_trip(f"2019-{day} 08:0{minute}:00")
        for day, count in trip_counts.items()
        for minute in range(count)
    ]
    dips_by_date = {
        day: metrics
        for day, *metrics in values(
            insights.holiday_dips(spark, write_tables(tmp_path, raw_trips=rows))
        )
    }
    assert len(dips_by_date) == 10
    assert dips_by_date[date(2019, 7, 4)] == [1, 12, 4, 48, 25, 25]
    assert dips_by_date[date(2019, 12, 25)] == [0, 0, None, None, None, None]


def test_zones_contributing_to_demand_spike_are_ranked_by_excess_trips(spark, tmp_path):
    mondays = [date(2019, 1, 7) + timedelta(7 * week) for week in range(20)]
    baseline_trips = [
        make_trip(f"{day} 08:00:00", pulocationid=zone)
        for day in mondays
        for zone in (1, 2)
    ]
    spike_trips = [
        make_trip(f"{mondays[3]} 08:{10 + n}:00", pulocationid=zone)
        for n, zone in enumerate([2, 3, 3] * 10)
    ]
    zones_df = anomalies.zones_behind_anomalies(
        spark, write_tables(tmp_path, raw_trips=baseline_trips + spike_trips)
    )
    assert values(zones_df) == [
        (mondays[3], 8, 1, "High Demand", 3, 20, 1, 19),
        (mondays[3], 8, 2, "High Demand", 2, 11, 1.5, pytest.approx(9.5)),
    ]


def test_vendor_quality_counts_total_and_single_rule_failures(spark, tmp_path):
    rows = [
        make_trip(),
        *[make_trip(payment_type=9)] * 2,
        make_trip(payment_type=9, passenger_count=12),
        make_trip(vendorid=2),
    ]
    report_df = quality.vendor_quality(spark, write_tables(tmp_path, raw_trips=rows))
    assert report_df.count() == 2 * 13
    assert values(report_df.where("failed_rows > 0")) == [
        ("2019-01", 1, "qa_passenger_count", 4, 1, 0, 25),
        ("2019-01", 1, "qa_payment_type", 4, 3, 2, 75),
    ]
