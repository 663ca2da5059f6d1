from datetime import date

import pytest

from flagfall.operators import charts, density, zones
from flagfall.plans import charts as chart_jobs
from flagfall.plans import charts_sql
from flagfall.plans.outputs import OutputFolder
from tests.builders import NAN, make_clean_trips_df, make_df, make_trip, values
from tests.compare import assert_matches_sql


def numbers(spark, *sample):
    return make_df(spark, [(value,) for value in sample], v="double")


def test_published_datasets_match_sql(spark, awkward_dir, tmp_path):
    dataset_sizes = chart_jobs.chart_datasets(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    assert len(dataset_sizes) == 11
    for row in dataset_sizes:
        stored_df = OutputFolder(spark, str(tmp_path)).report(row.dataset)
        assert_matches_sql(
            stored_df, awkward_dir, getattr(charts_sql, row.dataset.upper())
        )


def test_date_range_is_inclusive(spark, awkward_dir):
    daily_df = chart_jobs.revenue_vs_trips(
        spark, awkward_dir, first=date(2019, 1, 31), last=date(2019, 2, 1)
    )
    assert values(daily_df, "date") == [date(2019, 1, 31), date(2019, 2, 1)]


def test_distinct_days_are_sorted_by_day_of_week(spark):
    hourly_df = make_df(spark, [(6, 1), (0, 2), (4, 3), (0, 4)], dow="int", hour="int")
    assert [row.day for row in charts.distinct_days(hourly_df).collect()] == [
        "Mon",
        "Fri",
        "Sun",
    ]


def test_top_zones_breaks_ties_by_lowest_zone_id(spark):
    rows = [("pickup", 9, 25), ("pickup", 5, 50), ("pickup", 7, 25)]
    totals_df = make_df(spark, rows, side="string", locationid="bigint", trips="bigint")
    top_df = zones.top_zones(zones.rank_zones(totals_df, ["side"]), 2)
    assert values(top_df, "locationid", "cumulative_pct") == [(5, 50), (7, 75)]


def test_zone_concentration_threshold_includes_exactly_half(spark):
    rows = [
        make_trip(minutes=10 + i, pulocationid=zone)
        for i, zone in enumerate([4, 4, 3, 3])
    ]
    yearly_df = zones.zone_concentration(make_clean_trips_df(spark, rows)).where(
        "side = 'pickup' AND period = '2019'"
    )
    assert values(yearly_df, "zones", "zones_for_half", "top_zone", "top_zone_pct") == [
        (2, 1, 3, 50)
    ]


def test_last_bin_includes_upper_edge(spark):
    histogram_df = density.density_histogram(
        numbers(spark, 0, 1, 2, 3, 4, None, NAN), "v", bins=2
    )
    assert values(histogram_df) == [(1, 0, 2, 2, 0.2), (2, 2, 4, 3, 0.3)]


def test_boundary_values_are_binned_by_reported_edges(spark):
    sample = [0.1 + tenths / 10 for tenths in range(37)]
    for bin_number, lo, hi, count, _ in values(
        density.density_histogram(numbers(spark, *sample), "v")
    ):
        assert count == sum(
            lo <= value and (value < hi or bin_number == 36) for value in sample
        )


def test_constant_input_has_centered_histogram_and_empty_kde(spark):
    histogram_df = density.density_histogram(numbers(spark, 3, 3), "v", bins=2)
    assert values(histogram_df) == [(1, 2.5, 3, 0, 0), (2, 3, 3.5, 2, 2)]
    assert density.kernel_density(numbers(spark, 3, 3), "v").collect() == []


def test_empty_input_returns_no_rows(spark):
    assert density.density_histogram(numbers(spark), "v").collect() == []
    assert density.kernel_density(numbers(spark), "v").collect() == []


def test_kde_uses_scotts_bandwidth(spark):
    first, middle, _ = values(
        density.kernel_density(numbers(spark, 0, 1, 2, 3, 4), "v", points=3),
        "x",
        "density",
    )
    assert first[0] == pytest.approx(-3 * 1.145977, abs=1e-5)
    assert middle == pytest.approx((2, 0.195149), abs=1e-6)
