import csv
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, rand

from flagfall.errors import MissingInputError
from flagfall.operators import kpi, sketches
from flagfall.operators.grains import Grains
from flagfall.plans import kpis, kpis_sql, quality
from flagfall.plans.outputs import REPORTS, OutputFolder
from flagfall.schema import PICKUP
from tests.builders import make_clean_trips_df, make_trip, values
from tests.compare import assert_same_rows, run_sql


def assert_within_rank_error(estimate, sample, quantile, rank_error):
    sorted_sample = np.sort(sample)
    count = len(sorted_sample)
    ranks = np.clip(
        [
            np.floor((quantile - rank_error) * count),
            np.ceil((quantile + rank_error) * count) + 1,
        ],
        1,
        count,
    )
    lower_bound, upper_bound = sorted_sample[ranks.astype(int) - 1]
    assert lower_bound <= estimate <= upper_bound


def test_calendar_keys(spark):
    keyed_df = kpi.add_calendar_keys(
        make_clean_trips_df(spark, [make_trip("2019-01-06 23:55:00")])
    )
    assert values(keyed_df, "date", "year", "month", "week_start", "dow", "hour") == [
        (date(2019, 1, 6), 2019, "2019-01", date(2018, 12, 31), 6, 23)
    ]


def test_week_spanning_two_months_averages_per_month_stats_unless_pooled(spark):
    rows = [
        *(make_trip("2019-01-31 08:00:00", minutes) for minutes in (10, 20, 30)),
        make_trip("2019-02-01 08:00:00", 100),
    ]
    columns = ("week_start", "trips", "duration_mean", "duration_p50")
    assert values(kpi.kpi_weekly(make_clean_trips_df(spark, rows)), *columns) == [
        (date(2019, 1, 28), 4, 60, 60)
    ]
    assert values(
        kpi.kpi_weekly(make_clean_trips_df(spark, rows), pooled=True), *columns
    ) == [(date(2019, 1, 28), 4, 40, 25)]


def test_multi_grain_aggregation_matches_separate_aggregations(spark, small_dir):
    trips_df = quality.clean_trips(spark, small_dir)
    grains = [[], ["vendorid", "week_start"], ["year", "dolocationid"]]
    for keys, grain_df in zip(grains, kpi.aggregate_kpis_by_grain(trips_df, grains)):
        assert_same_rows(grain_df, kpi.aggregate_kpis(trips_df, keys))
    with pytest.raises(ValueError, match="whole numbers"):
        kpi.aggregate_kpis_by_grain(trips_df, [["store_and_fwd_flag"]])


@pytest.mark.parametrize("max_sorted_values", [10**6, 40])
def test_only_grains_over_sort_limit_need_more_than_three_passes(
    spark, small_dir, monkeypatch, max_sorted_values
):
    trips_df = quality.clean_trips(spark, small_dir)
    grains = [["date"], [], ["date", "pulocationid"]]
    stack_calls, original_stack = [], Grains.stack

    def spy_stack(self, df, grain_ids=None):
        stack_calls.append(grain_ids)
        return original_stack(self, df, grain_ids)

    monkeypatch.setattr(Grains, "stack", spy_stack)
    kpi_dfs = kpi.aggregate_kpis_by_grain(
        trips_df, grains, max_sorted_values=max_sorted_values
    )
    assert stack_calls[2:-1] == ([[1]] if max_sorted_values == 40 else [])
    assert not any(df.inputFiles() for df in kpi_dfs)
    assert_same_rows(kpi_dfs[1], kpi.aggregate_kpis(trips_df, []))


def test_empty_input_returns_empty_table(spark):
    assert (
        kpi.kpi_daily(make_clean_trips_df(spark, [make_trip(vendorid=3)])).collect()
        == []
    )


def test_published_tables_are_consistent_and_sorted_after_rerun(
    spark, small_dir, tmp_path
):
    kpis.kpi_tables(spark, small_dir, output_dir=str(tmp_path))
    kpis_pdf = kpis.kpi_tables(spark, small_dir, output_dir=str(tmp_path)).toPandas()
    out = OutputFolder(spark, str(tmp_path))
    totals = kpis_pdf.groupby("kpi_table")[
        ["trips", "total_money", "trip_pct", "money_pct"]
    ].sum()
    assert set(totals.trips) == {out.clean_trips().count()}
    assert np.allclose(totals.total_money, totals.total_money.iloc[0])
    assert np.allclose(
        totals.drop("kpi_hourly_timeseries")[["trip_pct", "money_pct"]], 100
    )

    (part_file,) = Path(out.report_path("kpi_monthly_pickup")).glob("part-*.csv")
    header, *lines = csv.reader(part_file.read_text().splitlines())
    keys = [(line[0], int(line[1])) for line in lines]
    assert part_file.parent.name == "kpi_monthly_pickup_2019.csv"
    assert header == list(REPORTS["kpi_monthly_pickup"].columns)
    assert keys == sorted(keys)


def test_publishing_requires_clean_trips(spark):
    with pytest.raises(MissingInputError, match="no clean trips of 2019"):
        kpis.publish_kpi_tables(OutputFolder(spark))


def test_approximate_percentiles_are_within_rank_error(spark, any_dir):
    trips_by_month = dict(
        list(run_sql(any_dir, kpis_sql.KEYED_TRIPS).to_pandas().groupby("month"))
    )
    rows = kpis.approx_kpi_percentiles(spark, any_dir).collect()
    assert {row.month: row.trips for row in rows} == {
        month: len(trips) for month, trips in trips_by_month.items()
    }
    for row in rows:
        for name, (column, quantile) in kpi.PERCENTILES.items():
            assert_within_rank_error(
                row[name], trips_by_month[row.month][column], quantile, 0.001
            )


def test_merged_sketches_match_pooled_statistics(spark, any_dir):
    periods_sql = f"""
        SELECT grain, date_trunc(grain, date)::DATE AS start, list(trip_duration) AS minutes
        FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM ({kpis_sql.KEYED_TRIPS})) GROUP BY ALL"""
    expected = {
        (row["grain"], row["start"]): row["minutes"]
        for row in run_sql(any_dir, periods_sql).to_pylist()
    }
    actual = {
        (row.grain, row.period_start): row
        for row in kpis.approx_merged_percentiles(spark, any_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for period, row in actual.items():
        assert (row.trips, row.duration_mean) == (
            len(expected[period]),
            pytest.approx(np.mean(expected[period])),
        )
        assert_within_rank_error(row.duration_p50, expected[period], 0.5, 0.02)
        assert_within_rank_error(row.duration_p95, expected[period], 0.95, 0.02)


def test_daily_sketch_size_is_bounded(spark):
    trips_df = spark.range(1_000_000).select(
        lit(date(2019, 5, 1)).alias(PICKUP), rand(1).alias("trip_duration")
    )
    assert (
        len(
            sketches.build_daily_duration_sketches(trips_df)
            .first()
            .trip_duration_sketch
        )
        < 25_000
    )
