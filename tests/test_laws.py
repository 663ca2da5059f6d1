"""Test cross-job invariants and input changes that must not affect results."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from flagfall.plans import (
    anomalies,
    charts,
    forecasts,
    kpis,
    profiling,
    quality,
    scoring,
    zone_models,
)
from tests.builders import values
from tests.compare import assert_same_rows


def write_modified_raw_trips(data_dir, output_dir, transform) -> str:
    pq.write_table(
        transform(pq.read_table(f"{data_dir}/raw_trips.parquet")),
        output_dir / "raw_trips.parquet",
        500,
    )
    return str(output_dir)


def shuffled(rows: pa.Table) -> pa.Table:
    return rows.take(np.random.default_rng(7).permutation(rows.num_rows))


def test_clean_and_dropped_counts_sum_to_raw_count(spark, any_dir):
    clean_counts = dict(
        quality.clean_trips(spark, any_dir).groupBy("source_month").count().collect()
    )
    dropped_counts = dict(
        quality.dropped_trips(spark, any_dir)
        .groupBy("source_month")
        .sum("dropped_rows")
        .collect()
    )
    for row in quality.qa_summary(spark, any_dir).collect():
        assert (
            dropped_counts.get(row.month, 0)
            == row.total_dropped_count
            == row.total_rows - clean_counts.get(row.month, 0)
        )


def test_first_clipping_pass_matches_reported_demand_anomalies(spark, data_dir):
    reported_df = anomalies.anomaly_report(spark, data_dir).where(
        "anomaly_type LIKE '%Demand%'"
    )
    first_pass_df = anomalies.clipped_volume_anomalies(spark, data_dir).where(
        "round_no = 1"
    )
    assert_same_rows(
        first_pass_df.select("date", "hour", "z_trips"),
        reported_df.select("date", "hour", "z_trips"),
    )


def test_densities_integrate_to_one(spark, data_dir):
    bins = charts.daily_distance_histogram(spark, data_dir).toPandas()
    x, density = zip(
        *values(charts.daily_distance_density(spark, data_dir), "x", "density")
    )
    assert bins.density @ (bins.hi - bins.lo) == pytest.approx(1)
    assert np.trapezoid(density, x) == pytest.approx(1, abs=1e-3)


def test_preview_is_independent_of_row_order(spark, awkward_dir, tmp_path):
    reordered_dir = write_modified_raw_trips(awkward_dir, tmp_path, shuffled)
    assert_same_rows(
        profiling.trip_preview(spark, reordered_dir),
        profiling.trip_preview(spark, awkward_dir),
    )


@pytest.mark.parametrize(
    "job",
    [kpis.kpi_weekly, zone_models.zone_profile_clusters],
    ids=lambda job: job.__name__,
)
def test_results_are_independent_of_row_order_and_duplicates(
    spark, small_dir, tmp_path, job
):
    duplicated_dir = write_modified_raw_trips(
        small_dir, tmp_path, lambda rows: shuffled(pa.concat_tables([rows, rows]))
    )
    assert_same_rows(job(spark, duplicated_dir), job(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        forecasts.demand_forecast,
        zone_models.zone_hourly_demand_forecast,
        scoring.rolling_backtest,
    ],
    ids=lambda job: job.__name__,
)
def test_holdout_data_does_not_leak_into_forecasts(spark, small_dir, tmp_path, job):
    train_dir = write_modified_raw_trips(
        small_dir,
        tmp_path,
        lambda rows: rows.filter(pc.match_substring(rows[0], "2019")),
    )
    assert_same_rows(job(spark, train_dir), job(spark, small_dir))


def test_zone_arima_forecast_is_independent_of_other_zones(spark, small_dir, tmp_path):
    single_zone_dir = write_modified_raw_trips(
        small_dir, tmp_path, lambda rows: rows.filter(pc.field("pulocationid") == 166)
    )
    expected = (
        zone_models.zone_forecast_arima(spark, small_dir)
        .toArrow()
        .filter(pc.field("pulocationid") == 166)
    )
    assert_same_rows(zone_models.zone_forecast_arima(spark, single_zone_dir), expected)
