"""Test cluster readiness: query plan efficiency, data skew handling, and storage locations."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from flagfall import session
from flagfall.operators import cleaning, kpi
from flagfall.plans import (
    anomalies,
    charts,
    forecasts,
    insights,
    kpis,
    profiling,
    quality,
    scoring,
    zone_models,
)
from flagfall.plans.inputs import StoredTrips, load_clean_trips
from flagfall.plans.outputs import OutputFolder
from flagfall.schema import DROPOFF, RAW_TRIPS_SCHEMA, TRIP_SCHEMA
from tests.builders import make_arrow_table, make_trip
from tests.compare import assert_same_rows

# Maximum number of shuffles allowed for each job that builds a single lazy query plan.
SHUFFLE_COUNTS = {
    quality.flag_trips: 0,
    quality.validity_counts: 2,
    quality.vendor_quality: 2,
    quality.fare_reconciliation: 2,
    quality.refund_impact: 3,
    profiling.null_profile: 1,
    profiling.trip_preview: 1,
    kpis.kpi_hourly_timeseries: 2,
    charts.zone_pareto: 4,
    charts.heatmap_trips: 3,
    anomalies.zone_anomaly_report: 3,
    anomalies.clipped_volume_anomalies: 3,
    anomalies.anomaly_episodes: 4,
    insights.holiday_dips: 5,
    insights.zone_concentration: 4,
    forecasts.forecast_features: 3,
    zone_models.zone_daily_series: 3,
    zone_models.zone_forecast_baseline: 3,
    scoring.daily_actuals: 1,
}


def get_query_plan(df, mode="formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (Scan \w+|\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("job", SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_plan_scans_trips_once_and_avoids_expensive_operators(spark, small_dir, job):
    df = job(spark, small_dir)
    operators = get_plan_operators(df)
    assert (
        len(re.findall(r"^Location:.*raw_trips", get_query_plan(df), re.MULTILINE)) == 1
    )
    assert operators.count("Exchange") <= SHUFFLE_COUNTS[job]
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", operator)
    ]


def test_month_and_quality_filters_are_pushed_down(spark, small_dir):
    (pushed_filters,) = re.findall(
        r"^PushedFilters:.*",
        get_query_plan(load_clean_trips(spark, small_dir, 2019)),
        re.MULTILINE,
    )
    assert "StringEndsWith(source_file,_2019-12.parquet)" in pushed_filters
    assert "In(vendorid, [1,2,6,7])" in pushed_filters
    assert "LessThanOrEqual(pulocationid,263)" in pushed_filters


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, small_dir, tmp_path):
    drifted_schema = TRIP_SCHEMA | dict.fromkeys(
        ["vendorid", "passenger_count", "ratecodeid", "payment_type"], "double"
    )
    pq.write_table(
        make_arrow_table([make_trip()], drifted_schema | {"pulocationid": "int"}),
        tmp_path / "cabs_2019-01.parquet",
    )
    for data_dir in (small_dir, str(tmp_path)):
        with session.setting(spark, "spark.sql.adaptive.enabled", "false"):
            code = get_query_plan(load_clean_trips(spark, data_dir, 2019), "codegen")
        assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_read_days_prunes_partitions_and_pushes_down_date_filter(spark, small_dir):
    output = OutputFolder(spark)
    quality.clean_trips(spark, small_dir, output_dir=output.path)
    trips_df = output.clean_table.read_days([date(2019, 3, 1), date(2019, 3, 9)])
    assert all("source_month=2019-03" in path for path in trips_df.inputFiles())
    assert (
        "PushedFilters: [In(pickup_date, [2019-03-01,2019-03-09])]"
        in get_query_plan(trips_df)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (charts.heatmap_trips, ""),
        (zone_models.zone_forecast_arima, ",pulocationid:bigint"),
    ],
    ids=["heatmap", "zone forecasts"],
)
def test_reading_stored_trips_prunes_columns_and_skips_cleaning(
    spark, small_dir, job, columns
):
    output = OutputFolder(spark)
    quality.clean_trips(spark, small_dir, output_dir=output.path)
    result_df = job(spark, StoredTrips(output.clean_table.path))
    assert re.findall("ReadSchema: (.*)", get_query_plan(result_df)) == [
        f"struct<tpep_pickup_datetime:timestamp_ntz{columns}>"
    ]
    assert "total_amount" not in get_query_plan(result_df)
    assert_same_rows(result_df, job(spark, small_dir))


def test_refund_matching_does_not_reshuffle_trips(spark, small_dir):
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*)",
        get_query_plan(quality.refund_impact(spark, small_dir)),
    )
    assert len([keys for keys in shuffles if "tpep_pickup_datetime#" in keys]) == 1


def test_daily_actuals_reads_only_two_columns(spark, small_dir):
    plan = get_query_plan(scoring.daily_actuals(spark, small_dir))
    assert (
        "ReadSchema: struct<source_file:string,tpep_pickup_datetime:timestamp_ntz>"
        in plan
    )


def test_preview_limits_rows_per_file_before_shuffle(spark, small_dir):
    operators = get_plan_operators(profiling.trip_preview(spark, small_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_status_filter_does_not_evaluate_model_udf_twice(spark, small_dir):
    forecast_df = zone_models.zone_forecast_arima(spark, small_dir).where(
        "status = 'ok'"
    )
    assert get_plan_operators(forecast_df).count("ArrowEvalPython") == 1


def test_zones_are_fitted_in_parallel(spark, small_dir):
    with session.setting(
        spark,
        "spark.sql.shuffle.partitions",
        str(spark.sparkContext.defaultParallelism),
    ):
        forecast_df = zone_models.zone_forecast_arima(spark, small_dir).withColumn(
            "task", spark_partition_id()
        )
        assert (
            forecast_df.toPandas().task.nunique()
            > spark.sparkContext.defaultParallelism / 2
        )


def test_deduplication_and_daily_kpis_handle_skewed_keys(spark):
    constant_columns = {
        name: lit(str(value)).cast(RAW_TRIPS_SCHEMA[name])
        for name, value in make_trip().items()
    }
    raw_df = spark.range(300_000, numPartitions=8).withColumns(constant_columns)
    shifted_dropoff = expr(
        f"{DROPOFF} + INTERVAL 1 MICROSECOND * greatest(id - 99999, 0)"
    )
    with session.cached(
        cleaning.clean_trips(
            cleaning.with_source_month(raw_df.withColumn(DROPOFF, shifted_dropoff))
        )
    ) as trips_df:
        (daily_kpis,) = kpi.kpi_daily(trips_df).collect()
    assert daily_kpis.trips == 200_001
    assert (daily_kpis.duration_p50, daily_kpis.duration_p95) == pytest.approx(
        (10 + 0.1 / 60, 10 + 0.19 / 60), rel=1e-14
    )


def test_jobs_unpersist_cached_data_and_restore_config(spark, small_dir):
    original_conf = spark.conf.getAll
    trips_df = load_clean_trips(spark, small_dir, 2019).select(*kpi.MEASURED_COLUMNS)
    kpis.kpi_daily(spark, small_dir)
    assert not trips_df.storageLevel.useMemory
    assert spark.conf.getAll == original_conf


def test_shuffle_partitions_scale_with_input_and_never_decrease(spark):
    isolated_session = spark.newSession()
    partition_counts = []
    for input_bytes in (1 << 20, 1 << 40, 1 << 30, 1 << 50):
        session.tune_shuffle_partitions(isolated_session, input_bytes)
        partition_counts.append(
            int(isolated_session.conf.get("spark.sql.shuffle.partitions"))
        )
    assert partition_counts == [8, 32_768, 32_768, session.MAX_SHUFFLE_PARTITIONS]


def test_scratch_files_use_configured_shared_dir(spark):
    assert session.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_result_and_scratch_paths_are_separate_and_checkpoint_cleanup_is_enabled(spark):
    assert OutputFolder(spark).path.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    settings = {
        "spark.sql.warehouse.dir": "file:/home/me/spark-warehouse",
        "spark.checkpoint.dir": "hdfs:///shared",
    }
    mock_spark = Mock(**{"conf.get": settings.get})
    assert session.new_result_path(mock_spark).startswith("hdfs:///shared/results/")
    assert session.new_scratch_path(mock_spark).startswith("hdfs:///shared/scratch/")
    assert spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints") == "true"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)
