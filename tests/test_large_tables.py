"""Test that shuffles and task sizes stay bounded on large tables, using synthetic trips and a small chunk size."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id, sqrt, xxhash64

from flagfall.operators import audit, cleaning, joins, lots
from flagfall.plans import quality, quality_sql
from flagfall.plans.inputs import load_year_raw_trips, load_clean_trips
from flagfall.sources import clean_table
from flagfall.sources.clean_table import CleanTable
from flagfall.streaming.demand import HourlySeriesStream, TopZonesStream
from flagfall.streaming.quality import CleanTripsStream, QaSummaryStream
from tests.builders import (
    make_clean_trips_df,
    make_df,
    make_raw_trips_df,
    make_trip,
    values,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_scale import get_query_plan, get_plan_operators
from tests.test_streaming import Inbox

CHUNK_SIZE = 100


def make_hourly_trips(count, **overrides):
    """Return `count` distinct trips, one per hour from the start of 2019."""
    return [
        make_trip(str(datetime(2019, 1, 1) + timedelta(hours=hour)), **overrides)
        for hour in range(count)
    ]


def max_partition_row_count(df):
    return max(values(df.groupBy(spark_partition_id().alias("task")).count(), "count"))


@pytest.fixture
def small_lots(monkeypatch):
    monkeypatch.setattr(lots, "TRIPS_PER_LOT", CHUNK_SIZE)
    monkeypatch.setattr(lots, "SMALL_INPUT_BYTES", 0)


@pytest.fixture(scope="module")
def trips_dir(tmp_path_factory):
    """Write 20 chunks of trips, plus duplicates, invalid rows and two rows duplicated enough to fill several chunks."""
    duplicates = [
        *make_hourly_trips(50, extra=-0.0, ratecodeid=None),
        *[make_trip(), make_trip(tpep_pickup_datetime=None)] * 400,
    ]
    invalid = [
        make_trip(tpep_pickup_datetime=None, extra=float(extra)) for extra in range(300)
    ] + [make_trip(vendorid=3)] * 2
    return write_tables(
        tmp_path_factory.mktemp("spread") / "a b",
        raw_trips=[*make_hourly_trips(2000), *duplicates, *invalid],
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the query plan operators of each write of trips to a clean table."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def spy_write(df):
        if "pickup_date" in df.columns:
            plans.append(get_plan_operators(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return plans


def test_cleaning_and_writing_share_one_shuffle(spark, trips_dir, written):
    assert_matches_sql(
        quality.clean_trips(spark, trips_dir), trips_dir, quality_sql.CLEAN_TRIPS
    )
    assert [operators.count("Exchange") for operators in written] == [1]


def test_partition_size_is_bounded_with_skewed_day_and_many_duplicates(
    spark, small_lots
):
    raw_df = make_raw_trips_df(
        spark,
        [
            *(make_trip(extra=float(extra)) for extra in range(1000)),
            *[make_trip()] * 1000,
        ],
    )
    repartitioned_df = lots.repartition_by_day(
        raw_df,
        raw_df,
        lots.count_rows_per_day(raw_df),
        xxhash64(*cleaning.TRIP_DEDUP_KEYS),
    )
    assert max_partition_row_count(repartitioned_df) < 1.5 * CHUNK_SIZE
    assert_same_rows(
        cleaning.clean_trips(raw_df, by_day=True), cleaning.clean_trips(raw_df)
    )


def test_compaction_splits_and_merges_files_without_shuffle(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(clean_table, "FILES_PER_WRITE", 2)
    table = CleanTable(spark, str(tmp_path / "clean [1] 100%"))
    table.replace_months(
        make_clean_trips_df(spark, make_hourly_trips(700)), ["2019-01"]
    )
    for minutes in (20, 30):
        table.insert_new(
            make_clean_trips_df(spark, [make_trip(minutes=minutes)]), str(minutes)
        )
    large_df = (
        make_clean_trips_df(spark, [make_trip()])
        .crossJoin(spark.range(20_000))
        .withColumn("extra", sqrt(col("id") + 1))
    )
    table.insert_new(large_df, "many")
    expected = table.read().toArrow()
    target_bytes = sum(table.files()["2019-01"].values()) // 3
    written.clear()
    assert table.compact(target_bytes) == ["2019-01"]
    assert [operators.count("Exchange") for operators in written] == [0, 0, 0]
    assert len(table.files()["2019-01"]) == 3
    assert_same_rows(table.read(), expected)


def test_hash_prefilter_drops_most_rows_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 300)
    filtered_df = joins.prefilter_by_hash(
        spark.range(50_000), spark.range(1000), ["id"], 1000
    )
    assert filtered_df.columns == ["id"]
    assert filtered_df.where("id < 1000").count() == 1000
    assert filtered_df.count() < 2000


def deliver_overlapping_files(job, inbox):
    """Stream 48 hourly trips in two files and return the result. The second file overlaps the first and has duplicates."""
    for rows in (make_hourly_trips(30), make_hourly_trips(48) * 2):
        job.catch_up(inbox.deliver(rows))
    return job.result()


def test_cleaning_stream_shuffles_once_per_batch(spark, tmp_path, written):
    job = CleanTripsStream(spark, str(tmp_path / "job"))
    stored_df = deliver_overlapping_files(job, Inbox(spark, tmp_path / "inbox"))
    assert_same_rows(stored_df, make_clean_trips_df(spark, make_hourly_trips(48)))
    assert [operators.count("Exchange") for operators in written] == [1, 1]


@pytest.mark.parametrize(
    "broadcast_limit", [0, 100, 10_000], ids=["no filter", "Bloom filter", "hashes"]
)
def test_insert_deduplicates_against_existing_trips_in_every_chunk(
    spark, tmp_path, small_lots, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", broadcast_limit)
    table = CleanTable(spark, str(tmp_path / "clean"))
    new_rows = make_hourly_trips(100, minutes=20)
    existing_rows = [
        row
        for minutes in (10, 11, 12)
        for row in make_hourly_trips(400, minutes=minutes)
    ]
    table.replace_months(make_clean_trips_df(spark, existing_rows), ["2019-01"])
    incoming_df = make_raw_trips_df(
        spark,
        [
            *make_hourly_trips(400, extra=-0.0),
            *new_rows,
            *new_rows,
            *[make_trip()] * 200,
        ],
    )
    assert_same_rows(
        table.insert_new(cleaning.prepare_trips(incoming_df), "late"),
        make_clean_trips_df(spark, new_rows),
    )
    assert table.read().count() == 1300


def test_duplicate_counting_has_bounded_partition_size(spark, trips_dir, small_lots):
    counts_df = cleaning.count_copies(quality.prepare_trips(spark, trips_dir))
    assert max_partition_row_count(counts_df) < 1.5 * CHUNK_SIZE
    assert_matches_sql(
        quality.dropped_trips(spark, trips_dir), trips_dir, quality_sql.DROPPED_TRIPS
    )


def test_partition_size_stays_bounded_as_table_grows(spark):
    for row_count in (0, 1, 10**6, 10**8, 10**9, 10**11):
        assert (
            row_count / lots.get_partition_count(spark, row_count)
            <= 3 * lots.TRIPS_PER_LOT
        )


def test_full_year_cleaning_has_bounded_partition_size(spark, trips_dir, small_lots):
    trips_df = load_clean_trips(spark, trips_dir, 2019)
    assert max_partition_row_count(trips_df) < 1.5 * CHUNK_SIZE
    assert_matches_sql(trips_df, trips_dir, quality_sql.CLEAN_TRIPS)


def test_cleaning_shuffles_once_without_map_side_aggregation(
    spark, tmp_path, small_lots
):
    operators = get_plan_operators(
        load_clean_trips(
            spark,
            write_tables(tmp_path / "data", raw_trips=make_hourly_trips(300)),
            2019,
        )
    )
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("HashAggregate")


def test_hourly_stream_shuffles_once_per_batch(spark, tmp_path, written):
    hourly_df = deliver_overlapping_files(
        HourlySeriesStream(spark, str(tmp_path / "job")), Inbox(spark, tmp_path / "in")
    )
    assert values(hourly_df, "trips") == [1] * 48
    assert [operators.count("Exchange") for operators in written] == [1, 1]


def test_quality_report_counts_all_rows_across_chunks(spark, trips_dir, small_lots):
    report_df = audit.qa_summary(
        cleaning.prepare_trips(load_year_raw_trips(spark, trips_dir, 2019))
    )
    assert lots.LOT in get_query_plan(report_df)
    assert_matches_sql(report_df, trips_dir, quality_sql.QA_SUMMARY)


def test_quality_stream_shuffles_once_per_batch(spark, tmp_path, written):
    monthly_df = deliver_overlapping_files(
        QaSummaryStream(spark, str(tmp_path / "job")), Inbox(spark, tmp_path / "in")
    )
    assert values(monthly_df, "total_rows", "total_dropped_count") == [(126, 78)]
    assert [operators.count("Exchange") for operators in written] == [1, 1]


def test_zone_stream_shuffles_once_per_batch(spark, tmp_path, written):
    zones_df = make_df(
        spark, [(10, "Harbour")], locationid="bigint", zone_name="string"
    )
    job = TopZonesStream(spark, str(tmp_path / "job"), zones_df)
    ranking_df = deliver_overlapping_files(job, Inbox(spark, tmp_path / "in"))
    assert values(ranking_df, "zone_name", "trips") == [("Harbour", 48)]
    assert [operators.count("Exchange") for operators in written] == [1, 1]


def get_cache_flags_for_small_and_large_files(job, inbox):
    """Stream 30 hourly trips, then 50 duplicated to fill two chunks per core. Return whether each batch was cached."""
    cache_flags, original_add = [], job.add

    def spy_add(prepared_df, new_trips_df, batch_id):
        cache_flags.append(
            prepared_df.storageLevel.useMemory or prepared_df.storageLevel.useDisk
        )
        original_add(prepared_df, new_trips_df, batch_id)

    job.add = spy_add
    for rows in (
        make_hourly_trips(30),
        make_hourly_trips(50) * 4 * job.spark.sparkContext.defaultParallelism,
    ):
        job.catch_up(inbox.deliver(rows))
    return cache_flags


def test_hourly_stream_does_not_cache_large_batch(spark, tmp_path, small_lots):
    job = HourlySeriesStream(spark, str(tmp_path / "job"))
    assert get_cache_flags_for_small_and_large_files(
        job, Inbox(spark, tmp_path / "in")
    ) == [True, False]
    assert values(job.result(), "trips", "distance_sum") == [(1, 2.0)] * 50


def test_quality_stream_counts_all_rows_in_batch_too_large_to_cache(
    spark, tmp_path, small_lots
):
    job = QaSummaryStream(spark, str(tmp_path / "job"))
    row_count = 30 + 200 * spark.sparkContext.defaultParallelism
    assert get_cache_flags_for_small_and_large_files(
        job, Inbox(spark, tmp_path / "in")
    ) == [True, False]
    assert values(job.result(), "total_rows", "total_dropped_count") == [
        (row_count, row_count - 50)
    ]


def test_zone_stream_ranks_batch_too_large_to_cache(spark, tmp_path, small_lots):
    zones_df = make_df(
        spark, [(10, "Harbour")], locationid="bigint", zone_name="string"
    )
    job = TopZonesStream(spark, str(tmp_path / "job"), zones_df)
    assert get_cache_flags_for_small_and_large_files(
        job, Inbox(spark, tmp_path / "in")
    ) == [True, False]
    assert values(job.result(), "zone_name", "trips") == [("Harbour", 50)]
