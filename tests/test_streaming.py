from datetime import date, timedelta
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flagfall import schema
from flagfall.plans import kpis_sql, quality_sql
from flagfall.plans.outputs import REPORTS
from flagfall.streaming.base import (
    read_file_stream,
    read_monthly_path_stream,
    read_trip_stream,
)
from flagfall.streaming.demand import (
    AnomalyAlertStream,
    ForecastErrorStream,
    HourlySeriesStream,
    MonthlyForecastErrorStream,
    TopZonesStream,
)
from flagfall.streaming.quality import (
    CleanTripsStream,
    LateArrivalStream,
    QaSummaryStream,
)
from tests.builders import make_arrow_table, make_df, make_late_trip, make_trip, values
from tests.compare import assert_matches_sql

ALL_CLEAN_TRIPS = quality_sql.clean_trips_sql("raw_trips", "%")


class Inbox:
    def __init__(self, spark, folder, columns=schema.RAW_TRIPS_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self.numbers = count()
        folder.mkdir()

    def deliver(self, rows):
        """Write the rows to a Parquet file and return a new stream over the input directory."""
        pq.write_table(
            make_arrow_table(rows, self.columns),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        return read_file_stream(self.spark, str(self.folder), self.columns)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def crash_before_checkpoint_commit(job, stream_df):
    """Fail the job after it writes a micro-batch but before the checkpoint commit, forcing a replay on restart."""
    original_update = job.update

    def update_then_fail(batch_df, batch_no):
        original_update(batch_df, batch_no)
        raise ConnectionError("the cluster went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(job, "update", update_then_fail)
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (CleanTripsStream, ALL_CLEAN_TRIPS),
        (QaSummaryStream, quality_sql.quality_report_sql("%")),
        (
            HourlySeriesStream,
            kpis_sql.hourly_series_sql(kpis_sql.calendar_keys_sql(ALL_CLEAN_TRIPS)),
        ),
    ],
    ids=["clean trips", "quality report", "hourly series"],
)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, small_dir, inbox, folder, job, sql
):
    rows = pq.read_table(f"{small_dir}/raw_trips.parquet").to_pylist()
    first_batch, second_batch, third_batch = np.array_split(
        np.random.default_rng(6).permutation(rows), 3
    )
    job(spark, folder).catch_up(inbox.deliver(first_batch))
    crash_before_checkpoint_commit(job(spark, folder), inbox.deliver(second_batch))
    job(spark, folder).catch_up(inbox.deliver(third_batch))
    assert_matches_sql(job(spark, folder).result(), small_dir, sql)


def test_deduplicates_across_streams_and_quarantines_invalid_rows_once(
    spark, tmp_path, inbox, folder
):
    late_inbox = Inbox(spark, tmp_path / "late", schema.LATE_TRIPS_SCHEMA)
    job = CleanTripsStream(spark, folder)
    stream_df = read_trip_stream(spark, str(inbox.folder), str(late_inbox.folder))
    job.catch_up(stream_df)
    assert job.result().collect() == job.quarantined().collect() == []

    inbox.deliver(
        [
            make_trip("2021-06-01 08:00:00"),
            make_trip(),
            *[make_trip(vendorid=3, minutes=700)] * 2,
        ]
    )
    crash_before_checkpoint_commit(job, stream_df)
    late_inbox.deliver(
        [
            make_late_trip(make_trip(passenger_count=None)),
            make_late_trip(make_trip("2015-01-01 08:00:00")),
        ]
    )
    job.catch_up(stream_df)
    assert values(job.result(), "source_month") == ["2015-01", "2019-01", "2021-06"]
    assert values(job.quarantined(), "reason") == ["qa_duration,qa_vendorid"] * 2


def test_hourly_alert_is_retracted_and_updated_as_trips_arrive(spark, inbox, folder):
    def make_history_df(counts):
        rows = [
            (date(2019, 1, 7) + timedelta(7 * week), 8, trips, 12.0, 6.0, 1.0)
            for week, trips in enumerate(counts)
        ]
        return make_df(spark, rows, **REPORTS["kpi_hourly_timeseries"].columns)

    def ingest_and_get_alerts(minutes, counts):
        job = AnomalyAlertStream(spark, folder, 2020, make_history_df(counts))
        job.catch_up(
            inbox.deliver(
                [
                    make_trip(),
                    *(
                        make_trip(f"2020-01-06 08:{minute:02d}:00")
                        for minute in minutes
                    ),
                ]
            )
        )
        return values(job.result(), "z_trips", "anomaly_type")

    assert ingest_and_get_alerts(range(2), [9, 10, 11]) == [(-8, "Low Demand")]
    assert ingest_and_get_alerts(range(10), [9, 10, 11]) == []
    assert ingest_and_get_alerts(range(15), [500, 600]) == [(5, "High Demand")]


def test_zone_can_leave_and_reenter_top_zones(spark, inbox, folder):
    zones = make_df(spark, [(1, "Harbour")], locationid="bigint", zone_name="string")
    job = TopZonesStream(spark, folder, zones, count=1)
    for zone, trip_count, expected_top_zone in [
        (1, 1, (1, "Harbour", 100)),
        (2, 3, (2, None, 75)),
        (1, 3, (1, "Harbour", 50)),
    ]:
        job.catch_up(
            inbox.deliver(
                [
                    make_trip(minutes=10 + index, pulocationid=zone)
                    for index in range(trip_count)
                ]
            )
        )
        assert values(job.result(), "pulocationid", "zone_name", "cumulative_pct") == [
            expected_top_zone
        ]


def test_running_errors_count_rows_once_and_become_null_at_forecast_gap(
    spark, inbox, folder
):
    days = [date(2020, 1, day) for day in range(1, 6)]
    forecast = make_df(
        spark,
        list(zip(days, [3.0, 9.0, 4.0, None, 1.0])),
        date="date",
        baseline="double",
    )
    job = ForecastErrorStream(spark, folder, ["2020-01"], forecast)
    job.catch_up(
        inbox.deliver([make_trip(f"{day} 08:00:00") for day in days if day.day != 2])
    )
    invalid_trip = make_trip("2020-01-01 08:00:00", vendorid=None)
    wrong_month_trip = make_trip("2020-01-01 09:00:00", filed="2020-02")
    stream_df = inbox.deliver(
        [invalid_trip, invalid_trip, invalid_trip, wrong_month_trip]
    )
    crash_before_checkpoint_commit(job, stream_df)
    job.catch_up(stream_df)
    assert values(job.result()) == [
        (days[0], 3, 4, 1, 1, 25),
        (days[2], 4, 1, -3, 2, 162.5),
        (days[3], None, 1, None, None, None),
        (days[4], 1, 1, 0, None, None),
    ]


def test_late_batch_split_across_micro_batches_is_counted_once(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path / "late", schema.LATE_TRIPS_SCHEMA)
    job = LateArrivalStream(spark, folder)
    job.catch_up(
        inbox.deliver(
            [make_late_trip(make_trip("2019-01-31 21:50:00"), 1, "2019-02-01 00:00:00")]
        )
    )
    stream_df = inbox.deliver(
        [
            make_late_trip(make_trip("2019-02-01 00:20:00"), 1, "2019-02-01 00:00:00"),
            make_late_trip(make_trip(vendorid=3), 2, "2019-02-01 09:00:00"),
            make_late_trip(make_trip(vendorid=3), 3, "2019-02-02 09:00:00"),
        ]
    )
    crash_before_checkpoint_commit(job, stream_df)
    job.catch_up(stream_df)
    assert values(job.result()) == [
        (date(2019, 2, 1), 2, 3, 2, 1, 0.75, 2),
        (date(2019, 2, 2), 1, 1, 0, 0, None, None),
    ]


def test_source_month_is_derived_from_file_name(spark, inbox, folder):
    pq.write_table(
        make_arrow_table(
            [make_trip(), make_trip("2019-02-02 08:00:00")], schema.TRIP_SCHEMA
        ),
        inbox.folder / "a_2019-02.parquet",
    )
    job = QaSummaryStream(spark, folder)
    job.catch_up(read_file_stream(spark, str(inbox.folder)))
    assert values(job.result(), "month", "total_rows", "qa_timedate_fail_pct") == [
        ("2019-02", 2, 50)
    ]


def test_running_query_processes_new_files(spark, inbox, folder):
    job = HourlySeriesStream(spark, folder)
    query = job.start(inbox.deliver([make_trip()]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        pq.write_table(
            make_arrow_table([make_trip(minutes=20)], schema.RAW_TRIPS_SCHEMA),
            inbox.folder / ".partial",
        )
        (inbox.folder / ".partial").rename(inbox.folder / "whole.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result()) == [(date(2019, 1, 15), 8, 2, 9, 24, 4)]


def test_single_cleaning_stream_updates_multiple_reports_with_schema_drift(
    spark, tmp_path, inbox, folder
):
    reports = QaSummaryStream(spark, f"{folder}/quality"), HourlySeriesStream(
        spark, f"{folder}/hours", ["2019-02"]
    )
    job = CleanTripsStream(spark, folder, reports=reports)
    stream_df = read_monthly_path_stream(spark, str(inbox.folder))
    rows = [make_trip("2019-02-02 08:00:00"), make_trip()]
    drifted_table = make_arrow_table(
        rows, schema.TRIP_SCHEMA | {"passenger_count": "double"}
    ).drop_columns("airport_fee")
    pq.write_table(
        drifted_table.rename_columns({"vendorid": "VendorID"}),
        inbox.folder / "a 1%_2019-02.parquet",
    )
    crash_before_checkpoint_commit(job, stream_df)
    for file_name in ("b_2019-01.parquet", "b_2019-02.parquet"):
        pq.write_table(
            make_arrow_table(rows, schema.TRIP_SCHEMA | {"vendorid": "bigint"}),
            inbox.folder / file_name,
        )
    job.catch_up(stream_df)

    assert values(job.result(), "source_month") == ["2019-01", "2019-02"]
    assert values(reports[0].result(), "total_rows", "total_dropped_count") == [
        (2, 1),
        (4, 3),
    ]
    assert values(reports[1].result(), "date", "trips") == [(date(2019, 2, 2), 1)]
    assert len(list(tmp_path.rglob("clean_trips"))) == 1


def test_forecast_errors_count_files_with_schema_drift_once(spark, inbox, folder):
    forecast = spark.createDataFrame(
        [(date(2020, 1, 1), 4.0)], "date date, baseline double"
    )
    job = MonthlyForecastErrorStream(spark, folder, ["2020-01"], forecast)
    stream_df = read_monthly_path_stream(spark, str(inbox.folder))
    rows = [make_trip("2020-01-01 08:00:00")]
    pq.write_table(
        make_arrow_table(rows, schema.TRIP_SCHEMA | {"passenger_count": "double"}),
        inbox.folder / "a_2020-01.parquet",
    )
    crash_before_checkpoint_commit(job, stream_df)
    second_table = make_arrow_table(rows * 2, schema.TRIP_SCHEMA)
    string_pickup_table = second_table.drop_columns(schema.PICKUP).append_column(
        schema.PICKUP, second_table[schema.PICKUP].cast("string")
    )
    pq.write_table(string_pickup_table, inbox.folder / "b_2020-01.parquet")
    job.catch_up(stream_df)
    assert values(job.result(), "date", "real_data", "running_mae") == [
        (date(2020, 1, 1), 3, 1.0)
    ]
