from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall import schema
from flagfall.errors import MissingInputError
from flagfall.operators.zones import zone_dimension
from flagfall.plans import profiling, quality, scoring
from flagfall.plans.outputs import OutputFolder
from flagfall.sources import csv_reports, monthly_files, tables
from flagfall.sources.ledger import ProgressLog
from flagfall.sources.snapshots import SnapshotTable
from tests.builders import (
    INF,
    NAN,
    make_arrow_table,
    make_df,
    make_trip,
    values,
    write_tables,
)
from tests.compare import assert_same_rows


def write_monthly_file(directory, name, rows, excluded_columns=(), **type_overrides):
    columns = {
        column: type_overrides.get(column, dtype)
        for column, dtype in schema.TRIP_SCHEMA.items()
        if column not in excluded_columns
    }
    pq.write_table(
        make_arrow_table(rows, columns).rename_columns({"vendorid": "VendorID"}),
        directory / name,
    )


def test_files_with_schema_drift_load_into_common_schema(spark, tmp_path):
    double_types = {"vendorid": "double", "ratecodeid": "double"}
    write_monthly_file(
        tmp_path,
        "a_2019-01.parquet",
        [make_trip(vendorid=2.0, ratecodeid=NAN)],
        **double_types,
    )
    write_monthly_file(
        tmp_path,
        "b [x]_2019-02.parquet",
        [make_trip(extra=INF)] * 2,
        ["airport_fee"],
        vendorid="bigint",
    )
    write_monthly_file(tmp_path, "a_2019-03.parquet.tmp", [make_trip()])
    write_monthly_file(tmp_path, "a_2020-01.parquet", [make_trip()])
    null_type_table = (
        make_arrow_table([make_trip()], schema.TRIP_SCHEMA)
        .drop_columns("airport_fee")
        .append_column("airport_fee", pa.nulls(1))
    )
    pq.write_table(null_type_table, tmp_path / "a_2019-04.parquet")

    trips_df = monthly_files.scan_year(spark, str(tmp_path), 2019)
    assert dict(trips_df.dtypes) == {
        "source_file": "string",
        "source_month": "string",
        **schema.TRIP_SCHEMA,
    }
    assert values(
        trips_df, "source_month", "vendorid", "ratecodeid", "extra", "airport_fee"
    ) == [
        ("2019-01", 2, None, 0.0, 0.0),
        ("2019-02", 1, 1, None, None),
        ("2019-02", 1, 1, None, None),
        ("2019-04", 1, 1, 0.0, None),
    ]
    assert values(
        monthly_files.scan_months(spark, str(tmp_path), ["2020-01"]), "source_file"
    ) == ["a_2020-01.parquet"]


def test_errors_identify_missing_inputs(spark, tmp_path):
    write_monthly_file(tmp_path, "a_2019-01.parquet", [make_trip()])
    with pytest.raises(MissingInputError, match="no trip file for 2019-02"):
        monthly_files.scan_months(spark, str(tmp_path), ["2019-01", "2019-02"])
    with pytest.raises(MissingInputError, match="no trip files"):
        monthly_files.scan_year(spark, str(tmp_path), 2018)
    with pytest.raises(MissingInputError, match="late_trips"):
        tables.read_late_trips(spark, str(tmp_path))


def test_jobs_fail_on_missing_requested_month_but_accept_partial_year(spark, tmp_path):
    rows = [make_trip(), make_trip("2020-01-01 08:00:00")]
    for row in rows:
        write_monthly_file(tmp_path, row["source_file"], [row])
    for data_dir in (str(tmp_path), write_tables(tmp_path / "stacked", raw_trips=rows)):
        with pytest.raises(MissingInputError, match="no trip file for 2020-02"):
            scoring.daily_actuals(spark, data_dir)
        with pytest.raises(MissingInputError, match="no trip file for 2019-05"):
            quality.strict_qa_summary(spark, data_dir, ["2019-01", "2019-05"])
        with pytest.raises(MissingInputError, match="no trip file for 2019-02"):
            quality.clean_trips(spark, data_dir, months=[1, 2])
        assert quality.clean_trips(spark, data_dir).count() == 1


def test_invalid_files_are_reported_by_profiling_and_fail_cleaning(spark, tmp_path):
    write_monthly_file(
        tmp_path,
        "a_2019-01.parquet",
        [make_trip(), make_trip(), make_trip(vendorid=3)],
        ["airport_fee"],
    )
    write_monthly_file(
        tmp_path, "a_2019-02.parquet", [make_trip()], ["total_amount", "ratecodeid"]
    )
    assert values(
        profiling.source_file_shape(spark, str(tmp_path)), "column_count"
    ) == [17, 18]
    with pytest.raises(
        MissingInputError, match=r"a_2019-02.parquet has no column total_amount\."
    ):
        quality.clean_trips(spark, str(tmp_path))

    # Both files are intentionally corrupt.
    write_monthly_file(
        tmp_path, "a_2019-03.parquet", [make_trip(vendorid=1.5)], vendorid="double"
    )
    (tmp_path / "a_2019-04.parquet").write_text("half a download")
    report_df = profiling.check_monthly_files(spark, str(tmp_path), months=range(1, 6))
    assert values(report_df.drop("column_names")) == [
        ("2019-01", "ok", 3, 18, "airport_fee", 2),
        ("2019-02", "missing_column", 1, 17, "ratecodeid,total_amount", None),
        ("2019-03", "unreadable", 1, 19, "", None),
        ("2019-04", "unreadable", None, None, None, None),
        ("2019-05", "missing_file", None, None, None, None),
    ]
    assert report_df.first().column_names.startswith("VendorID,tpep_pickup_datetime,")


@pytest.mark.parametrize(
    ("column", "kind", "value"),
    [
        ("vendorid", "double", 1.5),
        ("vendorid", "bigint", 2**40),
        ("vendorid", "string", "x"),
        (schema.PICKUP, "string", "noon"),
    ],
)
def test_lossy_or_invalid_cast_raises(spark, column, kind, value):
    with pytest.raises(Exception, match=f"{column} holds {value}"):
        monthly_files.conform_to_schema(
            make_df(spark, [(value,)], **{column: kind})
        ).collect()


def test_string_timestamps_are_parsed(spark):
    for text, time_format in (
        ("2019-03-10 02:30:00", None),
        ("10/03/2019 02:30", "dd/MM/yyyy HH:mm"),
    ):
        trips_df = monthly_files.conform_to_schema(
            make_df(spark, [(text,), (None,)], **{schema.PICKUP: "string"}), time_format
        )
        assert values(trips_df, schema.PICKUP) == [None, datetime(2019, 3, 10, 2, 30)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        " a ",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        '\\"',
        "Zoë",
        "a\nb",
        "#1",
        "null",
    ]
    names.append("x" * 30_000)
    columns = {
        "name": "string",
        "id": "int",
        "amount": "double",
        "day": "date",
        "time": "timestamp_ntz",
    }
    dst_gap_time = datetime(2019, 3, 10, 2, 30)
    rows = [
        (name, index, 0.1 + index / 3, dst_gap_time.date(), dst_gap_time)
        for index, name in enumerate(names)
    ]
    df = make_df(spark, [*rows, (None,) * 5], **columns)
    csv_reports.write_csv(df, str(tmp_path / "report"), ["id"])
    assert_same_rows(csv_reports.read_csv(spark, str(tmp_path / "report"), columns), df)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            csv_reports.write_csv(spark.range(1), str(path), ["id"])


def test_report_header_must_match_schema_ignoring_case(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    (tmp_path / "reports").mkdir()
    report_path = tmp_path / "reports" / "demand_forecast_2019.csv"
    report_path.write_text("Date,Baseline,Linear_Reg,ARIMA\n2020-01-01,5,,6.5\n")
    assert values(output.report("demand_forecast")) == [
        (date(2020, 1, 1), 5, None, 6.5)
    ]
    report_path.write_text("date,arima,baseline,linear_reg\n2020-01-01,5,,6.5\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        output.report("demand_forecast").collect()


def test_partially_written_report_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "reports" / "kpi_daily_2019.csv" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="kpi_daily_2019"):
        OutputFolder(spark, str(tmp_path)).report("kpi_daily")


def test_zone_lookup_can_be_read_from_csv(spark, tmp_path):
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"North","Old","Core"',
        '2,"South","A, B",',
        '1,,"New",',
    ]
    (tmp_path / "cab_zone_lookup.csv").write_text("\r\n".join(lines))
    zones = zone_dimension(tables.read_zone_lookup(spark, str(tmp_path)))
    assert values(zones) == [(1, None, "New", None, 2), (2, "South", "A, B", None, 1)]


def test_progress_log_persists_across_instances_and_rejects_overwrites(spark, tmp_path):
    assert ProgressLog(spark, str(tmp_path / "steps")).next_run_no() == 1
    ProgressLog(spark, str(tmp_path / "steps")).record("clean", run_no=1)
    progress_log = ProgressLog(spark, str(tmp_path / "steps"))
    with pytest.raises(OSError):
        progress_log.record("clean", run_no=2)
    assert (progress_log.entries(), progress_log.next_run_no()) == (
        {"clean": {"run_no": 1}},
        2,
    )


def test_partially_written_snapshot_is_ignored(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), {"id": "bigint"})
    assert table.read().collect() == []
    for batch_no in (2, 10):
        table.write(spark.range(batch_no), batch_no)
    (tmp_path / "batch_no=11").mkdir()
    assert (table.read().count(), table.read(before=10).count()) == (10, 2)
