import pyarrow.parquet as pq

from flagfall import schema
from flagfall.operators.exports import PARSED_TRIP_SCHEMA, REJECTED_LINE_SCHEMA
from flagfall.plans import ingest
from tests import brute_force
from tests.builders import make_arrow_table, make_trip, values, write_tables
from tests.compare import assert_same_rows

HEADER = ",".join(schema.TRIP_SCHEMA)


def make_csv_line(columns=tuple(schema.TRIP_SCHEMA), **overrides) -> str:
    row = make_trip() | overrides
    return ",".join(str(row[name]) for name in columns)


def write_trip_exports(directory, *bodies) -> str:
    return write_tables(
        directory,
        trip_exports=[
            (export_id, "trips.csv", body) for export_id, body in enumerate(bodies)
        ],
    )


def assert_matches_brute_force(spark, data_dir, output_dir):
    trips, rejects = brute_force.parse_csv_exports(
        pq.read_table(f"{data_dir}/trip_exports.parquet").to_pylist()
    )
    assert trips and rejects
    assert_same_rows(
        ingest.parse_trip_exports(spark, data_dir, str(output_dir)),
        make_arrow_table(trips, PARSED_TRIP_SCHEMA),
    )
    assert_same_rows(
        pq.read_table(output_dir / "tables" / "trip_export_rejects"),
        make_arrow_table(rejects, REJECTED_LINE_SCHEMA),
    )
    assert_same_rows(
        ingest.trip_export_rejects(spark, data_dir),
        make_arrow_table(rejects, REJECTED_LINE_SCHEMA),
    )


def test_sample_exports_match_brute_force(spark, data_dir, tmp_path):
    assert_matches_brute_force(spark, data_dir, tmp_path)


def test_edge_case_values_headers_and_line_endings(spark, tmp_path):
    # These inputs are intentionally malformed.
    numbers = [
        "2.0",
        "2.",
        ".5",
        "1.5",
        "+1",
        "-0",
        "007",
        "1e3",
        "$4",
        "٣",
        " 3 ",
        "\t3",
        "1d",
        "0x1",
    ]
    numbers += ["", "NaN", "-INF", "Infinity", "1.0000000000000000001"]
    numbers += ["2147483647", "2147483648", "-2147483648.00", "9223372036854775808"]
    one_column_per_type = ("vendorid", "pulocationid", "extra", "store_and_fwd_flag")
    timestamps = [
        "2019-02-30 08:00:00",
        "2020-02-29 23:59:59",
        "2019-03-10 02:30:00",
        "2019-01-01 24:00:00",
        "NaN",
        "",
    ]
    timestamps += [
        "2019-01-01T08:00:00",
        "2019-1-1 08:00:00",
        "2019-01-01 08:00:60",
        "2019-01-01",
        "0000-01-01 00:00:00",
    ]
    edge_case_lines = [
        *(
            make_csv_line(**{name: text})
            for name in one_column_per_type
            for text in numbers
        ),
        *(make_csv_line(tpep_dropoff_datetime=text) for text in timestamps),
    ]
    reversed_cols = [
        name
        for name in reversed(schema.TRIP_SCHEMA)
        if name not in schema.COLUMN_DEFAULTS
    ]
    data_dir = write_trip_exports(
        tmp_path / "data",
        "\n".join([HEADER, *edge_case_lines]),
        "\r\n".join(
            [
                " , ".join(reversed_cols).upper(),
                make_csv_line(reversed_cols),
                "",
                make_csv_line(reversed_cols, extra="x", vendorid="y"),
                "",
            ]
        ),
        f"{HEADER},note,extra\n{make_csv_line()},free text,unread\n{make_csv_line()}\n \n",
        f"{HEADER}\n{HEADER}\r\n{HEADER.upper()}\n{make_csv_line()}\r\r\n{make_csv_line()}\r",
        f"{HEADER.replace('total_amount', 'sum').replace('extra', 'more')}\n{make_csv_line()}\nshort",
        f"\n{HEADER}\n{make_csv_line()}",
        HEADER,
        "",
        None,
    )
    assert_matches_brute_force(spark, data_dir, tmp_path / "out")


def test_rejects_report_first_reason_and_first_failing_column(spark, tmp_path):
    bodies = [
        f"{HEADER}\n\n{make_csv_line(extra='x', ratecodeid='1.5')}\n{make_csv_line(extra='x')},",
        "extra,vendorid\n1",
    ]
    assert values(
        ingest.trip_export_rejects(spark, write_trip_exports(tmp_path, *bodies)).drop(
            "line_text"
        )
    ) == [
        (0, 3, "bad_value", "ratecodeid"),
        (0, 4, "field_count", None),
        (1, 2, "missing_column", "tpep_pickup_datetime"),
    ]
