"""Builders for small test inputs. All trips, zones and forecasts here are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall import schema
from flagfall.operators.cleaning import clean_trips, with_source_month

NAN, INF = float("nan"), float("inf")
FIRST_DAY = date(2019, 1, 1)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLE_SCHEMAS = {
    "raw_trips": schema.RAW_TRIPS_SCHEMA,
    "reissued_trips": schema.REISSUED_TRIPS_SCHEMA,
    "late_trips": schema.LATE_TRIPS_SCHEMA,
    "trip_exports": schema.TRIP_EXPORTS_SCHEMA,
    "filed_forecasts": schema.FILED_FORECASTS_SCHEMA,
    "zone_lookup": schema.ZONE_LOOKUP_SCHEMA,
}


def make_trip(
    pickup="2019-01-15 08:00:00", minutes=10.0, filed=None, **overrides
) -> dict:
    """Build a raw trip that passes both rule sets. The source file month is ``filed``, or else the pickup month."""
    pickup_time = datetime.fromisoformat(pickup)
    return {
        "source_file": f"cabs_{filed or pickup[:7]}.parquet",
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 9.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.5,
        "total_amount": 12.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
    } | overrides


def make_late_trip(row: dict, batch_id=1, received_at="2019-06-01 12:00:00") -> dict:
    return row | {
        "batch_id": batch_id,
        "received_at": datetime.fromisoformat(received_at),
    }


def make_filed_forecast(
    entry_id, filed="2019-12-10 09:00:00", day="2020-01-02", run_id=1, **overrides
) -> dict:
    return {
        "entry_id": entry_id,
        "run_id": run_id,
        "filed_at": datetime.fromisoformat(filed),
        "forecast_date": day and date.fromisoformat(day),
        "pulocationid": 10,
        "model_a": 1.0,
        "model_b": 2.0,
        "model_c": 3.0,
    } | overrides


def make_arrow_table(rows, columns: schema.Schema) -> pa.Table:
    """Build an Arrow table from rows given as dictionaries or as tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark, rows, **columns):
    if not rows:
        return schema.create_empty_df(spark, columns)
    return spark.createDataFrame(
        make_arrow_table(rows, columns), schema.to_ddl(columns)
    )


def make_raw_trips_df(spark, rows, columns=schema.RAW_TRIPS_SCHEMA):
    return with_source_month(make_df(spark, rows, **columns))


def make_clean_trips_df(spark, rows):
    return clean_trips(make_raw_trips_df(spark, rows))


def make_daily_counts_df(spark, first_day=FIRST_DAY, **series):
    """Build a DataFrame of daily trip counts keyed by ``name``. A count of None omits that day's row."""
    rows = [
        (name, first_day + timedelta(offset), int(trips))
        for name, counts in series.items()
        for offset, trips in enumerate(counts)
        if trips is not None
    ]
    return make_df(spark, rows, name="string", date="date", trips="bigint")


def values(df, *columns) -> list:
    """Collect the rows in sorted order as tuples, or as scalars for a single column."""
    columns = columns or df.columns
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_tables(output_dir: Path, **tables) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_file_mtimes(directory) -> dict:
    """Map each file under a directory to its modification time, to detect which files a job changed."""
    directory = Path(str(directory).removeprefix("file:"))
    files = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def write_edge_case_tables(output_dir: Path) -> str:
    mondays = [date(2019, 9, 2) + timedelta(7 * week) for week in range(17)]
    raw = [
        *(make_trip(f"{day} 23:10:00") for day in mondays),
        *(
            make_trip(f"{mondays[4]} 23:{minute}:00", 45, pulocationid=minute % 7 + 1)
            for minute in range(20, 40)
        ),
        *[make_trip("2019-01-01 00:00:00")] * 30,
        make_trip(
            "2019-01-01 00:00:00", passenger_count=None, airport_fee=NAN, extra=-0.0
        ),
        *(
            make_trip("2019-01-31 23:59:59.999999", store_and_fwd_flag=flag)
            for flag in ("N", "n", "N ", "", "Y", None)
        ),
        make_trip(
            "2019-02-01 00:00:00",
            100,
            dolocationid=265,
            payment_type=4,
            total_amount=12.01,
        ),
        make_trip("2019-02-01 00:00:00", filed="2019-01"),
        *[make_trip("2019-01-01 00:00:00", filed="2019-02")] * 2,
        *[make_trip("2019-01-31 23:59:59.999999", total_amount=-12.0)] * 2,
        make_trip("2019-04-04 10:00:00", total_amount=-12.0),
        make_trip(
            "2019-03-10 01:50:00", 40, trip_distance=0.0, total_amount=11.0, vendorid=7
        ),
        make_trip("2019-03-10 02:30:00", 60, trip_distance=70.0, pulocationid=263),
        make_trip("2019-11-03 01:30:00", 599.99, payment_type=0),
        make_trip("2019-04-04 10:00:00", -5),
        make_trip("2019-04-04 10:00:00", 0, vendorid=None),
        make_trip("2019-04-04 10:00:00", payment_type=6),
        make_trip(
            "2019-04-04 10:00:00", trip_distance=NAN, total_amount=INF, fare_amount=-INF
        ),
        *[{"source_file": "cabs_2019-05.parquet"}] * 2,
        make_trip("1985-01-21 10:00:00", filed="2019-06"),
        make_trip("2027-12-31 10:00:00", filed="2019-06"),
        make_trip("2019-12-31 23:55:00", source_file="other fleet [b]_2019-12.parquet"),
        *(
            make_trip(source_file=name)
            for name in (
                "cabs_2019-01.parquet.tmp",
                "cabs_2019-13.parquet",
                "2019-01.parquet",
            )
        ),
        make_trip("2019-12-30 12:00:00", source_file="_2019-12.parquet"),
        make_trip(source_file=""),
        make_trip("2018-12-31 10:00:00"),
        *[make_trip("2020-01-01 10:00:00")] * 3,
        make_trip("2020-01-02 10:00:00", total_amount=-12.0),
        make_trip("2020-01-02 11:00:00", pulocationid=None),
        make_trip("2020-01-02 12:00:00", filed="2020-02"),
        make_trip("2020-02-29 23:00:00", pulocationid=99),
    ]
    reissued = [
        make_trip("2019-01-01 00:00:00", issue_no=2),
        make_trip("2019-01-01 00:00:00", issue_no=3, ratecodeid=None),
        *[make_trip("2019-01-20 09:00:00", issue_no=3)] * 2,
        make_trip("2019-01-21 09:00:00", issue_no=4, vendorid=3),
        make_trip("2019-03-02 09:00:00", filed="2019-02", issue_no=2),
        make_trip("2019-04-04 10:00:00", issue_no=2),
        make_trip("2020-01-01 10:00:00", issue_no=2),
    ]
    late_rows = [
        make_late_trip(make_trip("2019-01-01 00:00:00", congestion_surcharge=None)),
        *(
            make_late_trip(
                make_trip("2019-02-01 09:00:00"), batch_id, "2019-02-28 23:59:59"
            )
            for batch_id in (2, 2, 3, 4, 5)
        ),
        make_late_trip(make_trip("2019-07-04 09:00:00"), 6, "2019-07-04 09:05:00"),
        make_late_trip(
            make_trip("2019-08-01 09:00:00", vendorid=3), 7, "2019-09-01 00:00:00"
        ),
        make_late_trip(make_trip("2020-01-01 11:00:00"), 8, "2020-02-01 00:00:00"),
        make_late_trip({"source_file": "unnamed"}),
    ]
    forecasts = [
        *[make_filed_forecast(5)] * 2,
        make_filed_forecast(9, model_a=NAN, model_b=-4.0),
        make_filed_forecast(12, "2019-12-01 09:00:00", model_a=50.0),
        make_filed_forecast(2, day="2020-01-01", pulocationid=None, run_id=2),
        make_filed_forecast(
            3, day="2020-01-02", pulocationid=None, run_id=2, model_c=INF
        ),
        make_filed_forecast(4, day=None, run_id=3),
        make_filed_forecast(6, day="2020-03-05", run_id=3),
    ]
    zones = [
        (1, 10, "North", "Old name", "Airports"),
        (2, 20, "North", ' Café "Zoë", east\\ ', "Airports"),
        (3, 263, "South", "Twin", "airports"),
        (4, 1, "South", "Twin", "Core"),
        (5, None, "South", "No id", "Core"),
        (6, 2, "South", "", "Core"),
        (7, 3, "South", "Two\nlines", "Core"),
        (9, 10, None, None, None),
    ]
    return write_tables(
        output_dir,
        raw_trips=raw,
        reissued_trips=reissued,
        late_trips=late_rows,
        filed_forecasts=forecasts,
        zone_lookup=zones,
    )
