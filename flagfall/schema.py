"""Input table schemas and defaults for missing trip values."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Schema = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

TRIP_SCHEMA: Schema = {
    "vendorid": "int",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Defaults used to fill nulls. A trip with a null in any other column is invalid.
COLUMN_DEFAULTS = {
    "passenger_count": 1,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}

# The amounts that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Zones 1 to 263 are in the city; 264 means unknown and 265 means outside the city.
MAX_CITY_ZONE_ID = 263
MAX_ZONE_ID = 265

# Trip columns ordered for fast sorting: the pickup time resolves nearly every comparison.
PICKUP_FIRST_COLUMNS = (PICKUP, *(name for name in TRIP_SCHEMA if name != PICKUP))

INTEGER_TYPES = ("int", "bigint")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in TRIP_SCHEMA.items() if dtype in (*INTEGER_TYPES, "double")
)

CLEAN_TRIPS_SCHEMA: Schema = {
    "source_month": "string",
    **TRIP_SCHEMA,
    "trip_duration": "double",
    "avg_speed": "double",
}
RAW_TRIPS_SCHEMA: Schema = {"source_file": "string", **TRIP_SCHEMA}
REISSUED_TRIPS_SCHEMA: Schema = {
    "source_file": "string",
    "issue_no": "int",
    **TRIP_SCHEMA,
}
LATE_TRIPS_SCHEMA: Schema = {
    "batch_id": "bigint",
    "received_at": "timestamp_ntz",
    **RAW_TRIPS_SCHEMA,
}
TRIP_EXPORTS_SCHEMA: Schema = {
    "export_id": "bigint",
    "file_name": "string",
    "body": "string",
}

FILED_MODEL_COLUMNS = ("model_a", "model_b", "model_c")
FILED_FORECASTS_SCHEMA: Schema = {
    "run_id": "bigint",
    "forecast_date": "date",
    "entry_id": "bigint",
    "filed_at": "timestamp_ntz",
    "pulocationid": "bigint",
    **dict.fromkeys(FILED_MODEL_COLUMNS, "double"),
}

ZONE_SCHEMA: Schema = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
ZONE_LOOKUP_SCHEMA: Schema = {"line_no": "bigint", **ZONE_SCHEMA}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    return spark.range(1).selectExpr(*columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. Missing fields become null."""
    return spark.range(1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>"))
    )
