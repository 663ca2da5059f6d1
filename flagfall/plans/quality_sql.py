"""DuckDB reference queries for the cleaning and audit jobs' 2019 results. The rules are deliberately reimplemented."""

SOURCE_MONTH = r"nullif(regexp_extract(source_file, '_([0-9]{4}-(0[1-9]|1[0-2]))\.parquet$', 1), '')"

FINITE_COLUMNS = """
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
    if(isfinite(extra), extra, NULL) AS extra,
    if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
    if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
    if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
    if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
    if(isfinite(total_amount), total_amount, NULL) AS total_amount,
    if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
    if(isfinite(airport_fee), airport_fee, NULL) AS airport_fee
"""

STANDARD_RULES = {
    "qa_dropoff_after_pickup": "trip_duration > 0",
    "qa_timedate": "strftime(tpep_pickup_datetime, '%Y-%m') = source_month",
    "qa_duration": "trip_duration > 0 AND trip_duration < 600",
    "qa_distance": "trip_distance > 0 OR (trip_distance = 0 AND total_amount > 0)",
    "qa_speed": "avg_speed >= 0 AND avg_speed <= 70",
    "qa_payment_type": "payment_type IN (0, 1, 2, 3, 4)",
    "qa_total_amount": "total_amount > 0 AND total_amount < 1000",
    "qa_tip_amount": "tip_amount >= 0 AND tip_amount <= total_amount",
    "qa_non_neg_amount": """fare_amount >= 0 AND extra >= 0 AND mta_tax >= 0 AND tolls_amount >= 0
        AND improvement_surcharge >= 0 AND congestion_surcharge >= 0 AND airport_fee >= 0""",
    "qa_locationid": "pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 265",
    "qa_ratecodeid": "ratecodeid BETWEEN 1 AND 6",
    "qa_vendorid": "vendorid IN (1, 2, 6, 7)",
    "qa_passenger_count": "passenger_count BETWEEN 0 AND 9",
}

STRICT_RULES = STANDARD_RULES | {
    "qa_duration": "trip_duration > 0 AND trip_duration < 300",
    "qa_distance": "trip_distance > 0",
    "qa_speed": "avg_speed > 0 AND avg_speed <= 30",
    "qa_payment_type": "payment_type BETWEEN 0 AND 6",
    "qa_total_amount": "total_amount > 0 AND total_amount < 300",
    "qa_tip_amount": "tip_amount >= 0 AND tip_amount <= fare_amount",
    "qa_non_neg_amount": f"{STANDARD_RULES['qa_non_neg_amount']} AND fare_amount > 0 AND tip_amount >= 0",
    "qa_passenger_count": "passenger_count BETWEEN 1 AND 8",
}


def prepare_trips_sql(
    table: str, extra: str = "", has_speed: str = "trip_duration > 0"
) -> str:
    """Build SQL that adds defaults, duration and speed. ``extra`` lists more columns, each with a trailing comma."""
    return f"""
    SELECT *, coalesce(CASE WHEN {has_speed} THEN trip_distance / (trip_duration / 60) END, 0) AS avg_speed
    FROM (
        SELECT * REPLACE (
            coalesce(passenger_count, 1) AS passenger_count,
            coalesce(ratecodeid, 1) AS ratecodeid,
            coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
            coalesce(congestion_surcharge, 0) AS congestion_surcharge,
            coalesce(airport_fee, 0) AS airport_fee
        ), (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS trip_duration
        FROM (SELECT {extra} {SOURCE_MONTH} AS source_month, {FINITE_COLUMNS} FROM {table})
    )"""


def flagged(trips_sql: str, rules: dict[str, str]) -> str:
    """Build SQL that adds a pass/fail flag per rule to prepared trips."""
    flags = ", ".join(
        f"coalesce({condition}, false) AS {name}" for name, condition in rules.items()
    )
    return f"SELECT *, {' AND '.join(rules)} AS is_valid_trip FROM (SELECT *, {flags} FROM ({trips_sql}))"


def clean_trips_sql(table: str, month_pattern: str = "2019-%", extra: str = "") -> str:
    """Build SQL that selects the deduplicated valid trips whose source month matches a LIKE pattern."""
    is_valid = " AND ".join(f"({condition})" for condition in STANDARD_RULES.values())
    return f"SELECT DISTINCT * FROM ({prepare_trips_sql(table, extra)}) WHERE source_month LIKE '{month_pattern}' AND {is_valid}"


def _rounded_percent(count_expr: str) -> str:
    return f"round_even(({count_expr})::DOUBLE * 10000 / count(*), 0) / 100"


def quality_report_sql(month_pattern: str) -> str:
    """The monthly quality report for the source months that are like a pattern."""
    failure_rates = ", ".join(
        f"{_rounded_percent(f'count_if(NOT {name})')} AS {name}_fail_pct"
        for name in STANDARD_RULES
    )
    dropped_count = "count(*) - coalesce(any_value(clean_rows), 0)"
    return f"""
    WITH kept AS (SELECT source_month, count(*) AS clean_rows FROM ({clean_trips_sql("raw_trips", month_pattern)}) GROUP BY 1)
    SELECT source_month AS month, count(*) AS total_rows, {failure_rates},
        {dropped_count} AS total_dropped_count, {_rounded_percent(dropped_count)} AS total_dropped_pct
    FROM ({FLAG_TRIPS}) LEFT JOIN kept USING (source_month)
    WHERE source_month LIKE '{month_pattern}'
    GROUP BY 1"""


PREPARE_TRIPS = prepare_trips_sql("raw_trips")
FLAG_TRIPS = flagged(PREPARE_TRIPS, STANDARD_RULES)
FLAG_TRIPS_STRICT = flagged(
    prepare_trips_sql("raw_trips", has_speed="trip_duration != 0"), STRICT_RULES
)
CLEAN_TRIPS = clean_trips_sql("raw_trips")
QA_SUMMARY = quality_report_sql("2019-%")

_STRICT_METRICS = ", ".join(
    f"count_if(NOT {flag})::BIGINT AS {prefix}_count, {_rounded_percent(f'count_if(NOT {flag})')} AS {prefix}_percentage"
    for flag, prefix in [
        *((rule, f"{rule}_fail") for rule in STRICT_RULES),
        ("is_valid_trip", "total_invalid"),
    ]
)
STRICT_QA_SUMMARY = f"""
SELECT source_month AS month, {_STRICT_METRICS} FROM ({FLAG_TRIPS_STRICT}) WHERE source_month IS NOT NULL GROUP BY 1
"""

_FAILED_RULE_NAMES = ", ".join(
    f"CASE WHEN NOT {name} THEN '{name}' END" for name in STANDARD_RULES
)
DROPPED_TRIPS = f"""
SELECT * EXCLUDE ({", ".join(STANDARD_RULES)}, is_valid_trip, copies),
    if(is_valid_trip, 'duplicate', concat_ws(',', {_FAILED_RULE_NAMES})) AS reason,
    if(is_valid_trip, copies - 1, copies) AS dropped_rows
FROM (SELECT *, count(*) AS copies FROM ({FLAG_TRIPS}) WHERE source_month LIKE '2019-%' GROUP BY ALL)
WHERE copies > 1 OR NOT is_valid_trip
"""

VALIDITY_COUNTS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM raw_trips)
SELECT a.source_month, a.is_valid_trip AS valid_standard, b.is_valid_trip AS valid_strict, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY a.source_month) AS row_pct
FROM ({flagged(prepare_trips_sql("numbered", "row_no,"), STANDARD_RULES)}) a
JOIN ({flagged(prepare_trips_sql("numbered", "row_no,", "trip_duration != 0"), STRICT_RULES)}) b USING (row_no)
WHERE a.source_month IS NOT NULL
GROUP BY 1, 2, 3
"""

VENDOR_QUALITY = f"""
WITH counted AS (
    SELECT *, {" + ".join(f"(NOT {name})::INT" for name in STANDARD_RULES)} AS failures
    FROM ({FLAG_TRIPS}) WHERE source_month IS NOT NULL
)
SELECT source_month, vendorid, rule_name, count(*) AS total_rows, count_if(NOT passed)::BIGINT AS failed_rows,
    count_if(NOT passed AND failures = 1)::BIGINT AS failed_alone, 100 * count_if(NOT passed) / count(*) AS fail_pct
FROM (UNPIVOT counted ON {", ".join(STANDARD_RULES)} INTO NAME rule_name VALUE passed)
GROUP BY ALL
"""

FARE_RECONCILIATION = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, vendorid, count(*) AS trips,
    count(*) FILTER (gap > 0.005) AS over_trips, coalesce(sum(gap) FILTER (gap > 0.005), 0) AS over_money,
    count(*) FILTER (gap < -0.005) AS under_trips, coalesce(sum(-gap) FILTER (gap < -0.005), 0) AS under_money
FROM (
    SELECT *, total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
        + congestion_surcharge + airport_fee) AS gap
    FROM ({CLEAN_TRIPS})
)
GROUP BY ALL
"""

_REFUND_JOIN_KEYS = "source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
REFUND_IMPACT = f"""
WITH sales AS (
    SELECT {_REFUND_JOIN_KEYS}, total_amount AS amount, row_number() OVER (PARTITION BY {_REFUND_JOIN_KEYS}, total_amount) AS turn, 1 AS sold
    FROM ({CLEAN_TRIPS})
), paybacks AS (
    SELECT {_REFUND_JOIN_KEYS}, -total_amount AS amount, row_number() OVER (PARTITION BY {_REFUND_JOIN_KEYS}, total_amount) AS turn, 1 AS paid
    FROM (SELECT DISTINCT * FROM ({PREPARE_TRIPS}) WHERE source_month LIKE '2019-%' AND total_amount < 0)
)
SELECT source_month AS month, count(sold) AS trips, count(paid) AS refunds, count(sold * paid) AS refunded_trips,
    coalesce(sum(amount * sold), 0) AS total_money, coalesce(sum(amount * sold * paid), 0) AS refunded_money,
    100 * refunded_money / nullif(total_money, 0) AS refunded_pct
FROM sales FULL JOIN paybacks USING ({_REFUND_JOIN_KEYS}, amount, turn)
GROUP BY 1
"""

MISFILED_TRIPS = f"""
WITH strays AS (
    SELECT DISTINCT * FROM ({PREPARE_TRIPS})
    WHERE {" AND ".join(f"({condition}) = {name != 'qa_timedate'}" for name, condition in STANDARD_RULES.items())}
), at_home AS (SELECT * EXCLUDE source_month, true AS held FROM ({clean_trips_sql("raw_trips", "%")})),
losses AS (
    SELECT * EXCLUDE (source_month, held), min(source_month) AS source_month, true AS lost
    FROM strays NATURAL LEFT JOIN at_home WHERE held IS NULL GROUP BY ALL
)
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
    count(lost) AS lost_trips, coalesce(sum(total_amount) FILTER (lost), 0) AS lost_money
FROM strays NATURAL LEFT JOIN losses
GROUP BY ALL
"""
