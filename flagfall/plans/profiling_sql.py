"""DuckDB reference queries for the profiling jobs."""

from flagfall.plans.quality_sql import FINITE_COLUMNS, PREPARE_TRIPS, SOURCE_MONTH
from flagfall.schema import NUMERIC_COLUMNS, TRIP_SCHEMA

SOURCE_FILE_SHAPE = f"""
SELECT source_file, source_month, count(*) AS row_count, 19 AS column_count, '{",".join(TRIP_SCHEMA)}' AS column_names,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    if(source_month IS NULL, NULL, count(*) FILTER (tpep_pickup_datetime < opens)) AS rows_before_month,
    if(source_month IS NULL, NULL, count(*) FILTER (tpep_pickup_datetime >= opens + INTERVAL 1 MONTH))
        AS rows_after_month
FROM (SELECT *, {SOURCE_MONTH} AS source_month, (source_month || '-01')::TIMESTAMP AS opens FROM raw_trips)
GROUP BY 1, 2
"""

TRIP_PREVIEW = f"""
SELECT source_file,
    row_number() OVER (PARTITION BY source_file ORDER BY tpep_pickup_datetime, {", ".join(TRIP_SCHEMA)})::INT AS position,
    {", ".join(TRIP_SCHEMA)}
FROM raw_trips
QUALIFY position <= 5
"""

NULL_PROFILE = f"""
WITH unfilled AS (
    SELECT *, tpep_dropoff_datetime - tpep_pickup_datetime AS trip_duration,
        trip_distance / nullif(epoch(trip_duration), 0) AS avg_speed
    FROM (SELECT {SOURCE_MONTH} AS source_month, {FINITE_COLUMNS} FROM raw_trips)
), earlier AS (
    UNPIVOT (SELECT source_month, count(*) - count(COLUMNS(* EXCLUDE source_month)) FROM unfilled GROUP BY 1)
    ON COLUMNS(* EXCLUDE source_month) INTO NAME column_name VALUE nulls_before
), later AS (
    UNPIVOT (SELECT source_month, count(*) - count(COLUMNS(* EXCLUDE source_month)) FROM ({PREPARE_TRIPS}) GROUP BY 1)
    ON COLUMNS(* EXCLUDE source_month) INTO NAME column_name VALUE nulls_after
)
SELECT * FROM earlier JOIN later USING (source_month, column_name)
"""

EXACT_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT source_month, '{name}' AS column_name, count({name}) AS known_rows, min({name})::DOUBLE AS min_value,
        max({name})::DOUBLE AS max_value, count(DISTINCT {name}) AS distinct_values
    FROM (SELECT {SOURCE_MONTH} AS source_month, {FINITE_COLUMNS} FROM raw_trips)
    WHERE source_month IS NOT NULL
    GROUP BY 1""" for name in NUMERIC_COLUMNS)
