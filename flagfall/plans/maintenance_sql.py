"""DuckDB reference queries for the maintenance jobs' 2019 results, starting from an empty output folder."""

from flagfall.plans.kpis_sql import (
    KPI_DAILY,
    measures_sql,
    calendar_keys_sql,
    pct_of_total_sql,
)
from flagfall.plans.quality_sql import (
    CLEAN_TRIPS,
    STANDARD_RULES,
    clean_trips_sql,
    flagged,
    prepare_trips_sql,
)

LATEST_VALID_REVISIONS = f"""
SELECT * FROM ({clean_trips_sql("reissued_trips", extra="issue_no,")})
QUALIFY issue_no = max(issue_no) OVER (PARTITION BY source_month)
"""

REPLACE_REISSUED_MONTHS = f"""
WITH issues AS ({LATEST_VALID_REVISIONS})
SELECT tpep_pickup_datetime::DATE AS date, source_month, issue_no, count(*) AS trips, sum(total_amount) AS total_money
FROM (FROM issues UNION ALL SELECT 1, * FROM ({CLEAN_TRIPS}) ANTI JOIN issues USING (source_month))
GROUP BY ALL
"""

REISSUE_CHANGES = f"""
WITH later AS ({LATEST_VALID_REVISIONS}),
earlier AS (
    SELECT issue_no, trips.* FROM ({CLEAN_TRIPS}) trips
    JOIN (SELECT DISTINCT source_month, issue_no FROM later) USING (source_month)
), fates AS (
    SELECT 'kept' AS fate, * FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
)
SELECT tpep_pickup_datetime::DATE AS date, issue_no, count(*) FILTER (fate = 'kept') AS trips_kept,
    count(*) FILTER (fate = 'removed') AS trips_removed, count(*) FILTER (fate = 'added') AS trips_added,
    coalesce(sum(total_amount) FILTER (fate != 'added'), 0) AS money_before,
    coalesce(sum(total_amount) FILTER (fate != 'removed'), 0) AS money_after
FROM fates GROUP BY ALL
"""

MERGED_TRIPS = f"({CLEAN_TRIPS}) UNION ({clean_trips_sql('late_trips')})"

MERGE_LATE_TRIPS = f"""
WITH earlier AS (SELECT source_month, count(*) AS held FROM ({CLEAN_TRIPS}) GROUP BY 1),
late AS (
    SELECT source_month, count(*) AS came, count(*) FILTER (NOT is_valid_trip) AS invalid
    FROM ({flagged(prepare_trips_sql("late_trips"), STANDARD_RULES)}) WHERE source_month LIKE '2019-%' GROUP BY 1
), later AS (SELECT source_month, count(*) AS holds, sum(total_amount) AS money FROM ({MERGED_TRIPS}) GROUP BY 1)
SELECT source_month, held AS rows_before, came AS late_rows, invalid AS late_invalid,
    came - invalid - (holds - held) AS late_repeated, holds - held AS late_inserted, holds AS rows_after,
    money AS total_money
FROM (
    SELECT source_month, coalesce(COLUMNS(['held', 'came', 'invalid', 'holds', 'money']), 0)
    FROM earlier FULL JOIN late USING (source_month) FULL JOIN later USING (source_month)
)
"""

UPSERT_DAILY_KPIS = f"""
SELECT later.*,
    CASE WHEN earlier.trips IS NULL THEN 'inserted' WHEN later.trips > earlier.trips THEN 'updated' ELSE 'kept' END
        AS row_state
FROM ({pct_of_total_sql(measures_sql("date", calendar_keys_sql(MERGED_TRIPS)))}) later LEFT JOIN ({KPI_DAILY}) earlier USING (date)
"""

CURRENT_FILED_FORECASTS = """
SELECT DISTINCT ON (run_id, forecast_date) run_id, forecast_date, entry_id, filed_at, pulocationid,
    if(isfinite(model_a), model_a, NULL) AS model_a,
    if(isfinite(model_b), model_b, NULL) AS model_b,
    if(isfinite(model_c), model_c, NULL) AS model_c
FROM filed_forecasts
WHERE forecast_date IS NOT NULL
ORDER BY filed_at DESC, entry_id DESC
"""
