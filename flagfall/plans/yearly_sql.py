"""DuckDB SQL for the 2019 outputs after applying all reissues and late-arriving trips."""

from flagfall.operators.kpi import TABLES
from flagfall.plans import kpis_sql
from flagfall.plans.anomalies_sql import ANOMALY_REPORT
from flagfall.plans.forecasts_sql import FORECAST_HISTORY
from flagfall.plans.maintenance_sql import LATEST_VALID_REVISIONS
from flagfall.plans.quality_sql import CLEAN_TRIPS, QA_SUMMARY, SOURCE_MONTH


def _with_current_revisions(query: str, with_late_rows: bool = True) -> str:
    """Wrap ``query`` so that ``raw_trips`` resolves to each month's current revision, optionally plus late rows."""
    return f"""
    WITH in_force AS (SELECT DISTINCT source_month, issue_no FROM ({LATEST_VALID_REVISIONS})), raw_trips AS (
        SELECT * FROM main.raw_trips ANTI JOIN in_force ON source_month = {SOURCE_MONTH}
        UNION ALL SELECT * EXCLUDE issue_no FROM reissued_trips
            SEMI JOIN in_force ON source_month = {SOURCE_MONTH} AND in_force.issue_no = reissued_trips.issue_no
        UNION ALL SELECT * EXCLUDE (batch_id, received_at) FROM late_trips WHERE {with_late_rows}
    )
    FROM ({query})"""


REFRESHED_TRIPS = _with_current_revisions(CLEAN_TRIPS)
REFRESHED_REPORTS = {
    **{
        name: _with_current_revisions(getattr(kpis_sql, name.upper()))
        for name in TABLES
    },
    "qa_summary": _with_current_revisions(QA_SUMMARY, with_late_rows=False),
    "anomaly_report": _with_current_revisions(ANOMALY_REPORT),
    "forecast_history": _with_current_revisions(FORECAST_HISTORY),
}
