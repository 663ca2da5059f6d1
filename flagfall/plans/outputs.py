"""Output folder layout, and the schema and sort order of every published report.

clean_trips/source_month=yyyy-MM/   the clean table
clean_trips.log/                    change log of the days modified by each write
reports/NAME_YEAR.csv/              CSV with a header
tables/NAME/                        other Parquet tables, including all valid late-arriving trips so far
ledgers/NAME/                       progress logs of completed work
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from flagfall.functions.calendar import format_months
from flagfall.operators import anomalies, density, kpi
from flagfall.operators.charts import HOUR_COLUMNS, PAYMENT_COLUMNS
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.forecasting import MODELS
from flagfall.operators.rules import STANDARD_RULE_SET, STRICT_RULE_SET
from flagfall.plans.inputs import (
    Source,
    StoredTrips,
    load_year_raw_trips,
    load_clean_trips,
)
from flagfall.plans.inputs import DEFAULT_YEAR
from flagfall.schema import Schema
from flagfall.session import new_result_path
from flagfall.sources import filesystem
from flagfall.sources.clean_table import CleanTable
from flagfall.sources.csv_reports import read_csv, write_csv
from flagfall.sources.ledger import ProgressLog
from flagfall.sources.tables import read_table

log = logging.getLogger(__name__)

# Metadata file in a report directory that records the clean table version the report was built from.
_VERSION_FILE = "_clean_table_version"


@dataclass(frozen=True)
class ReportSpec:
    """A report's schema, its sort columns, and whether it is published per year."""

    columns: Schema
    order_by: Sequence[str]
    yearly: bool = True


def _double_fields(*names: str) -> Schema:
    return dict.fromkeys(names, "double")


def _bigint_fields(*names: str) -> Schema:
    return dict.fromkeys(names, "bigint")


def _measure_fields(*names: str) -> Schema:
    return {
        name: "bigint" if name in ("trips", "passenger_sum") else "double"
        for name in names
    }


def _kpi_report_spec(
    keys: Schema, measures: Sequence[str] = kpi.MEASURES, **labels: str
) -> ReportSpec:
    return ReportSpec(
        {
            **keys,
            **_measure_fields(*measures),
            **labels,
            **_double_fields("trip_pct", "money_pct"),
        },
        list(keys),
    )


_DATE = {"date": "date"}
_MONTH = {"month": "string"}
_ZONE = {"pulocationid": "bigint"}
_ZONE_DAY = {**_ZONE, **_DATE}
_ROUTE = {**_ZONE, "dolocationid": "bigint"}
_PERIOD = {"side": "string", "period": "string"}
_STATUS = {"status": "string"}
_ARIMA = _double_fields(
    "arima", "beta", "ar1", "ar2", "ma1", "sar", "sma", "sigma2", "mse"
)
_WEEKDAY = {"dow": "int", "day": "string"}
_SCORES = _double_fields("rmse", "mae", "mape")
_ZONE_RANKING_SPEC = ReportSpec(
    {
        "side": "string",
        "locationid": "bigint",
        "zone_rank": "int",
        "trips": "bigint",
        "cumulative_pct": "double",
        "zone_name": "string",
    },
    ["side", "zone_rank"],
)
_STRICT_FAILURES = {
    f"{prefix}_{metric}": data_type
    for prefix in [*(f"{rule}_fail" for rule in STRICT_RULE_SET.names), "total_invalid"]
    for metric, data_type in [("count", "bigint"), ("percentage", "double")]
}

REPORTS = {
    "qa_summary": ReportSpec(
        {
            **_MONTH,
            "total_rows": "bigint",
            **_double_fields(*(f"{rule}_fail_pct" for rule in STANDARD_RULE_SET.names)),
            "total_dropped_count": "bigint",
            "total_dropped_pct": "double",
        },
        ["month"],
    ),
    "strict_qa_summary": ReportSpec(
        {**_MONTH, **_STRICT_FAILURES}, ["month"], yearly=False
    ),
    "kpi_daily": _kpi_report_spec(_DATE),
    "kpi_weekly": _kpi_report_spec({"week_start": "date"}, kpi.MERGED_MEASURES),
    "kpi_monthly": _kpi_report_spec(_MONTH),
    "kpi_hourly": _kpi_report_spec(
        {"dow": "int", "hour": "int"}, kpi.MERGED_MEASURES, day="string"
    ),
    "kpi_monthly_pickup": _kpi_report_spec({**_MONTH, "pulocationid": "bigint"}),
    "kpi_monthly_dropoff": _kpi_report_spec({**_MONTH, "dolocationid": "bigint"}),
    "kpi_monthly_payment_type": _kpi_report_spec({**_MONTH, "payment_type": "int"}),
    "kpi_hourly_timeseries": ReportSpec(
        {**_DATE, "hour": "int", **_measure_fields(*kpi.SERIES_MEASURES)},
        ["date", "hour"],
    ),
    "anomaly_report": ReportSpec(anomalies.REPORT_SCHEMA, ["date", "hour"]),
    "forecast_history": ReportSpec(
        {**_DATE, "trips": "bigint", "historical": "bigint"}, ["date"]
    ),
    "demand_forecast": ReportSpec({**_DATE, **_double_fields(*MODELS)}, ["date"]),
    "forecast_by_model": ReportSpec(
        {**_DATE, "model": "string", "predicted": "double", "real_data": "bigint"},
        ["date", "model"],
    ),
    "forecast_overlay": ReportSpec(
        {**_DATE, "series": "string", "value": "double"}, ["series", "date"]
    ),
    "model_scorecard": ReportSpec(
        {"model": "string", "days": "bigint", **_SCORES}, ["model"]
    ),
    "filed_forecast_scorecard": ReportSpec(
        {
            "run_id": "bigint",
            "model": "string",
            "days": "bigint",
            "missing_days": "bigint",
            **_SCORES,
        },
        ["run_id", "model"],
    ),
    "revenue_vs_trips": ReportSpec(
        {**_DATE, **_measure_fields("trips", "total_money")}, ["date"]
    ),
    "payment_pivot": ReportSpec(
        {
            **_MONTH,
            "measure": "string",
            "month_name": "string",
            **_double_fields(*PAYMENT_COLUMNS.values()),
        },
        ["month", "measure"],
    ),
    "zone_pareto": _ZONE_RANKING_SPEC,
    "top_zones": _ZONE_RANKING_SPEC,
    "speed_by_hour": ReportSpec(
        {"hour": "int", "hour_label": "string", "speed_mean": "double"}, ["hour"]
    ),
    "week_profile": ReportSpec(
        {
            **_WEEKDAY,
            "hour": "int",
            "trips": "bigint",
            "position": "int",
            "starts_day": "boolean",
        },
        ["position"],
    ),
    "heatmap_revenue_per_trip": ReportSpec(
        {**_WEEKDAY, **_double_fields(*HOUR_COLUMNS.values())}, ["dow"]
    ),
    "heatmap_trips": ReportSpec(
        {**_WEEKDAY, **dict.fromkeys(HOUR_COLUMNS.values(), "bigint")}, ["dow"]
    ),
    "daily_distance_histogram": ReportSpec(
        {
            "bin": "int",
            "lo": "double",
            "hi": "double",
            "days": "bigint",
            "density": "double",
        },
        ["bin"],
    ),
    "daily_distance_density": ReportSpec(density.CURVE_SCHEMA, ["point"]),
    "duration_band": ReportSpec(
        {"week_start": "date", **_double_fields("duration_p50", "duration_p95")},
        ["week_start"],
    ),
    "kpi_weekly_pooled": _kpi_report_spec({"week_start": "date"}),
    "kpi_hourly_pooled": _kpi_report_spec({"dow": "int", "hour": "int"}),
    "kpi_routes": ReportSpec(
        {
            **_ROUTE,
            "pickup_name": "string",
            "dropoff_name": "string",
            **_kpi_report_spec({}).columns,
        },
        list(_ROUTE),
    ),
    "zone_concentration": ReportSpec(
        {
            **_PERIOD,
            **_bigint_fields("zones", "zones_for_half", "top_zone"),
            "top_zone_pct": "double",
        },
        list(_PERIOD),
    ),
    "hour_value_profile": ReportSpec(
        {
            "hour": "int",
            **_measure_fields(
                "trips", "revenue_per_trip", "distance_mean", "airport_pct"
            ),
            **_double_fields("airport_revenue_per_trip", "other_revenue_per_trip"),
        },
        ["hour"],
    ),
    "revenue_gap_by_month": ReportSpec(
        {
            **_MONTH,
            "days": "bigint",
            **_double_fields("revenue_per_trip", "gap_pct", "correlation"),
        },
        ["month"],
    ),
    "holiday_dips": ReportSpec(
        {
            **_DATE,
            **_measure_fields("trips", "total_money", "usual_trips", "usual_money"),
            **_double_fields("trips_pct_of_usual", "money_pct_of_usual"),
        },
        ["date"],
    ),
    "fare_reconciliation": ReportSpec(
        {
            **_MONTH,
            "vendorid": "int",
            **_bigint_fields("trips", "over_trips"),
            "over_money": "double",
            "under_trips": "bigint",
            "under_money": "double",
        },
        ["month", "vendorid"],
    ),
    "zone_anomaly_report": ReportSpec(
        {**_ZONE, **anomalies.REPORT_SCHEMA}, ["pulocationid", "date", "hour"]
    ),
    "zone_daily_series": ReportSpec(
        {**_ZONE_DAY, **_bigint_fields("trips", "historical", "lag_7")}, list(_ZONE_DAY)
    ),
    "zone_forecast_linear": ReportSpec(
        {**_ZONE_DAY, "step": "int", "linear_reg": "double", **_STATUS}, list(_ZONE_DAY)
    ),
    "zone_forecast_arima": ReportSpec(
        {**_ZONE_DAY, "step": "int", **_STATUS, **_ARIMA}, list(_ZONE_DAY)
    ),
}


class OutputFolder:
    """Reads and writes a year's job outputs under one folder. Uses a new folder if no path is given."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, year: int = DEFAULT_YEAR
    ):
        self.spark = spark
        self.path = path or new_result_path(spark)
        self.year = year
        self.clean_table = CleanTable(spark, f"{self.path}/clean_trips")
        self.late_table = CleanTable(spark, self.table_path("late_trips"))

    def has_clean_trips(self) -> bool:
        """Return whether the clean table has any partition for the year."""
        return not set(format_months(self.year)).isdisjoint(self.clean_table.months())

    def clean_trips(self) -> DataFrame:
        """Read the year's trips from the clean table."""
        return self.clean_table.read(format_months(self.year))

    def replace_year(self, trips: DataFrame, by_day: bool = False) -> None:
        """Overwrite all of the year's partitions with ``trips``. Set ``by_day`` if they were cleaned with that option."""
        self.clean_table.replace_months(trips, format_months(self.year), by_day)

    def store_year(self, source: Source) -> None:
        """Overwrite the year with the clean trips from ``source``, using a single shuffle."""
        if isinstance(source, StoredTrips):
            self.replace_year(load_clean_trips(self.spark, source, self.year))
        else:
            self.replace_year(
                clean_trips(
                    load_year_raw_trips(self.spark, source, self.year), by_day=True
                ),
                by_day=True,
            )

    def table_version(self) -> int:
        """Return a version number that increases whenever the year's stored clean trips may have changed."""
        return self.clean_table.changes.version(self.year)

    def report_path(self, name: str) -> str:
        """Return the path of a report."""
        return f"{self.path}/reports/{name}{f'_{self.year}' if REPORTS[name].yearly else ''}.csv"

    def has_report(self, name: str) -> bool:
        """Return whether a report has been completely written."""
        return filesystem.is_complete(self.spark, self.report_path(name))

    def report(self, name: str) -> DataFrame:
        """Read a published report, which must exist. Header matching is case-insensitive."""
        return read_csv(self.spark, self.report_path(name), REPORTS[name].columns)

    def stacked_reports(
        self, names: Sequence[str], name_column: str, columns: Sequence[str]
    ) -> DataFrame:
        """Union published reports, tagging each row with its report name and a pipe-delimited row key."""
        keyed_reports = (
            self.report(name).select(
                lit(name).alias(name_column),
                concat_ws("|", *key_columns).alias("row_key"),
                "*",
            )
            for name, key_columns in ((name, REPORTS[name].order_by) for name in names)
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), keyed_reports
        )
        return combined.select(name_column, "row_key", *columns)

    def publish(
        self, name: str, df: DataFrame, table_version: int | None = None
    ) -> DataFrame:
        """Overwrite a report and read it back, optionally recording the ``table_version`` it was built from."""
        write_csv(
            df.select(*REPORTS[name].columns),
            self.report_path(name),
            REPORTS[name].order_by,
        )
        if table_version is not None:
            filesystem.write_text_atomic(
                self.spark, self.report_path(name), _VERSION_FILE, str(table_version)
            )
        log.info("Published %s", self.report_path(name))
        return self.report(name)

    def report_version(self, name: str) -> int:
        """Return the clean table version a report was built from, or 0 if none was recorded."""
        path = f"{self.report_path(name)}/{_VERSION_FILE}"
        return (
            int(filesystem.read_text(self.spark, path))
            if filesystem.exists(self.spark, path)
            else 0
        )

    def table_path(self, name: str) -> str:
        """Return the path of a Parquet table."""
        return f"{self.path}/tables/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.table_path(name), mode="overwrite")
        return read_table(self.spark, self.table_path(name), dict(df.dtypes)).select(
            *df.columns
        )

    def ledger(self, name: str) -> ProgressLog:
        """Return the named progress log for the year."""
        return ProgressLog(self.spark, f"{self.path}/ledgers/{name}_{self.year}")
