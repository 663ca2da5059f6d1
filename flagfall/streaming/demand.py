"""Demand as it comes in: the hourly series, alerts on it, the busiest zones and the forecast's error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.calendar import format_months
from flagfall.operators import anomalies, evaluation, zones
from flagfall.operators.cleaning import with_source_month
from flagfall.operators.kpi import aggregate_kpis, kpi_hourly_timeseries
from flagfall.plans.outputs import REPORTS
from flagfall.session import setting
from flagfall.sources.snapshots import SnapshotTable
from flagfall.streaming.base import IncrementalReport, StreamJob, read_batch_trips


class HourlySeriesStream(IncrementalReport):
    """Aggregates trips, speed, revenue and distance per hour. A late-arriving trip updates its pickup hour."""

    keys = {"date": "date", "hour": "int"}
    sums = {
        "trips": "bigint",
        "speed_sum": "double",
        "total_money": "double",
        "distance_sum": "double",
    }
    columns = REPORTS["kpi_hourly_timeseries"].columns

    def tally(self, prepared: DataFrame, new_trips: DataFrame) -> DataFrame:
        hourly_kpis = kpi_hourly_timeseries(new_trips)
        return hourly_kpis.withColumn(
            "speed_sum", col("speed_mean") * col("trips")
        ).drop("speed_mean")

    def report(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("speed_mean", col("speed_sum") / col("trips"))


class AnomalyAlertStream(HourlySeriesStream):
    """Alerts on the hours of ``year``, judged against an earlier hourly series.

    Every batch judges all hours afresh, so an alert on a half-delivered hour is revised or withdrawn.
    """

    columns = anomalies.REPORT_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, year: int, historical_series: DataFrame
    ):
        super().__init__(spark, folder, format_months(year))
        self.norms = _write_if_absent(
            anomalies.seasonal_baselines(historical_series), f"{folder}/norms"
        )

    def report(self, totals: DataFrame) -> DataFrame:
        return anomalies.filter_anomalous_hours(
            anomalies.zscores_against_baselines(super().report(totals), self.norms)
        )


class TopZonesStream(IncrementalReport):
    """Ranks each month's busiest pickup zones, with their names.

    Counts are kept for all zones, so a zone that drops out of the ranking can re-enter it.
    """

    keys = {"month": "string", "locationid": "bigint"}
    sums = {"trips": "bigint"}
    columns = {
        "month": "string",
        "zone_rank": "int",
        "pulocationid": "bigint",
        "zone_name": "string",
        "trips": "bigint",
        "cumulative_pct": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone_dim: DataFrame,
        count: int = zones.TOP_ZONE_COUNT,
    ):
        super().__init__(spark, folder)
        self.dimension = zone_dim
        self.count = count

    def tally(self, prepared: DataFrame, new_trips: DataFrame) -> DataFrame:
        return aggregate_kpis(
            new_trips, ["source_month", "pulocationid"], ["trips"]
        ).toDF(*self.keys, *self.sums)

    def report(self, totals: DataFrame) -> DataFrame:
        ranking = zones.top_zones(
            zones.zone_pareto(totals, self.dimension, ["month"]), self.count
        )
        return ranking.withColumnRenamed("locationid", "pulocationid")


class ForecastErrorStream(StreamJob):
    """Tracks the daily and running error of a forecast's ``model`` column as actual trips arrive.

    Actuals count every row, so no deduplication state is needed: the state is one count per forecast day.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        months: Sequence[str],
        forecast: DataFrame,
        model: str = "baseline",
    ):
        super().__init__(spark, folder)
        self.months = months
        self.model = model
        self.forecast = _write_if_absent(
            forecast.select("date", model), f"{folder}/forecast"
        )
        error_columns = dict.fromkeys(
            ["error", "running_mae", "running_mape"], "double"
        )
        self.errors = SnapshotTable(
            spark,
            f"{folder}/errors",
            {"date": "date", model: "double", "real_data": "bigint", **error_columns},
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # Every state partition is committed in every batch, and one partition is enough for a few dozen counts.
        with setting(self.spark, "spark.sql.shuffle.partitions", "1"):
            return super().start(stream_df, every)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return evaluation.daily_actuals(with_source_month(stream_df, self.months))

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        forecast_with_actuals = evaluation.attach_actuals(self.forecast, batch_df)
        self.errors.write(
            evaluation.running_errors(forecast_with_actuals, self.model), batch_no
        )

    def result(self) -> DataFrame:
        return self.errors.read()


class MonthlyForecastErrorStream(ForecastErrorStream):
    """Tracks forecast error from ``read_monthly_path_stream``, for files with schema drift.

    These files are only read inside a micro-batch, so the counts are kept in snapshots instead of Spark's state store.
    """

    output_mode = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        actuals_table = SnapshotTable(
            self.spark,
            f"{self.folder}/actuals",
            {"date": "date", "real_data": "bigint"},
        )
        combined_df = (
            super()
            .transform(read_batch_trips(self.spark, batch_df))
            .unionByName(actuals_table.read(before=batch_no))
        )
        updated_actuals = combined_df.groupBy("date").agg(
            F.sum("real_data").alias("real_data")
        )
        super().update(actuals_table.write(updated_actuals, batch_no), batch_no)


def _write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Return the snapshot at ``path``, writing ``df`` first if none exists, so restarts use the same reference data."""
    snapshots = SnapshotTable(df.sparkSession, path, dict(df.dtypes))
    return snapshots.write(df, 0) if snapshots.latest() is None else snapshots.read()
