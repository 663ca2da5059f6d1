"""Streaming jobs that clean and audit trips as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    last_day,
    lit,
    to_date,
    try_divide,
    when,
)

from flagfall import schema
from flagfall.functions.calendar import elapsed_seconds
from flagfall.operators import audit
from flagfall.operators.cleaning import (
    failed_rules,
    flag_trips,
    passes,
    prepare_trips,
    with_source_month,
)
from flagfall.operators.rules import STANDARD_RULE_SET
from flagfall.plans.outputs import REPORTS
from flagfall.sources.snapshots import BatchLog
from flagfall.streaming.base import IncrementalReport, StreamJob, TripStream


class CleanTripsStream(TripStream):
    """Deduplicates valid trips, however late they or their duplicates arrive, and quarantines invalid rows.

    It also updates the attached ``reports``, which share its source, checkpoint and clean table and are not started
    separately. A report only sees batches processed while it is attached, so attach it before the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        months: Sequence[str] | None = None,
        reports: Sequence[IncrementalReport] = (),
    ):
        super().__init__(spark, folder, months)
        self.reports = reports

    def add(self, prepared: DataFrame, new_trips: DataFrame, batch_no: int) -> None:
        invalid_trips = flag_trips(prepared.where(~passes()))
        self._quarantine().write(
            invalid_trips.withColumn("reason", failed_rules()).hint("rebalance"),
            batch_no,
        )
        for report in self.reports:
            month_filter = (
                lit(True)
                if report.months is None
                else col("source_month").isin(list(report.months))
            )
            report.add(
                prepared.where(month_filter), new_trips.where(month_filter), batch_no
            )

    def result(self) -> DataFrame:
        return self.clean_table.read()

    def quarantined(self) -> DataFrame:
        """Return all quarantined rows with their source file and the rules they failed."""
        return self._quarantine().read()

    def _quarantine(self) -> BatchLog:
        columns = {
            "source_file": "string",
            **schema.CLEAN_TRIPS_SCHEMA,
            "reason": "string",
        }
        return BatchLog(self.spark, f"{self.folder}/quarantine", columns)


class QaSummaryStream(IncrementalReport):
    """The monthly quality report. A copy counts as dropped even if the first came in another delivery."""

    keys = {"source_month": "string"}
    sums = dict.fromkeys(
        [
            "total_rows",
            *(f"{rule}_fail_count" for rule in STANDARD_RULE_SET.names),
            "clean_rows",
        ],
        "bigint",
    )
    columns = REPORTS["qa_summary"].columns

    def tally(self, prepared: DataFrame, new_trips: DataFrame) -> DataFrame:
        return audit.qa_counts(
            prepared.where(col("source_month").isNotNull()), new_trips
        )

    def report(self, totals: DataFrame) -> DataFrame:
        return audit.qa_report(totals)


class LateArrivalStream(StreamJob):
    """Reports late row counts and delays per received date, showing how long a month's data keeps arriving."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        trips = prepare_trips(
            with_source_month(stream_df), keep=["batch_id", "received_at"]
        )
        received_date = to_date("received_at")
        is_valid = col("is_valid_trip")
        return trips.withColumn("is_valid_trip", passes()).select(
            received_date.alias("received_date"),
            "batch_id",
            when(is_valid, elapsed_seconds(schema.DROPOFF, "received_at") / 3600).alias(
                "delay"
            ),
            (is_valid & (received_date > last_day(schema.PICKUP))).alias(
                "after_month_end"
            ),
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        # An upstream batch can span several micro-batches, so keep its batch_id in order to count it only once.
        partial_aggregates = batch_df.groupBy("received_date", "batch_id").agg(
            count("*").alias("received_rows"),
            count("delay").alias("valid_rows"),
            count_if("after_month_end").alias("after_month_end"),
            F.sum("delay").alias("delay_sum"),
            F.max("delay").alias("delay_max"),
        )
        self._tallies().write(partial_aggregates, batch_no)

    def result(self) -> DataFrame:
        return (
            self._tallies()
            .read()
            .groupBy("received_date")
            .agg(
                count_distinct("batch_id").alias("batches"),
                *(
                    F.sum(name).alias(name)
                    for name in ("received_rows", "valid_rows", "after_month_end")
                ),
                try_divide(F.sum("delay_sum"), F.sum("valid_rows")).alias("delay_mean"),
                F.max("delay_max").alias("delay_max"),
            )
        )

    def _tallies(self) -> BatchLog:
        bigint_columns = dict.fromkeys(
            ["batch_id", "received_rows", "valid_rows", "after_month_end"], "bigint"
        )
        columns = {
            "received_date": "date",
            **bigint_columns,
            "delay_sum": "double",
            "delay_max": "double",
        }
        return BatchLog(self.spark, f"{self.folder}/tallies", columns)
