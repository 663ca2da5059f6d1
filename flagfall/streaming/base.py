"""Shared components for streaming jobs: file sources, checkpointing and idempotent micro-batch updates.

Trips can arrive months late and duplicates at any time, so no watermark is safe, and Spark's state store
would have to retain every trip indefinitely. The clean table serves as the deduplication state instead: it is
compressed, and each batch reads only the part that covers its own pickups.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from flagfall import schema
from flagfall.operators.cleaning import (
    prepare_trips,
    filter_valid_trips,
    with_source_month,
)
from flagfall.operators.lots import fits_in_cache
from flagfall.session import cached
from flagfall.sources import filesystem
from flagfall.sources.clean_table import CleanTable
from flagfall.sources.monthly_files import scan_paths
from flagfall.sources.snapshots import SnapshotTable


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    columns: schema.Schema = schema.RAW_TRIPS_SCHEMA,
    max_bytes_per_batch: int = 256 << 30,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders. Files must be added atomically.

    A null ``source_file`` defaults to the name of the row's file, so monthly files can be ingested unmodified.
    Files must have the declared types; for files with schema drift, see ``read_monthly_path_stream``.
    """
    reader = spark.readStream.schema(schema.to_ddl(columns))
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch
    )
    stream_df = reader.parquet(filesystem.literal_path(input_dir))
    return stream_df.withColumn(
        "source_file", coalesce("source_file", "_metadata.file_name")
    ).select(*columns)


def read_trip_stream(spark: SparkSession, raw_dir: str, late_dir: str) -> DataFrame:
    """Union monthly files and late-arriving trips into one stream of raw rows."""
    late_trips = read_file_stream(spark, late_dir, schema.LATE_TRIPS_SCHEMA)
    return read_file_stream(spark, raw_dir).unionByName(
        late_trips.select(*schema.RAW_TRIPS_SCHEMA)
    )


def read_monthly_path_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int = 64
) -> DataFrame:
    """Stream the paths of Parquet files that arrive in a folder or its subfolders, as input for any ``TripStream``.

    A file stream applies one schema to all its files. Streaming only the paths lets a batch read each file with
    its own schema and conform it as the batch loader does, so column names, types and presence may drift.
    """
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(binary_file_schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
    )
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return reader.load(filesystem.literal_path(input_dir)).select("path")


def read_batch_trips(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Read raw trips from the files listed in one micro-batch of ``read_monthly_path_stream``."""
    paths = [row.path for row in batch_df.collect()]
    return (
        scan_paths(spark, paths)
        if paths
        else schema.create_empty_df(spark, schema.RAW_TRIPS_SCHEMA)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or, if omitted, process the available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.update)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available files, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to ``update``."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""


class TripStream(StreamJob):
    """A streaming job that deduplicates trips against a clean table of those already seen.

    Small batches are cached. Large ones are re-read on each pass: the cache would be several times the size of the
    source files and would use the memory that the merge needs to run without spilling.
    """

    def __init__(
        self, spark: SparkSession, folder: str, months: Sequence[str] | None = None
    ):
        super().__init__(spark, folder)
        self.months = months
        self.clean_table = CleanTable(spark, f"{folder}/clean_trips")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df
            if stream_df.columns == ["path"]
            else with_source_month(stream_df, self.months)
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        if batch_df.columns == ["path"]:
            batch_df = with_source_month(
                read_batch_trips(self.spark, batch_df), self.months
            )
        prepared = prepare_trips(batch_df, keep=["source_file"])
        with (
            cached(prepared)
            if fits_in_cache(self.spark, batch_df.count())
            else nullcontext()
        ):
            self.add(
                prepared,
                self.clean_table.insert_new(
                    filter_valid_trips(prepared), f"batch-{batch_no}"
                ),
                batch_no,
            )

    @abstractmethod
    def add(self, prepared: DataFrame, new_trips: DataFrame, batch_no: int) -> None:
        """Process a batch, given all its prepared rows and the valid trips not seen in any earlier batch."""


class IncrementalReport(TripStream):
    """A report built from running totals, so no batch has to re-aggregate earlier trips.

    The totals are per calendar period or zone, so they stay small. Each batch computes its totals
    from the preceding snapshot, which makes replaying the batch idempotent.
    """

    keys: schema.Schema
    sums: schema.Schema
    columns: schema.Schema

    def add(self, prepared: DataFrame, new_trips: DataFrame, batch_no: int) -> None:
        totals_table = SnapshotTable(
            self.spark, f"{self.folder}/totals", {**self.keys, **self.sums}
        )
        combined_df = self.tally(prepared, new_trips).unionByName(
            totals_table.read(before=batch_no)
        )
        updated_totals = combined_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.sums)
        )
        self._reports().write(
            self.report(totals_table.write(updated_totals, batch_no)), batch_no
        )

    def result(self) -> DataFrame:
        return self._reports().read()

    @abstractmethod
    def tally(self, prepared: DataFrame, new_trips: DataFrame) -> DataFrame:
        """Aggregate a batch into increments to the ``sums`` columns, grouped by ``keys``."""

    @abstractmethod
    def report(self, totals: DataFrame) -> DataFrame:
        """Compute the report's ``columns`` from the running totals."""

    def _reports(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/report", self.columns)
