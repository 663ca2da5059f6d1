"""The clean trip table: deduplicated trips in Parquet, partitioned by source month and clustered by day."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lit, to_date, xxhash64

from flagfall import schema
from flagfall.errors import MissingInputError
from flagfall.functions.calendar import dates_in_month, month_of_day
from flagfall.operators.cleaning import TRIP_DEDUP_KEYS, dedupe_trips
from flagfall.operators.joins import prefilter_by_hash
from flagfall.operators.lots import LOT, repartition_by_day, count_rows_per_day
from flagfall.operators.revisions import get_latest_revisions
from flagfall.schema import PICKUP
from flagfall.session import cached, new_scratch_path, setting
from flagfall.sources import filesystem
from flagfall.sources.change_log import ChangeLog
from flagfall.sources.file_cuts import FileSplit, plan_even_splits, is_in_split
from flagfall.sources.ledger import ProgressLog

TARGET_FILE_BYTES = 128 << 20
# Each compacted output file adds a union branch to the query, so this limits the plan size.
FILES_PER_WRITE = 256

_PARTITION = "source_month="
# pickup_date enables Parquet data skipping. issue_no and load_id track lineage, and are stored in the
# data files so that they can't get out of sync with the trips.
_STORED = {
    **schema.CLEAN_TRIPS_SCHEMA,
    "pickup_date": "date",
    "issue_no": "int",
    "load_id": "string",
}


@dataclass(frozen=True)
class CleanTable:
    """Reads, overwrites, appends to and compacts the clean table at ``path``. Assumes a single writer.

    Every trip's pickup time falls within its source month, as the standard validation rules require.
    """

    spark: SparkSession
    path: str

    @property
    def changes(self) -> ChangeLog:
        """The log of days affected by each write, stored alongside the table."""
        return ChangeLog(self.spark, f"{self.path}.log/changes")

    def months(self) -> list[str]:
        """List the source months that have stored trips."""
        return list(self.files())

    def files(self, months: Collection[str] | None = None) -> dict[str, dict[str, int]]:
        """Return data file names and sizes for each non-empty partition, optionally limited to ``months``."""
        files_by_month = {
            month: filesystem.list_data_files(self.spark, self._folder(month))
            for month in self._partitions(months)
        }
        return {month: files for month, files in files_by_month.items() if files}

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the stored trips, optionally limited to ``months``."""
        return self._scan(months).select(*schema.CLEAN_TRIPS_SCHEMA)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the stored trips picked up on the given days."""
        return self._scan_days(days).select(*schema.CLEAN_TRIPS_SCHEMA)

    def issues(self, months: Collection[str]) -> dict[str, int]:
        """Return the current revision number for each of the given months that was loaded from a reissue."""
        return get_latest_revisions(
            self._scan(months).where(col("issue_no").isNotNull())
        )

    def replace_months(
        self, trips: DataFrame, months: Collection[str], by_day: bool = False
    ) -> None:
        """Overwrite the given month partitions with ``trips``, which must fall within them. Preserves any ``issue_no``.

        Set ``by_day`` if cleaning already clustered the trips by day. Otherwise they are shuffled before writing.
        """
        self.recover()
        previous_files = self.files(months)
        self.changes.begin([day for month in months for day in dates_in_month(month)])
        self._overwrite(
            _with_pickup_date(trips) if by_day else _rebalance_by_day(trips)
        )
        # Dynamic partition overwrite leaves the old files of months with no incoming trips, so truncate those.
        for month, files in self.files(previous_files).items():
            if files == previous_files[month]:
                empty_writer = schema.create_empty_df(
                    self.spark, _STORED
                ).write.partitionBy("source_month")
                empty_writer.option("partitionOverwriteMode", "static").parquet(
                    self._folder(month), mode="overwrite"
                )

    def insert_new(self, valid_df: DataFrame, load_id: str) -> DataFrame:
        """Deduplicate the valid trips and append those not already in the table. Existing files are not modified.

        Returns all trips stored under ``load_id``. Loads are idempotent: a retry appends only the missing trips and
        returns the same result as an uninterrupted load. ``valid_df`` is read several times, so it should be
        cached. It is shuffled once. For existing trips, only fingerprints from the affected days are shuffled.
        """
        self.recover()
        daily_counts = count_rows_per_day(valid_df)
        is_retry = not self.changes.claim(load_id)
        months = set(map(month_of_day, daily_counts))
        fingerprint = _fingerprint()
        previous_files = self.files(months)
        existing_df, incoming_df = (
            trips.withColumns(fingerprint)
            for trips in (self.read_days(daily_counts), valid_df)
        )
        existing_keys = prefilter_by_hash(
            existing_df.select(*fingerprint),
            incoming_df,
            list(fingerprint),
            sum(daily_counts.values()),
        )
        with cached(existing_keys):
            new_trips = _deduplicate_new_trips(valid_df, daily_counts, existing_keys)
            change_id = self.changes.begin(daily_counts)
            self._write(
                _with_pickup_date(new_trips.withColumn("load_id", lit(load_id))),
                "append",
            )

        new_files = {
            month: files.keys() - previous_files.get(month, {}).keys()
            for month, files in self.files(months).items()
        }
        self.changes.end(
            change_id, [day for day in daily_counts if new_files.get(month_of_day(day))]
        )

        paths = [
            f"{self._folder(month)}/{name}"
            for month, names in new_files.items()
            for name in names
        ]
        loaded_df = (
            self._scan_days(daily_counts).where(col("load_id") == load_id)
            if is_retry
            else self._scan_paths(paths)
        )
        return loaded_df.select(*schema.CLEAN_TRIPS_SCHEMA)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact the months with multiple files under half the target size and return them. Rows are unchanged.

        The trips are first staged in the shared directory, and the staging copy is logged. If the job stops while
        overwriting the partitions, the next write completes the compaction first. Neither step shuffles or sorts trips.
        """
        self.recover()
        files = self.files()
        months = [
            month
            for month in files
            if sum(2 * size < target_bytes for size in files[month].values()) > 1
        ]
        if months:
            staging_table = CleanTable(self.spark, new_scratch_path(self.spark))
            self._copy_evenly(months, target_bytes, staging_table)
            compaction_id = len(self._compactions().entries()) // 2 + 1
            self._compactions().record(
                f"{compaction_id}-copied",
                copy=staging_table.path,
                months=months,
                target_bytes=target_bytes,
            )
            self.recover()
        return months

    def recover(self) -> None:
        """Complete a compaction that was staged and logged but may not have overwritten its partitions yet."""
        entries = self._compactions().entries()
        compaction_id = len(entries) // 2 + 1
        if pending := entries.get(f"{compaction_id}-copied"):
            staging_table = CleanTable(self.spark, pending["copy"])
            files = staging_table.files(pending["months"])
            if missing := sorted(set(pending["months"]) - set(files)):
                raise MissingInputError(
                    f"{staging_table.path} has no trips of {', '.join(missing)}."
                )
            # These two settings make each task read exactly one whole file, preserving the staged file layout.
            max_file_bytes = str(
                max(size for sizes in files.values() for size in sizes.values())
            )
            with (
                setting(
                    self.spark, "spark.sql.files.maxPartitionBytes", max_file_bytes
                ),
                setting(self.spark, "spark.sql.files.openCostInBytes", max_file_bytes),
            ):
                self._overwrite(staging_table._scan(files))
            self._compactions().record(f"{compaction_id}-replaced")

    def _compactions(self) -> ProgressLog:
        return ProgressLog(self.spark, f"{self.path}.log/compactions")

    def _copy_evenly(
        self, months: Collection[str], target_bytes: int, copy: "CleanTable"
    ) -> None:
        """Copy months into files of about the target size, each written by one task from a contiguous range of rows."""
        files = self.files(months)
        target_file_counts = {
            month: max(1, round(sum(sizes.values()) / target_bytes))
            for month, sizes in files.items()
        }
        splits = plan_even_splits(self._scan(months), target_file_counts)
        # Spark would otherwise run a union of single-partition DataFrames as one task.
        with setting(self.spark, "spark.sql.unionOutputPartitioning", "false"):
            for start in range(0, len(splits), FILES_PER_WRITE):
                split_dfs = (
                    self._scan_cut(split).coalesce(1)
                    for split in splits[start : start + FILES_PER_WRITE]
                )
                copy._write(reduce(DataFrame.unionByName, split_dfs), "append")

    def _overwrite(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        # Each task writes only a few months, so keeping a writer open for each avoids sorting by month.
        with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"):
            writer = df.write.partitionBy("source_month").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, mode=mode)

    def _folder(self, month: str) -> str:
        return f"{self.path}/{_PARTITION}{month}"

    def _partitions(self, months: Collection[str] | None) -> list[str]:
        names = filesystem.list_names(self.spark, self.path)
        stored_months = (
            name.removeprefix(_PARTITION)
            for name in names
            if name.startswith(_PARTITION)
        )
        return [month for month in stored_months if months is None or month in months]

    def _scan(self, months: Collection[str] | None = None) -> DataFrame:
        return self._scan_paths(
            [self._folder(month) for month in self._partitions(months)]
        )

    def _scan_paths(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return schema.create_empty_df(self.spark, _STORED)
        reader = self.spark.read.schema(schema.to_ddl(_STORED)).option(
            "basePath", self.path
        )
        return reader.parquet(*map(filesystem.literal_path, paths))

    def _scan_cut(self, split: FileSplit) -> DataFrame:
        return self._scan_paths(
            [f"{self._folder(split.month)}/{name}" for name in split.files]
        ).where(is_in_split(split))

    def _scan_days(self, days: Collection[date]) -> DataFrame:
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
        return self._scan(set(map(month_of_day, days))).where(
            f"pickup_date IN ({date_literals or 'NULL'})"
        )


def _fingerprint() -> dict[str, Column]:
    """Return the columns used to detect duplicates: the pickup time and two 64-bit hashes of all trip values."""
    return {
        PICKUP: col(PICKUP),
        **{f"hash_{seed}": xxhash64(lit(seed), *TRIP_DEDUP_KEYS) for seed in (1, 2)},
    }


def _deduplicate_new_trips(
    valid_df: DataFrame, days: Mapping[date, int], existing_keys: DataFrame
) -> DataFrame:
    """Return the distinct trips whose fingerprints are not in ``existing_keys``, clustered by day.

    Trips and fingerprints are co-partitioned, so one shuffle serves deduplication, the existence check and the write.
    """
    trips = valid_df.select(*TRIP_DEDUP_KEYS)
    existing_counts = count_rows_per_day(existing_keys)
    fingerprint = _fingerprint()
    if not existing_counts:
        return dedupe_trips(
            repartition_by_day(trips, valid_df, days, fingerprint["hash_1"])
        )
    # Hashes don't compress, so those of incoming trips are left null during the shuffle and recomputed afterwards.
    key_exprs = {name: coalesce(name, expr) for name, expr in fingerprint.items()}
    combined_df = trips.unionByName(existing_keys, allowMissingColumns=True)
    partitioned_df = repartition_by_day(
        combined_df,
        valid_df,
        Counter(days) + Counter(existing_counts),
        key_exprs["hash_1"],
    )
    match_count = count("hash_1").over(Window.partitionBy(*key_exprs.values(), LOT))
    deduped_df = dedupe_trips(partitioned_df, within=[LOT, "hash_1", "hash_2"])
    return deduped_df.withColumn("times_held", match_count).where("times_held = 0")


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    df = trips.withColumn("pickup_date", to_date(PICKUP))
    return df.select(*(name for name in _STORED if name in df.columns))


def _rebalance_by_day(trips: DataFrame) -> DataFrame:
    # Without rebalancing, every task would write a small file for every month. Rebalancing coalesces small days
    # and splits large ones, so files are evenly sized.
    return _with_pickup_date(trips).hint("rebalance", "pickup_date")
