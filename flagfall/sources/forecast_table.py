"""The table of latest filed forecasts: one row per run and forecast date, partitioned by a hash bucket of the run ID."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, pmod, xxhash64

from flagfall.operators.revisions import get_latest_forecasts
from flagfall.schema import FILED_FORECASTS_SCHEMA, create_empty_df
from flagfall.session import checkpoint_df
from flagfall.sources import filesystem
from flagfall.sources.tables import read_table

_STORAGE_SCHEMA = {**FILED_FORECASTS_SCHEMA, "run_bucket": "int"}


@dataclass(frozen=True)
class ForecastTable:
    """Reads and upserts the table at ``path``. Assumes a single writer at a time and a fixed number of ``buckets``."""

    spark: SparkSession
    path: str
    buckets: int = 32

    def read(self) -> DataFrame:
        """Return the current forecast entries."""
        return self._scan().select(*FILED_FORECASTS_SCHEMA)

    def upsert(self, incoming_df: DataFrame) -> None:
        """Upsert the latest entry per run and date, rewriting only the buckets with inserts or updates.

        Precedence depends only on the entries themselves, so upserts are idempotent and order-independent.
        """
        bucket = pmod(xxhash64("run_id"), self.buckets).cast("int")
        updates = checkpoint_df(
            get_latest_forecasts(
                incoming_df.select(*FILED_FORECASTS_SCHEMA, bucket.alias("run_bucket"))
            )
        )
        if filesystem.exists(self.spark, self.path):
            keys_match = (
                "new.run_id = old.run_id AND new.forecast_date = old.forecast_date"
            )
            is_stale = expr(
                f"{keys_match} AND (new.filed_at, new.entry_id) <= (old.filed_at, old.entry_id)"
            )
            updates = checkpoint_df(
                updates.alias("new").join(
                    self._beside(updates).alias("old"), is_stale, "anti"
                )
            )
        if not updates.isEmpty():
            merged = get_latest_forecasts(
                self._beside(updates).unionByName(updates)
            ).hint("rebalance", "run_bucket")
            writer = merged.write.partitionBy("run_bucket").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, mode="overwrite")

    def _beside(self, entries: DataFrame) -> DataFrame:
        """Read the stored rows of every bucket that ``entries`` touches."""
        (buckets,) = entries.select(collect_set("run_bucket")).first()
        return self._scan().where(col("run_bucket").isin(buckets))

    def _scan(self) -> DataFrame:
        if filesystem.exists(self.spark, self.path):
            return read_table(self.spark, self.path, _STORAGE_SCHEMA)
        return create_empty_df(self.spark, _STORAGE_SCHEMA)
