"""Streaming output tables partitioned by batch number. Rewriting a batch overwrites its partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flagfall.schema import Schema, create_empty_df
from flagfall.sources import filesystem
from flagfall.sources.tables import read_table

_BATCH_PREFIX = "batch_no="


@dataclass(frozen=True)
class _BatchPartitionedTable:
    spark: SparkSession
    path: str
    columns: Schema

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch's partition, overwriting any earlier attempt, and return the rows read back from storage."""
        df.select(*self.columns).write.parquet(self._folder(batch_no), mode="overwrite")
        return read_table(self.spark, self._folder(batch_no), self.columns)

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_no}"


class BatchLog(_BatchPartitionedTable):
    """A table to which each batch appends its rows."""

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.columns)
        return read_table(self.spark, self.path, self.columns).select(*self.columns)


class SnapshotTable(_BatchPartitionedTable):
    """A small table written as a full snapshot per batch, so readers never see a partial update.

    Only the latest two snapshots are ever read again; older ones can be expired safely.
    """

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest batch number with a complete snapshot (below ``before``, if given), or None."""
        names = filesystem.list_names(self.spark, self.path)
        batch_nos = sorted(
            (
                int(name.removeprefix(_BATCH_PREFIX))
                for name in names
                if name.startswith(_BATCH_PREFIX)
            ),
            reverse=True,
        )
        candidates = (
            batch_no for batch_no in batch_nos if before is None or batch_no < before
        )
        return next(
            (
                batch_no
                for batch_no in candidates
                if filesystem.is_complete(self.spark, self._folder(batch_no))
            ),
            None,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the snapshot selected by ``latest``, or return an empty DataFrame if there is none."""
        batch_no = self.latest(before)
        if batch_no is None:
            return create_empty_df(self.spark, self.columns)
        return read_table(self.spark, self._folder(batch_no), self.columns)
