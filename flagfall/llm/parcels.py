"""Packed shuffle for jobs that emit one small record per word of a corpus.

As individual Spark rows, these records would be several times the size of the corpus. Each task instead packs its
records for a bucket into one binary block. Spark shuffles the blocks, and the task for each bucket unpacks them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from flagfall.llm.arrays import lengths_to_offsets, release_memory, run_offsets
from flagfall.llm.tables import shuffle_partitions
from flagfall.session import MAX_SHUFFLE_PARTITIONS

PACKED_SCHEMA = "channel string, bucket int, records int, content binary"
PACKED_ARROW_SCHEMA = pa.schema(
    {
        "channel": pa.string(),
        "bucket": pa.int32(),
        "records": pa.int32(),
        "content": pa.binary(),
    }
)

RECORDS_PER_BUCKET = 1_500_000
# Above this many buckets, blocks would be too small to be efficient, so the shuffle runs in two stages.
MAX_FAN_OUT = 8192

Batches = Iterable[pa.RecordBatch]


def bucket_count(spark: SparkSession, num_records: int) -> int:
    """Return a bucket count high enough to use the whole cluster and fit each bucket in one task's memory."""
    return max(shuffle_partitions(spark), math.ceil(num_records / RECORDS_PER_BUCKET))


@dataclass(frozen=True)
class ShuffleChannel:
    """Hash-partitions records of one dtype into buckets, using ``route`` as the hash function.

    ``combine`` pre-aggregates before each shuffle stage: it returns the records to shuffle, and packed blocks for
    downstream channels. With more than ``max_tasks`` buckets, a task processes several buckets sequentially.
    """

    name: str
    dtype: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    buckets: int
    combine: Callable[[np.ndarray], tuple[np.ndarray, Batches]] | None = None
    max_fan_out: int = MAX_FAN_OUT
    max_tasks: int = MAX_SHUFFLE_PARTITIONS

    @property
    def lanes(self) -> int:
        """The number of adjacent buckets grouped together in the first shuffle stage."""
        return math.isqrt(self.buckets) if self.buckets > self.max_fan_out else 1

    def records(self, **fields: np.ndarray) -> np.ndarray:
        """Build a structured array of this channel's dtype from equal-length columns."""
        records = np.empty(len(next(iter(fields.values()))), self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def send(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Pack records into ``PACKED_SCHEMA`` rows. Call this from within a Spark task."""
        return self._pack(records, self.lanes)

    def deliver(
        self,
        packed_df: DataFrame,
        handler: Callable[[np.ndarray], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed blocks and apply ``handler`` to each bucket's records.

        Blocks for downstream channels pass through without being unpacked.
        """
        if self.lanes > 1:
            packed_df = self._hop(
                packed_df, lambda records: self._pack(records, 1), PACKED_SCHEMA
            )
        return self._hop(packed_df, handler, schema)

    def _pack(self, records: np.ndarray, group_size: int) -> Iterator[pa.RecordBatch]:
        if self.combine:
            records, downstream_batches = self.combine(records)
            yield from downstream_batches
        # Bucket on the low 32 bits of the hash, so the high bits stay well distributed within each bucket.
        bucket_ids = (
            (self.route(records) & 0xFFFFFFFF) * np.uint64(self.buckets) >> 32
        ).view(np.int64)
        if group_size > 1:
            bucket_ids += (
                TaskContext.get().partitionId() % group_size - bucket_ids % group_size
            )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets + group_size)),
            kind="stable",
        )
        record_bytes = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        bucket_sizes = np.bincount(bucket_ids)
        non_empty = np.flatnonzero(bucket_sizes)
        offsets = lengths_to_offsets(bucket_sizes)
        codec = pa.Codec("zstd", 1)
        # Transpose to byte planes so that ids and small integers compress very well.
        planes = (
            record_bytes.take(
                order[offsets[bucket] : offsets[bucket + 1]], axis=0
            ).T.tobytes()
            for bucket in non_empty
        )
        payloads = [codec.compress(plane, asbytes=True) for plane in planes]
        yield pa.record_batch(
            [
                [self.name] * len(non_empty),
                non_empty,
                bucket_sizes[non_empty],
                payloads,
            ],
            PACKED_ARROW_SCHEMA,
        )

    def _open(self, blocks: pa.Table) -> np.ndarray:
        offsets = lengths_to_offsets(blocks["records"].to_numpy())
        record_size = self.dtype.itemsize
        codec = pa.Codec("zstd")
        record_bytes = np.empty((offsets[-1], record_size), np.uint8)
        for start, end, payload in zip(offsets, offsets[1:], blocks["content"]):
            planes = codec.decompress(payload.as_buffer(), (end - start) * record_size)
            record_bytes[start:end] = (
                np.frombuffer(planes, np.uint8).reshape(record_size, -1).T
            )
        return record_bytes.ravel().view(self.dtype)

    def _hop(
        self,
        packed_df: DataFrame,
        handler: Callable[[np.ndarray], Batches],
        schema: str,
    ) -> DataFrame:
        def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            runs = (
                batch[a:b]
                for batch in batches
                for a, b in pairwise(run_offsets(batch["bucket"].to_numpy()))
            )
            for _, bucket_runs in groupby(
                runs, key=lambda run: run["bucket"][0].as_py()
            ):
                channel_batches = []
                for run in bucket_runs:
                    channel_mask = pc.equal(run["channel"], self.name)
                    if channel_mask.true_count:
                        channel_batches.append(run.filter(channel_mask))
                    if channel_mask.false_count:
                        yield run.filter(pc.invert(channel_mask))
                if channel_batches:
                    yield from handler(
                        self._open(pa.Table.from_batches(channel_batches))
                    )
            release_memory()

        num_buckets = math.ceil(self.buckets / self.lanes) * self.lanes
        shuffled_df = packed_df.repartitionById(
            min(num_buckets, self.max_tasks), "bucket"
        )
        return (
            shuffled_df.sortWithinPartitions("bucket")
            if num_buckets > self.max_tasks
            else shuffled_df
        ).mapInArrow(process_partition, schema)
