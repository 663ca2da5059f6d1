"""Repartition trips so that per-task memory does not grow with the table size.

Duplicates of a trip share a partition. An aggregation or window whose keys include ``LOT`` needs no further shuffle.
"""

import math
from collections.abc import Callable, Mapping
from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from flagfall.schema import PICKUP
from flagfall.session import MAX_SHUFFLE_PARTITIONS
from flagfall.sources.filesystem import total_bytes

LOT = "_lot"

TRIPS_PER_LOT = 500_000
# Above this partition count, Spark sorts each task's shuffle output, and spills if the input split is large.
MAX_UNSORTED_LOTS = 200
SAMPLED_PER_LOT = 200
# About a million trips in Parquet, which fit in one task regardless of the session's split settings.
SMALL_INPUT_BYTES = 16 << 20

# Merges the duplicates of each trip into one row, preserving the columns.
Combine = Callable[[DataFrame], DataFrame]


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose a partition count. Partitions shrink up to 10x to use all cores, or grow up to 3x to avoid a sort."""
    base_count = rows / TRIPS_PER_LOT
    min_parallelism = min(spark.sparkContext.defaultParallelism, base_count * 10)
    return min(
        math.ceil(
            max(1, min_parallelism, min(base_count, MAX_UNSORTED_LOTS), base_count / 3)
        ),
        MAX_SHUFFLE_PARTITIONS,
    )


def fits_in_cache(spark: SparkSession, rows: int) -> bool:
    """Return whether ``rows`` trips fit in one partition per core, so caching them leaves enough execution memory."""
    return rows <= spark.sparkContext.defaultParallelism * TRIPS_PER_LOT


def count_rows_per_day(trips: DataFrame) -> dict[date, int]:
    """Collect the row count per pickup date. The result size is bounded by the number of dates."""
    return dict(trips.groupBy(to_date(PICKUP)).count().collect())


def repartition_by_day(
    trips: DataFrame, source: DataFrame, days: Mapping[date, int], trip_hash: Column
) -> DataFrame:
    """Range-partition trips evenly by date, using the approximate row counts in ``days``. May drop duplicates.

    ``source`` is a DataFrame upstream of ``trips`` whose pickup times are cheap to read.
    """
    if not days:
        return trips.withColumn(LOT, lit(0))
    if max(days.values()) > TRIPS_PER_LOT:
        trips, _ = _preaggregate_skewed_keys(trips, source, DataFrame.distinct)
    total_rows = sum(days.values())
    cumulative_rows = 0
    range_entries = []
    num_partitions = get_partition_count(trips.sparkSession, total_rows)
    for day, count in sorted(days.items()):
        range_entries.append(
            f"DATE '{day}', array({num_partitions * cumulative_rows / total_rows}D, {num_partitions * count / total_rows}D)"
        )
        cumulative_rows += count
    # Each day maps to a range of partitions, and the hash determines a trip's offset within that range.
    partition_range = expr(f"map({', '.join(range_entries)})[to_date({PICKUP})]")
    relative_offset = (pmod(trip_hash, 1 << 20) + 0.5) / (1 << 20)
    return trips.withColumn(
        LOT,
        floor(partition_range[0] + partition_range[1] * relative_offset).cast("int"),
    ).repartitionById(num_partitions, LOT)


def repartition_if_large(
    trips: DataFrame, source: DataFrame, trip_hash: Column, combine: Combine
) -> DataFrame:
    """Hash-partition trips evenly if ``source`` reads large files, in which case its pickup times are sampled eagerly.

    By default, each aggregation task holds a whole input split before the shuffle, and a fixed fraction of the
    table after it. Inputs that are already partitioned, small, streaming or not file-based are returned unchanged.
    """
    if LOT in trips.columns or source.isStreaming:
        return trips
    file_sizes = (
        total_bytes(source.sparkSession, unquote(path)) for path in source.inputFiles()
    )
    if all(
        cumulative_bytes <= SMALL_INPUT_BYTES
        for cumulative_bytes in accumulate(file_sizes)
    ):
        return trips
    trips, estimated_rows = _preaggregate_skewed_keys(trips, source, combine)
    num_partitions = get_partition_count(trips.sparkSession, estimated_rows)
    return trips.withColumn(
        LOT, pmod(trip_hash, num_partitions).cast("int")
    ).repartitionById(num_partitions, LOT)


def _preaggregate_skewed_keys(
    trips: DataFrame, source: DataFrame, combine: Combine
) -> tuple[DataFrame, int]:
    """Return the trips with skewed pickup times pre-aggregated, and the estimated row count of ``source``.

    A pickup time is skewed if it could fill half a partition. Combining those rows map-side keeps a heavily duplicated
    trip from creating a hot partition. Sampling only determines where rows are combined and never affects results.
    """
    sample_fraction = min(1.0, SAMPLED_PER_LOT / TRIPS_PER_LOT)
    pickup_hash = xxhash64(PICKUP)
    key_counts = (
        source.select(pickup_hash.alias("time"))
        .sample(sample_fraction, seed=0)
        .groupBy("time")
        .count()
    )
    skewed_key_expr = when(
        col("count") > sample_fraction * TRIPS_PER_LOT / 2, col("time")
    )
    sample_size, skewed_keys = key_counts.select(
        F.sum("count"), collect_list(skewed_key_expr)
    ).first()
    if skewed_keys:
        trips = trips.where(~pickup_hash.isin(skewed_keys)).unionByName(
            combine(trips.where(pickup_hash.isin(skewed_keys)))
        )
    return trips, round((sample_size or 0) / sample_fraction)
