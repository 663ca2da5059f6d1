"""Approximate percentiles with bounded rank error using KLL sketches, in one pass or from daily summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_date,
    trunc,
)

from flagfall.operators.kpi import PERCENTILES
from flagfall.schema import PICKUP

# At 99% confidence, the normalized rank error is under 0.025% for the large sketch and under 0.35%
# for the small one. They take at most 300 kB and 25 kB respectively, regardless of input size.
LARGE_SKETCH_SIZE = 12_000
SMALL_SKETCH_SIZE = 800

# Each task builds one sketch per group. These are first merged into this many buckets, so that no
# single task has to merge the sketches from every other task.
MERGE_BUCKETS = 256


def build_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], sketch_size: int
) -> DataFrame:
    """Aggregate each group into a ``trips`` count, plus a ``<column>_sum`` and ``<column>_sketch`` per column."""
    sums = (F.sum(column).alias(f"{column}_sum") for column in columns)
    sketches = (
        kll_sketch_agg_double(column, sketch_size).alias(f"{column}_sketch")
        for column in columns
    )
    buckets = df.withColumn(
        "lot", pmod(spark_partition_id(), lit(MERGE_BUCKETS))
    ).groupBy(*keys, "lot")
    return merge_sketches(
        buckets.agg(count("*").alias("trips"), *sums, *sketches),
        keys,
        columns,
        sketch_size,
    )


def merge_sketches(
    summaries: DataFrame, keys: Sequence[str], columns: Sequence[str], sketch_size: int
) -> DataFrame:
    """Roll up summaries to a coarser grain, with the same error bound as sketches built from the source rows."""
    sums = (
        F.sum(name).alias(name)
        for name in ["trips", *(f"{column}_sum" for column in columns)]
    )
    sketches = (
        kll_merge_agg_double(f"{column}_sketch", sketch_size).alias(f"{column}_sketch")
        for column in columns
    )
    return summaries.groupBy(*keys).agg(*sums, *sketches)


def approx_kpi_percentiles(
    trips: DataFrame, keys: Sequence[str], sketch_size: int = LARGE_SKETCH_SIZE
) -> DataFrame:
    """Compute the exact trip count and approximate KPI percentiles per group in a single pass."""
    columns = sorted({column for column, _ in PERCENTILES.values()})
    return build_sketches(trips, keys, columns, sketch_size).select(
        *keys, "trips", *map(_estimate_percentile, PERCENTILES)
    )


def build_daily_duration_sketches(
    trips: DataFrame, sketch_size: int = SMALL_SKETCH_SIZE
) -> DataFrame:
    """Build a small, mergeable summary of trip durations for each pickup date."""
    return build_sketches(
        trips.withColumn("date", to_date(PICKUP)),
        ["date"],
        ["trip_duration"],
        sketch_size,
    )


def merge_duration_sketches(
    summaries: DataFrame,
    grains: Sequence[str] = ("week", "month", "year"),
    sketch_size: int = SMALL_SKETCH_SIZE,
) -> DataFrame:
    """Compute pooled duration statistics per grain and period using only the daily summaries."""
    periods = (
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    )
    exploded_df = summaries.select("*", inline(array(*periods)))
    period_keys = ["grain", "period_start"]
    return merge_sketches(
        exploded_df, period_keys, ["trip_duration"], sketch_size
    ).select(
        *period_keys,
        "trips",
        (col("trip_duration_sum") / col("trips")).alias("duration_mean"),
        _estimate_percentile("duration_p50"),
        _estimate_percentile("duration_p95"),
    )


def _estimate_percentile(percentile: str) -> Column:
    column, quantile = PERCENTILES[percentile]
    return kll_sketch_get_quantile_double(f"{column}_sketch", lit(quantile)).alias(
        percentile
    )
