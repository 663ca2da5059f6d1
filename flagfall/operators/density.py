"""Histograms and kernel density estimates of a column. Non-finite values are excluded."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from flagfall.functions.numeric import SUMMATION_TOLERANCE
from flagfall.schema import Schema, create_empty_df
from flagfall.session import checkpoint_df

HISTOGRAM_SCHEMA: Schema = {
    "bin": "int",
    "lo": "double",
    "hi": "double",
    "count": "bigint",
    "density": "double",
}
CURVE_SCHEMA: Schema = {"point": "int", "x": "double", "density": "double"}

# Beyond this many bandwidths a Gaussian kernel is below 1e-31 of its peak.
KERNEL_CUTOFF = 12


def density_histogram(df: DataFrame, column: str, bins: int = 36) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum, with empty bins and a total area of 1.

    The last bin includes its upper edge. If all values are equal, the bins span a range of 1 centered on them.
    """
    value_counts = _value_counts(df, column)
    total, min_value, max_value = value_counts.select(
        F.sum("count"), F.min("value"), F.max("value")
    ).first()
    if not total:
        return create_empty_df(df.sparkSession, HISTOGRAM_SCHEMA)
    if math.isclose(min_value, max_value, rel_tol=SUMMATION_TOLERANCE):
        min_value, max_value = min_value - 0.5, max_value + 0.5
    bin_width = (max_value - min_value) / bins

    def get_lower_edge(bin_number: Column) -> Column:
        return (bin_number - 1) * bin_width + min_value

    # Find the nearest edge by division, then compare against its reported value to pick the bin on either side.
    nearest_edge = floor((col("value") - min_value) / bin_width + 1.5)
    bin_index = least(
        nearest_edge - (col("value") < get_lower_edge(nearest_edge)).cast("int"),
        lit(bins),
    )
    return _sum_on_axis(
        value_counts.select(bin_index.alias("bin"), "count"), bins
    ).select(
        "bin",
        get_lower_edge(col("bin")).alias("lo"),
        when(col("bin") == bins, max_value)
        .otherwise(get_lower_edge(col("bin") + 1))
        .alias("hi"),
        "count",
        (col("count") / (total * bin_width)).alias("density"),
    )


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, extending three bandwidths beyond the data range.

    Each distinct value contributes only to grid points within the kernel cutoff, which avoids a
    cross join of values and points. Returns no rows if there are fewer than two distinct values.
    """
    value_counts = _value_counts(df, column)
    value, count = col("value"), col("count")
    total, min_value, max_value, mean = value_counts.select(
        F.sum(count), F.min(value), F.max(value), F.sum(value * count) / F.sum(count)
    ).first()
    if not total or math.isclose(min_value, max_value, rel_tol=SUMMATION_TOLERANCE):
        return create_empty_df(df.sparkSession, CURVE_SCHEMA)
    (sum_of_squares,) = value_counts.select(F.sum((value - mean) ** 2 * count)).first()
    bandwidth = math.sqrt(sum_of_squares / (total - 1)) * total**-0.2
    start = min_value - 3 * bandwidth
    step = (max_value + 3 * bandwidth - start) / (points - 1)

    center = (value - start) / step + 1
    radius = KERNEL_CUTOFF * bandwidth / step
    neighbors = sequence(
        greatest(floor(center - radius), lit(1)),
        least(ceil(center + radius), lit(points)),
    )
    x = (col("point") - 1) * step + start
    kernel = exp(((x - value) / bandwidth) ** 2 / -2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    contributions = value_counts.withColumn("point", explode(neighbors)).select(
        "point", (kernel * count / total).alias("density")
    )
    return _sum_on_axis(contributions, points).select("point", x.alias("x"), "density")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    values = df.select(col(column).cast("double").alias("value")).where(
        "abs(value) < double('inf')"
    )
    return checkpoint_df(values.groupBy("value").count())


def _sum_on_axis(df: DataFrame, length: int) -> DataFrame:
    """Sum (index, value) rows for each index from 1 to ``length``, filling missing indexes with 0."""
    index_col, value_col = df.columns
    zeros = df.sparkSession.range(1, length + 1, numPartitions=1).select("id", lit(0))
    return (
        df.union(zeros)
        .groupBy(col(index_col).cast("int").alias(index_col))
        .agg(F.sum(value_col).alias(value_col))
    )
