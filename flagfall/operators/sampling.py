"""Exact-size random sampling without a full sort.

Each row gets a random key (``ticket``), and a sample of size k is the k rows with the smallest keys.
The k-th smallest is very close to k / n, so rows far above that are rejected and rows far below it
are accepted without sorting. Only the O(sqrt(k)) waitlisted rows in between are ranked. See Meng,
"Scalable Simple Random Sampling and Stratified Sampling", ICML 2013.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    lit,
    rand,
    row_number,
    sqrt,
)

from flagfall.operators.joins import broadcast_if_small, null_safe_join
from flagfall.session import checkpoint_df


def exact_stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int = 0,
    margin: float = 8.0,
) -> DataFrame:
    """Sample n * ``fraction`` rows, rounded half to even, without replacement from each stratum of n rows.

    Rows with a key within ``margin`` standard deviations of the expected cutoff are ranked. If the cutoff
    falls outside that range, sampling is retried with twice the margin, so sample sizes are always exact.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not at {fraction}.")
    sample_size = bround(count("*") * lit(fraction).cast("decimal(16, 15)")).cast(
        "bigint"
    )
    quotas = checkpoint_df(
        df.groupBy(*strata).agg(
            count("*").alias("population"), sample_size.alias("quota")
        )
    )
    stratum_count = quotas.count()
    keyed_df = null_safe_join(
        df, broadcast_if_small(quotas, stratum_count), strata
    ).withColumn("ticket", rand(seed))

    while True:
        rank_tolerance = (sqrt("quota") + margin) * margin
        rank_offset = col("ticket") * col("population") - col("quota")
        candidates = checkpoint_df(
            keyed_df.where(rank_offset < rank_tolerance).select(
                *df.columns, "ticket", (rank_offset < -rank_tolerance).alias("sure")
            )
        )
        candidate_counts = candidates.groupBy(*strata).agg(
            count_if("sure").alias("taken"), count("*").alias("drawn")
        )
        stratum_stats = null_safe_join(quotas, candidate_counts, strata, "left").fillna(
            0, ["taken", "drawn"]
        )
        if stratum_stats.where("quota NOT BETWEEN taken AND drawn").isEmpty():
            break
        margin *= 2

    remaining_quotas = stratum_stats.select(
        *strata, (col("quota") - col("taken")).alias("open_places")
    )
    waitlist = candidates.where("NOT sure").withColumn(
        "turn", row_number().over(Window.partitionBy(*strata).orderBy("ticket"))
    )
    waitlist_sample = null_safe_join(
        waitlist, broadcast_if_small(remaining_quotas, stratum_count), strata
    ).where("turn <= open_places")
    return (
        candidates.where("sure")
        .select(*df.columns)
        .unionByName(waitlist_sample.select(*df.columns))
    )
