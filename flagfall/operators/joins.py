"""Join helpers that broadcast only when a known row count allows it, and otherwise fall back to a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

# Broadcast limits, roughly 100 MB each: for narrow rows (keys and a few numeric columns) and for hashes alone.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_HASHES = 2_000_000
# Above this many rows per Bloom filter word, the false positive rate exceeds 50%.
MAX_ROWS_PER_WORD = 32


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` allows. Larger ones use a shuffle join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prefilter_by_hash(
    large_df: DataFrame, small_df: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Filter ``large_df`` to rows that may match ``small_df`` on ``columns``, reducing the input to an exact join.

    Broadcasts one hash per row of ``small_df`` if its ``row_count`` allows, or else a Bloom filter of no greater size.
    Returns ``large_df`` unchanged if the filter would be saturated or cost more than it saves.
    """
    row_hash = xxhash64(*columns).alias("row_hash")
    hashed_df = large_df.select("*", row_hash)
    lookup_hashes = small_df.select(row_hash)
    if row_count <= MAX_BROADCAST_HASHES:
        return hashed_df.join(broadcast(lookup_hashes), "row_hash", "left_semi").drop(
            "row_hash"
        )
    if (
        row_count > MAX_BROADCAST_HASHES * MAX_ROWS_PER_WORD
        or row_count >= large_df.count()
    ):
        return large_df
    # Each row sets three bits in one 64-bit word. At four rows per word, the false positive rate is about 1%.
    word_index = pmod(
        shiftright("row_hash", 18), min(row_count // 4 + 1, MAX_BROADCAST_HASHES)
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(row_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup_hashes.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("word_bits")
    )
    might_match = (word_index == col("word")) & (
        bitmask.bitwiseAND(col("word_bits")) == bitmask
    )
    return hashed_df.join(broadcast(bloom_filter), might_match, "left_semi").drop(
        "row_hash"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on grouping keys, treating null keys as equal."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
