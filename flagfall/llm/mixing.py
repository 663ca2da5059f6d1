"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4 is sampled. Each
document gets an inclusion probability and is ranked by random odds divided by its inclusion odds; the sample is a
prefix of that ranking. Planning runs on one narrow row per document, and texts are only read to count their words.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    rint,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from flagfall.llm.tables import (
    with_join_hint,
    lookup_join,
    deduplicate_by_id,
    settled,
    shuffle_partitions,
    unique_column_name,
)
from flagfall.llm.texts import Texts, apply_kernel

# Priorities are quantized to this many steps per doubling, which bounds their cardinality within a source.
PRIORITY_STEPS = 8
LEAST_PRIORITY = 2.0**-60
GREATEST_PRIORITY = 2.0**60

Weights = DataFrame | Mapping[str | None, float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a source-weighted mix of ``volume`` times the corpus word count.

    ``weights`` maps sources to weights, or is a DataFrame of ``source`` and ``weight``; unlisted sources get weight 0.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources
    by weight. Inclusion probabilities are proportional to ``priority`` (by default the square root of the document
    size) and capped at 1. Each sample is cut off where its word count is closest to the target, so a source misses its
    target by at most half a document. The same ids and ``seed`` give the same mix regardless of partitioning.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words across all copies), ``copies``
    and ``inclusion`` (the probability of an extra copy beyond the source's full copies).

    A null source is treated as its own source. A null or blank text has size 0 and is never selected. Null, NaN and
    non-positive priorities get the minimum priority. Rows with a null ``doc_id`` are dropped, and for duplicate ids
    the row with the greatest text and source is kept. Texts are not truncated, and ties go to the smaller id. Other
    columns are ignored; empty input gives an empty result.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs a volume of at least 0 and must allow at least one copy."
        )
    doc_sizes_df = settled(
        _measure_documents(
            deduplicate_by_id(documents, "doc_id", "text", "source"), priority
        )
    )
    priority_totals_df = settled(
        doc_sizes_df.groupBy("source_key", "priority").agg(F.sum("size").alias("words"))
    )
    sources_df = priority_totals_df.groupBy("source_key").agg(
        F.sum("words").alias("source_size")
    )
    weighted_df = settled(
        sources_df.join(
            _build_weight_table(documents, weights), "source_key", "left"
        ).fillna({"weight": 0.0})
    )
    quotas_df = settled(
        _with_inclusion_scale(
            _with_targets(weighted_df, volume, max_copies), priority_totals_df
        )
    )

    probability = when(
        col("size") > 0, least(col("scale") * col("priority"), lit(1.0))
    ).otherwise(0.0)
    candidates_df = lookup_join(
        doc_sizes_df, quotas_df, ["source_key"], ["doc_id"]
    ).withColumn("inclusion", probability)
    copies = when(
        col("size") > 0, col("whole_copies") + col("drawn").cast("long")
    ).otherwise(0)
    return _pareto_sample(candidates_df, seed).select(
        *("doc_id", "size", "source_size", "target"),
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "inclusion",
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns regardless of their names."""
    join_key = unique_column_name(documents, "planned_id")
    copies_col = unique_column_name(documents, "copies")
    copies_df = settled(
        plan.filter("copies > 0").select(
            col("doc_id").alias(join_key), col("copies").alias(copies_col)
        )
    )
    deduplicated_df = deduplicate_by_id(documents, "doc_id", "text", "source")
    selected_df = deduplicated_df.join(
        with_join_hint(copies_df, copies_df.count()), col("doc_id") == col(join_key)
    )
    return selected_df.withColumn(
        copies_col, explode(sequence(lit(1), col(copies_col)))
    ).drop(join_key, copies_col)


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``pattern`` round-robin to the sorted sources (nulls last)."""
    sort_order = asc_nulls_last("source")
    sources_df = documents.select("source").distinct().repartitionByRange(sort_order)
    partitioned_df = settled(sources_df.withColumn("part", spark_partition_id()))
    offset_entries, offset = [], 0
    for partition_id, count in sorted(partitioned_df.groupBy("part").count().collect()):
        offset_entries += [lit(partition_id), lit(offset % len(pattern))]
        offset += count
    position = create_map(*offset_entries).cast("map<int, int>")[col("part")]
    position += row_number().over(Window.partitionBy("part").orderBy(sort_order)) - 1
    return partitioned_df.select(
        "source",
        get(lit(list(map(float, pattern))), position % len(pattern)).alias("weight"),
    )


def _source_key() -> Column:
    return xxhash64(col("source").cast("string")).alias("source_key")


def _measure_documents(documents: DataFrame, priority: Column | None) -> DataFrame:
    word_count = apply_kernel(
        lambda texts: pa.array(Texts.of(texts).words().counts),
        col("text").cast("string"),
        "long",
    )
    priority_cols = (
        []
        if priority is None
        else [nanvl(priority.cast("double"), lit(0.0)).alias("priority")]
    )
    doc_sizes_df = documents.select(
        "doc_id", _source_key(), word_count.alias("size"), *priority_cols
    )
    raw_priority = col("priority") if priority_cols else sqrt("size")
    clamped = least(greatest(raw_priority, lit(LEAST_PRIORITY)), lit(GREATEST_PRIORITY))
    return doc_sizes_df.withColumn(
        "priority", F.pow(2.0, rint(log2(clamped) * PRIORITY_STEPS) / PRIORITY_STEPS)
    )


def _build_weight_table(documents: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = documents.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    valid_df = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    return valid_df.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )


def _with_targets(sources_df: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    capacity = col("source_size") * max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_words = F.sum("source_size") * volume - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets_df = sources_df.withColumn(
        "target", least(weight * level, capacity)
    ).withColumn("whole_copies", whole_copies)
    return targets_df.withColumn(
        "remainder", expr("target - whole_copies * source_size")
    ).drop("weight")


def _with_inclusion_scale(
    sources_df: DataFrame, priority_totals_df: DataFrame
) -> DataFrame:
    """Add the ``scale`` at which sampling with ``min(1, scale * priority)`` yields the remainder in expectation.

    Each priority cutoff gives a candidate scale, by fixing higher priorities at probability 1 and solving for the
    rest. Every cutoff but the correct one underestimates the scale, so the result is the maximum candidate.
    """
    desc_window = Window.partitionBy("source_key").orderBy(desc("priority"))
    asc_window = Window.partitionBy("source_key").orderBy("priority")
    guaranteed_words = F.sum("words").over(desc_window) - col("words")
    scale = try_divide(
        col("remainder") - guaranteed_words,
        F.sum(col("words") * col("priority")).over(asc_window),
    )
    cutoffs_df = priority_totals_df.join(sources_df, "source_key").withColumn(
        "scale", scale
    )
    return cutoffs_df.groupBy(*sources_df.columns).agg(
        coalesce(F.max("scale"), lit(0.0)).alias("scale")
    )


def _pareto_sample(candidates_df: DataFrame, seed: int) -> DataFrame:
    """Add ``drawn``: whether at least half of a document's words fall within the remainder, in Pareto order.

    To avoid sorting an entire source, ranks are bucketed into narrow bands. Per-band word counts give the offset at
    which each band's running total starts.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    inclusion = col("inclusion")
    log_odds_ratio = log(uniform / (1 - uniform)) - coalesce(
        log(try_divide(inclusion, 1 - inclusion)), lit(0.0)
    )
    ranked_df = candidates_df.withColumns(
        {"uncertain": inclusion < 1, "rank": log_odds_ratio}
    )
    banded_df = ranked_df.withColumn(
        "band", floor(col("rank") * shuffle_partitions(candidates_df.sparkSession) / 4)
    )

    band_keys = ["source_key", "uncertain", "band"]
    band_offset = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("uncertain", "band")
    ) - col("words")
    offsets_df = (
        banded_df.groupBy(*band_keys)
        .agg(F.sum("size").alias("words"))
        .select(*band_keys, band_offset.alias("band_start"))
    )
    joined_df = lookup_join(banded_df, settled(offsets_df), band_keys, ["doc_id"])
    running_total = col("band_start") + F.sum("size").over(
        Window.partitionBy(*band_keys).orderBy("rank", "doc_id")
    )
    return joined_df.withColumn(
        "drawn", running_total - col("size") / 2 <= col("remainder")
    )
