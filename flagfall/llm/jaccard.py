"""Exact similarity self-join on word shingle sets, based on PPJoin+ (Xiao, Wang, Lin and Yu, 2008).

1. Count shingle frequencies across the corpus and sort each document's set by ascending frequency (``shingles``).
2. Deduplicate identical sets to one representative, so exact duplicates add no further cost.
3. Group sets by prefix shingle, since two sets can only be similar if their prefixes overlap. Split each group
   into tiles of bounded size, however frequent the shingle is (``jaccard_tiling``).
4. Apply the length, positional and suffix filters in each tile and verify the remaining pairs (``jaccard_tiles``).
   Tiles emit only link counts and a spanning forest, so the list of pairs is never shuffled.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from flagfall.llm.components import connected_components
from flagfall.llm.jaccard_tiles import (
    TILE_EDGE_SCHEMA,
    JaccardThreshold,
    filter_candidate_sets,
    link_similar_sets,
)
from flagfall.llm.jaccard_tiling import BLOCK_LOAD, Tiling, group_by_tile
from flagfall.llm.shingles import build_ordered_sets
from flagfall.llm.tables import (
    with_join_hint,
    lookup_join,
    deduplicate_by_id,
    settled,
    with_group_totals,
)


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_load: int = BLOCK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of directly linked documents). Counting links is quadratic in the size of
    a group of distinct near-duplicates. With ``count_links=False``, ``n_links`` is omitted, the components are
    unchanged, and such a group takes linear time.

    A shingle is ``width`` consecutive words with A-Z lowercased, compared by hash. Shorter texts yield one shingle,
    and long texts are not truncated. Null texts and texts without words have an empty set and no links. Rows with a
    null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are ignored, and empty input produces an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    similarity = JaccardThreshold(
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    sets = settled(
        build_ordered_sets(
            deduplicate_by_id(texts, "doc_id", "text"), width, similarity
        )
    )
    eligible = sets.filter(col("set_key").isNotNull())

    aggs = {"representative": (F.min, "doc_id"), "copies": (F.sum, lit(1))}
    members = settled(
        with_group_totals(
            eligible.select("doc_id", "set_key"), ["set_key"], ["doc_id"], **aggs
        )
    )
    representatives = members.filter("doc_id = representative").select(
        "doc_id", "copies"
    )
    distinct_sets = eligible.drop("set_key").join(
        representatives.hint("shuffle_hash"), "doc_id"
    )

    entries = settled(_group_prefixes_by_leader(distinct_sets, similarity))
    tiling = Tiling(block_load)
    if count_links:
        edges = _link(distinct_sets, tiling.all_tiles(entries), similarity)
    else:
        edges = _find_spanning_edges(distinct_sets, entries, similarity, tiling)
    degrees = edges.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = settled(
        degrees.join(_resolve_roots(edges), "node", "left").withColumnRenamed(
            "node", "representative"
        )
    )
    assignments = lookup_join(members, nodes, ["representative"], ["doc_id"], "left")
    result = sets.join(assignments.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "representative", "doc_id").alias("component_id"),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving all columns."""
    components = jaccard_join(documents, width, threshold, count_links=False)
    dup_ids = settled(components.filter("doc_id != component_id").select("doc_id"))
    deduped = deduplicate_by_id(documents, "doc_id", "text").join(
        with_join_hint(dup_ids, dup_ids.count()), "doc_id", "anti"
    )
    return deduped.to(documents.schema)


def _group_prefixes_by_leader(
    sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return one entry per set and leader, with the prefix shingles assigned to that leader.

    A shingle's leader is the set with the smallest id whose prefix contains it. Shingles with the same leader are
    joined together, so near-duplicates are compared once rather than once per shingle.
    """
    min_overlap = expr(
        f"(n_shingles * {similarity.shared} + {similarity.total - 1}) DIV {similarity.total}"
    )
    prefix = F.slice("shingles", 1, (size("shingles") - min_overlap + 1).cast("int"))
    postings = sets.select("doc_id", posexplode(prefix).alias("position", "shingle"))
    with_leader = with_group_totals(
        postings,
        ["shingle"],
        ["doc_id"],
        leader=(F.min, "doc_id"),
        last=(F.max, "doc_id"),
    )
    sorted_prefix = sort_array(collect_list(struct("position", "shingle")))
    prefix_groups = (
        with_leader.filter("leader < last")
        .groupBy("doc_id", "leader")
        .agg(sorted_prefix.alias("prefix"))
    )
    set_stats = sets.select(
        "doc_id",
        "n_shingles",
        expr("n_shingles - size(shingles) AS n_private"),
        "sketch",
    )
    return prefix_groups.join(set_stats.hint("merge"), "doc_id").select(
        "leader",
        *set_stats.columns,
        expr("prefix.shingle AS routed"),
        expr("prefix.position AS positions"),
    )


def _link(sets: DataFrame, tiled: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Materialize each set's link count and smallest connected id for every tile in which it has a link.

    Tiles are first joined on prefixes only. Full sets are then shuffled only to tiles where they remain candidates.
    """
    candidate_schema = tiled.drop(
        "n_shingles", "n_private", "sketch", "positions"
    ).schema
    candidates = group_by_tile(tiled).applyInArrow(
        lambda tile: filter_candidate_sets(tile, similarity).select(
            candidate_schema.names
        ),
        candidate_schema,
    )
    tiles = group_by_tile(sets.join(candidates.hint("shuffle_hash"), "doc_id"))
    return settled(
        tiles.applyInArrow(
            lambda tile: link_similar_sets(tile, similarity), TILE_EDGE_SCHEMA
        )
    )


def _find_spanning_edges(
    sets: DataFrame, entries: DataFrame, similarity: JaccardThreshold, tiling: Tiling
) -> DataFrame:
    """Return enough edges to produce the same connected components as the full join.

    The first pass compares a hot leader's sets against just one of its blocks, which connects nearly all of a group
    of near-duplicates. Connected sets need no further comparison. A second pass compares the remaining pairs.
    """
    first_pass_tiles, deferred = tiling.opening_tiles(entries)
    edges = _link(sets, first_pass_tiles, similarity)
    if not tiling.has_crowds(entries):
        return edges
    with_roots = deferred.join(
        _resolve_roots(edges).withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = settled(with_roots.withColumn("root", coalesce("root", "doc_id")))
    return edges.union(_link(sets, tiling.closing_tiles(with_roots), similarity))


def _resolve_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("doc_id", "root").distinct())
