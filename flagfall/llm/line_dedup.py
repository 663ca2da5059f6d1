"""Corpus-wide line deduplication using a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007).

Two lines within ``k`` word edits become equal when at most ``k`` words are deleted from each. Every line emits the
hashes of these deletion variants, which are shuffled by hash so that each line can be paired with its earliest match.
No other pairs are generated, so a very frequent line costs no more than any other.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from flagfall.functions.reuse import bind
from flagfall.llm import arrays
from flagfall.llm.parcels import PACKED_SCHEMA, Batches, ShuffleChannel, bucket_count
from flagfall.llm.tables import (
    with_join_hint,
    deduplicate_by_id,
    salted_join,
    settled,
    unique_column_name,
)
from flagfall.llm.texts import Texts, apply_kernel, iter_texts_with_ids

MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("line", "<i4"),
        ("earlier_doc_id", "<i8"),
        ("earlier_line", "<i4"),
    ]
)
MATCH_SCHEMA = "doc_id long, line int, earlier_doc_id long, earlier_line int"

VARIANT_BATCH_SIZE = 1 << 20
# The flags and line numbers of this many lines count as one row towards the broadcast threshold.
LINES_PER_NARROW_ROW = 16
# Multiplying by this shifts the words of a polynomial hash one position to the left.
HASH_BASE_INVERSE = np.uint64(pow(int(arrays.GOLDEN_GAMMA), -1, 1 << 64))


def repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Find lines that are exact or near duplicates of an earlier line.

    Returns ``doc_id``, ``line``, ``earlier_doc_id``, ``earlier_line`` and ``edits``. Each duplicate is reported with
    one earlier matching line, which may itself be a duplicate.

    Lines are split on line feeds, numbered from 0, and ordered by document id and then line number. Two lines match
    if they have the same words, or if at most ``max_edits`` word insertions, deletions or substitutions turn one into
    the other and leave at least ``min_words - max_edits`` words unchanged. It is therefore enough for the longer line
    to have ``min_words`` words, and the defaults find every pair one edit apart with a similarity of at least 0.8.
    A line of ``n`` words has about ``n ** max_edits`` variants, so ``max_edits`` above 1 only suits short lines.
    With ``max_edits=1``, runtime is linear for lines and texts of any length.

    Blank lines are never duplicates, and a null text has no lines. Rows with a null ``doc_id`` are dropped, and for
    duplicate ids the greatest text is kept. Other columns are ignored; empty input gives an empty result.
    """
    return _find_duplicate_lines(
        deduplicate_by_id(documents, "doc_id", "text"), max_edits, min_words
    )


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    removed_column: str | None = None,
) -> DataFrame:
    """Remove the lines reported by ``repeated_lines``, recording their numbers in ``removed_column`` if set.

    A text becomes empty if all its lines are removed, and a null text stays null. Null and duplicate ids are handled
    as in ``repeated_lines``. All other columns are preserved, regardless of their names.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    join_key = unique_column_name(documents, "trimmed_id")
    removal_col = unique_column_name(documents, "trimmed_lines")
    duplicates_by_doc = _find_duplicate_lines(documents, max_edits, min_words).groupBy(
        col("doc_id").alias(join_key)
    )
    line_numbers_df = duplicates_by_doc.agg(
        sort_array(collect_list("line")).alias("numbers")
    )
    # One keep flag per line, up to the last removed line, lets a text of any length be filtered in linear time.
    mask_sql = "array_append(array_repeat(true, number - coalesce(get(numbers, place - 1), -1) - 1), false)"
    removal = struct(
        "numbers",
        expr(f"flatten(transform(numbers, (number, place) -> {mask_sql}))").alias(
            "stays"
        ),
    )
    removals_df = settled(line_numbers_df.select(join_key, removal.alias(removal_col)))
    keep_mask = col(removal_col).stays
    (effective_rows,) = removals_df.agg(
        F.sum(ceil(size(keep_mask) / LINES_PER_NARROW_ROW))
    ).first()
    joined_df = documents.join(
        with_join_hint(removals_df, effective_rows or 0),
        col("doc_id") == col(join_key),
        "left",
    )

    retained_lines = F.filter(
        split("text", "\n"), lambda _, i: coalesce(get(keep_mask, i), lit(True))
    )
    columns = {
        "text": when(col(join_key).isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        )
    }
    if removed_column:
        columns[removed_column] = coalesce(
            col(removal_col).numbers, array().cast("array<int>")
        )
    return joined_df.withColumns(columns).drop(
        *{join_key, removal_col} - {removed_column}
    )


def word_edit_distance(left: list[bytes], right: list[bytes], max_edits: int) -> int:
    """Return the Levenshtein distance between two word lists, capped at ``max_edits + 1``."""
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return min(abs(len(left) - len(right)), max_edits + 1)
    if max_edits == 0:
        return 1
    return 1 + min(
        word_edit_distance(left[mismatch + a :], right[mismatch + b :], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _find_duplicate_lines(
    documents: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("The edit bound cannot be negative.")
    texts_df = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return _verify_matches(
        settled(_find_candidate_matches(texts_df, max_edits, min_words)),
        texts_df,
        max_edits,
    )


def _find_candidate_matches(
    texts_df: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return one ``MATCH_SCHEMA`` row per line that shares a variant with an earlier line at compatible positions."""

    def count_variants(column: pa.Array) -> pa.Array:
        batch = Texts.of(column)
        lines = batch.lines()
        word_counts = np.diff(
            np.searchsorted(batch.words().starts, lines.ends), prepend=0
        )
        return pa.array(
            arrays.row_sums(
                _count_variants(word_counts, max_edits, min_words), lines.offsets
            )
        )

    num_variants = (
        texts_df.select(apply_kernel(count_variants, "text", "long").alias("n"))
        .agg(F.sum("n"))
        .first()[0]
    )
    num_buckets = bucket_count(texts_df.sparkSession, num_variants or 0)
    line_channel = ShuffleChannel("by_line", MATCH_DTYPE, _line_keys, num_buckets)

    def combine_variants(variants: np.ndarray) -> tuple[np.ndarray, Batches]:
        matches, is_redundant = _join_variants(variants)
        return variants.take(np.flatnonzero(~is_redundant)), line_channel.send(matches)

    variant_channel = ShuffleChannel(
        "by_variant",
        _variant_dtype(max_edits),
        lambda records: records["key"],
        num_buckets,
        combine_variants,
    )

    def emit_variants(batches: Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, batch in iter_texts_with_ids(batches):
            for variants in _generate_variants(doc_ids, batch, max_edits, min_words):
                yield from variant_channel.send(variants)

    def reduce_matches(matches: np.ndarray) -> Iterator[pa.RecordBatch]:
        matches = _keep_earliest_matches(matches)
        yield pa.record_batch(
            {name: matches[name].copy() for name in MATCH_DTYPE.names}
        )

    # Sort for determinism, so a retried task combines the same variants as its first attempt.
    packed_df = texts_df.sortWithinPartitions("doc_id").mapInArrow(
        emit_variants, PACKED_SCHEMA
    )
    joined_df = variant_channel.deliver(
        packed_df,
        lambda variants: line_channel.send(_join_variants(variants)[0]),
        PACKED_SCHEMA,
    )
    return line_channel.deliver(joined_df, reduce_matches, MATCH_SCHEMA)


def _verify_matches(
    matches: DataFrame, texts_df: DataFrame, max_edits: int
) -> DataFrame:
    """Keep matches whose actual edit distance is within ``max_edits``, so a hash collision never removes a line."""
    line_cols = ["doc_id", "line"]
    earlier_cols = ["earlier_doc_id", "earlier_line"]
    matched_lines_df = matches.select(*line_cols).union(matches.select(*earlier_cols))
    line_numbers_df = matched_lines_df.groupBy("doc_id").agg(
        collect_set("line").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda number: struct(number.alias("line"), lines[number].alias("content")),
        )

    exploded_lines = inline(bind(split("text", "\n"), select_lines))
    contents_df = settled(
        texts_df.join(
            with_join_hint(line_numbers_df, matches.count()), "doc_id"
        ).select("doc_id", exploded_lines)
    )

    @arrow_udf("int")
    def edit_distance_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [
                word_edit_distance(a.split(), b.split(), max_edits) if a else 0
                for a, b in pairs
            ],
            pa.int32(),
        )

    pairs_df = salted_join(
        matches,
        contents_df.toDF(*earlier_cols, "earlier_content"),
        earlier_cols,
        line_cols,
    ).join(contents_df, line_cols)
    content_differs = col("content") != col("earlier_content")
    edits = edit_distance_udf.asNondeterministic()(
        *(
            when(content_differs, col(name).cast("binary"))
            for name in ("content", "earlier_content")
        )
    )
    return pairs_df.select(*line_cols, *earlier_cols, edits.alias("edits")).filter(
        col("edits") <= max_edits
    )


def _variant_dtype(max_edits: int) -> np.dtype:
    """Return the record dtype of a deletion variant.

    For each deletion, ``gaps`` holds the 1-based position of the next word in the variant; 0 means no deletion.
    """
    return np.dtype(
        [
            ("key", "<u8"),
            ("doc_id", "<i8"),
            ("line", "<i4"),
            ("gaps", "<u4", (max_edits,)),
        ]
    )


def _count_variants(
    word_counts: np.ndarray, max_edits: int, min_words: int
) -> np.ndarray:
    total, combinations = np.sign(word_counts), 1
    for num_deleted in range(max_edits):
        combinations = combinations * (word_counts - num_deleted) // (num_deleted + 1)
        total += combinations * (word_counts - num_deleted > min_words - max_edits)
    return total


def _generate_variants(
    doc_ids: np.ndarray, texts: Texts, max_edits: int, min_words: int
) -> Iterator[np.ndarray]:
    """Yield the deletion variants of all lines, hashing each in constant time from polynomial hash prefix sums."""
    words, lines = texts.words(), texts.lines()
    line_ends = np.searchsorted(words.starts, lines.ends)
    word_counts = np.diff(line_ends, prepend=0)
    line_doc_ids = np.repeat(doc_ids, lines.counts)
    line_numbers = arrays.concat_ranges(0, lines.counts)
    positions = arrays.concat_ranges(0, word_counts)
    terms = (
        texts.hashes(words)
        * np.cumprod(np.full(word_counts.max(), arrays.GOLDEN_GAMMA))[positions]
    )
    prefix_sums = np.cumulative_sum(terms, include_initial=True)
    line_hashes = prefix_sums[line_ends] - prefix_sums[line_ends - word_counts]
    suffix_sums = np.repeat(prefix_sums[line_ends], word_counts) - prefix_sums[1:]
    initial_deltas = suffix_sums * HASH_BASE_INVERSE - suffix_sums - terms

    for line_slice in arrays.slice_by_weight(
        _count_variants(word_counts, max_edits, min_words), VARIANT_BATCH_SIZE
    ):
        line_idx = line_slice.start + np.flatnonzero(word_counts[line_slice])
        level = np.zeros(len(line_idx), _variant_dtype(max_edits))
        level["key"], level["doc_id"], level["line"] = (
            line_hashes[line_idx],
            line_doc_ids[line_idx],
            line_numbers[line_idx],
        )
        levels, hash_deltas, end = [level], initial_deltas, line_ends[line_idx]
        start = end - word_counts[line_idx]
        for num_deleted in range(max_edits):
            remaining_words = positions[end - 1] + 1 - num_deleted
            num_choices = np.where(
                remaining_words > min_words - max_edits, end - start, 0
            )
            deleted_idx, level = arrays.concat_ranges(start, num_choices), np.repeat(
                level, num_choices
            )
            level["key"] += hash_deltas[deleted_idx]
            level["gaps"][:, num_deleted] = positions[deleted_idx] - num_deleted + 1
            levels.append(level)
            start = deleted_idx + 1
            end = np.repeat(end, num_choices)
            hash_deltas = hash_deltas * HASH_BASE_INVERSE
        variants = np.concatenate([level.view(np.uint8) for level in levels]).view(
            level.dtype
        )
        variants["key"] = arrays.mix64(variants["key"])
        yield variants


def _join_variants(variants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Self-join variants on their hash, returning the line matches and a mask of redundant variants.

    A variant is redundant if an earlier line has the same variant with the same gaps.

    Deletions at the same gap in both lines count as one substitution, and every other deletion is a separate edit.
    Each variant is therefore indexed under every subset of its gaps, and matched to the earliest line whose unpaired
    deletions fit in the edit budget left after its own deletions.
    """
    max_edits = variants["gaps"].shape[1]
    duplicate_idx = arrays.find_duplicate_indices(variants["key"].copy())
    duplicate_idx = duplicate_idx[
        np.lexsort((variants["line"][duplicate_idx], variants["doc_id"][duplicate_idx]))
    ]
    candidates = variants.take(duplicate_idx)
    num_deletions = np.count_nonzero(candidates["gaps"], axis=1)

    index_entries = []
    for subset in map(np.flatnonzero, product((False, True), repeat=max_edits)):
        candidate_idx = np.flatnonzero(num_deletions > subset.max(initial=-1))
        join_keys = candidates["key"][candidate_idx] + arrays.mix64(
            candidates["gaps"][candidate_idx][:, subset]
        ).sum(axis=1)
        index_entries.append(
            (join_keys, candidate_idx, num_deletions[candidate_idx] - len(subset))
        )
    join_keys, candidate_idx, num_unpaired = map(np.concatenate, zip(*index_entries))
    order = arrays.argsort_hashes(join_keys)
    offsets = arrays.run_offsets(join_keys[order])
    candidate_idx = candidate_idx[order]
    num_unpaired = num_unpaired[order]

    earliest = np.arange(len(candidates))
    is_redundant = np.zeros(len(variants), bool)
    for edit_budget in range(max_edits + 1):
        eligible_idx = np.where(
            num_unpaired <= edit_budget, candidate_idx, len(candidates)
        )
        group_min = np.repeat(
            np.minimum.reduceat(eligible_idx, offsets[:-1]), np.diff(offsets)
        )
        probe_mask = num_deletions[candidate_idx] == max_edits - edit_budget
        np.minimum.at(earliest, candidate_idx[probe_mask], group_min[probe_mask])
        if edit_budget == 0:
            is_redundant[
                duplicate_idx[
                    candidate_idx[(num_unpaired == 0) & (group_min < candidate_idx)]
                ]
            ] = True

    doc_ids = candidates["doc_id"]
    line_numbers = candidates["line"]
    matched = np.flatnonzero(
        (doc_ids[earliest] != doc_ids) | (line_numbers[earliest] != line_numbers)
    )
    offsets = arrays.run_offsets(doc_ids[matched], line_numbers[matched])[:-1]
    matched, earliest = matched[offsets], np.minimum.reduceat(
        earliest[matched], offsets
    )
    return (
        np.rec.fromarrays(
            [
                doc_ids[matched],
                line_numbers[matched],
                doc_ids[earliest],
                line_numbers[earliest],
            ],
            MATCH_DTYPE,
        ),
        is_redundant,
    )


def _line_keys(matches: np.ndarray) -> np.ndarray:
    return arrays.mix64(
        arrays.mix64(matches["doc_id"]) + matches["line"].astype(np.uint64)
    )


def _keep_earliest_matches(matches: np.ndarray) -> np.ndarray:
    matches = matches.take(
        np.lexsort([matches[name] for name in reversed(MATCH_DTYPE.names)])
    )
    return matches.take(arrays.run_offsets(matches["doc_id"], matches["line"])[:-1])
