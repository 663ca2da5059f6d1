"""Per-document word shingle sets, sorted in a global frequency order with the rarest shingles first."""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flagfall.llm import arrays
from flagfall.llm.jaccard_tiles import SKETCH_PARTS, JaccardThreshold
from flagfall.llm.parcels import PACKED_SCHEMA, Batches, ShuffleChannel, bucket_count
from flagfall.llm.texts import Texts, iter_texts_with_ids

POSTING = np.dtype([("shingle", "<u8"), ("doc_id", "<i8")])

# A shingle's sort key packs its frequency class above 54 hash bits, so ascending order puts rare shingles first.
# Class 0 is reserved for records that hold the document's set size instead of a shingle.
HASH_BITS = 54
CLASSES_PER_DOUBLING = 12

# To avoid skew, frequent shingles get their frequency from a broadcast table (at most 8 MB), not a shuffle by shingle.
MIN_COMMON_HOLDERS = 1000
MAX_COMMON_SHINGLES = 500_000

ORDERED_SETS = (
    "doc_id long, n_shingles long, shingles array<long>, set_key binary, sketch binary"
)


def build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array, along with the text index of each hash."""
    texts = texts.lower()
    words = texts.words()
    # Pad after each text so that windows never cross text boundaries and a short text yields one shingle.
    starts = words.offsets[:-1] + np.arange(len(words.counts)) * width
    padded = np.zeros(len(words.starts) + len(starts) * width, np.uint64)
    padded[arrays.concat_ranges(starts, words.counts)] = texts.hashes(words)
    counts = np.maximum(words.counts - width + 1, np.sign(words.counts))
    hashes = arrays.hash_windows(padded, width)[arrays.concat_ranges(starts, counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    text_indices = arrays.parent_indices(counts)
    unique_indices = arrays.run_offsets(hashes, text_indices)[:-1]
    return hashes[unique_indices], text_indices[unique_indices]


def build_ordered_sets(
    texts: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return one ``ORDERED_SETS`` row per input row. The input needs a unique ``doc_id`` and a ``text`` column.

    ``shingles`` omits shingles that occur in only one document, since they sort first and can never match.
    A set with too many of them to reach the similarity threshold gets no shingles, ``set_key`` or ``sketch``.
    """
    n_postings, frequent_hashes, frequent_counts = _find_frequent_shingles(texts, width)
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        (frequent_hashes, _frequency_sort_keys(frequent_hashes, frequent_counts))
    )
    n_buckets = bucket_count(texts.sparkSession, n_postings)
    by_shingle = ShuffleChannel(
        "by_shingle", POSTING, lambda postings: postings["shingle"], n_buckets
    )
    by_document = ShuffleChannel(
        "by_document",
        POSTING,
        lambda postings: arrays.mix64(postings["doc_id"]),
        n_buckets,
    )

    def emit_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        frequent_index = arrays.SortedHashIndex(frequent_bc.value[0])
        sort_keys = frequent_bc.value[1]
        for ids, batch in iter_texts_with_ids(batches):
            hashes, text_indices = build_shingle_sets(batch, width)
            match_indices = frequent_index.find(hashes)
            is_rare = match_indices < 0
            yield from by_shingle.send(
                by_shingle.records(
                    shingle=hashes[is_rare], doc_id=ids[text_indices[is_rare]]
                )
            )
            set_sizes = np.bincount(text_indices, minlength=len(ids)).astype(np.uint64)
            values = np.append(set_sizes, sort_keys[match_indices[~is_rare]])
            doc_ids = np.append(ids, ids[text_indices[~is_rare]])
            yield from by_document.send(
                by_document.records(shingle=values, doc_id=doc_ids)
            )

    def rank_shared_shingles(postings: np.ndarray) -> Batches:
        shared = postings.take(
            arrays.find_duplicate_indices(postings["shingle"].copy())
        )
        shared = shared.take(arrays.argsort_hashes(shared["shingle"]))
        doc_freqs = np.diff(arrays.run_offsets(shared["shingle"]))
        shared["shingle"] = _frequency_sort_keys(
            shared["shingle"], np.repeat(doc_freqs, doc_freqs)
        )
        return by_document.send(shared)

    ranked = by_shingle.deliver(
        texts.mapInArrow(emit_postings, PACKED_SCHEMA),
        rank_shared_shingles,
        PACKED_SCHEMA,
    )
    return by_document.deliver(
        ranked, lambda postings: _assemble_sets(postings, threshold), ORDERED_SETS
    )


def _frequency_sort_keys(hashes: np.ndarray, holders: np.ndarray) -> np.ndarray:
    frequency_classes = np.rint(CLASSES_PER_DOUBLING * np.log2(holders)).astype(
        np.uint64
    )
    return frequency_classes << HASH_BITS | hashes & np.uint64((1 << HASH_BITS) - 1)


def _find_frequent_shingles(
    texts: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total size of all sets, and the hashes and document frequencies of the most frequent shingles.

    Only shingles repeated within a batch are counted, so frequencies may be underestimated. This can slow the join
    but never loses a match, because the join is exact under any ordering shared by all documents.
    """

    def count_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, batch in iter_texts_with_ids(batches):
            hashes = np.sort(build_shingle_sets(batch, width)[0]).view(np.int64)
            offsets = arrays.run_offsets(hashes)
            doc_freqs = np.diff(offsets)
            yield pa.record_batch(
                {
                    "shingle": hashes[offsets[:-1][doc_freqs > 1]],
                    "holders": doc_freqs[doc_freqs > 1],
                }
            )
            yield pa.record_batch(
                {"shingle": pa.nulls(1, pa.int64()), "holders": [len(hashes)]}
            )

    partial_counts = texts.mapInArrow(count_shingles, "shingle long, holders long")
    counts = partial_counts.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    frequent = counts.filter(
        col("shingle").isNull() | (col("holders") >= MIN_COMMON_HOLDERS)
    )
    top_rows = (
        frequent.orderBy(desc("holders"), "shingle")
        .limit(MAX_COMMON_SHINGLES + 1)
        .toArrow()
    )
    top_shingles = top_rows.drop_null()
    n_postings = top_rows["holders"][0].as_py() if top_rows.num_rows else 0
    return (
        n_postings,
        top_shingles["shingle"].to_numpy().view(np.uint64),
        top_shingles["holders"].to_numpy(),
    )


def _assemble_sets(
    postings: np.ndarray, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Group a bucket of ranked shingle postings into one row per document."""
    postings = postings.take(arrays.argsort_hashes(arrays.mix64(postings["doc_id"])))
    sort_keys = postings["shingle"].astype(np.int64)
    offsets = arrays.run_offsets(postings["doc_id"])
    starts = offsets[:-1]
    shared_counts = np.diff(offsets) - 1
    set_sizes = np.minimum.reduceat(sort_keys, starts)
    shared_counts[shared_counts < threshold.least_shared(set_sizes)] = 0
    set_keys = [None] * len(set_sizes)
    sketches = [None] * len(set_sizes)
    for row in np.flatnonzero(shared_counts):
        sort_keys[offsets[row] : offsets[row + 1]].sort()
        shingles = sort_keys[offsets[row] + 1 : offsets[row + 1]]
        # A set with shingles unique to its document cannot equal another set, so salt its key with the document id.
        salt = (
            postings["doc_id"][starts[row]].tobytes() + b"!"
            if set_sizes[row] > shared_counts[row]
            else b""
        )
        set_keys[row] = blake2b(shingles, digest_size=16, salt=salt).digest()
        sketches[row] = (
            np.bincount(shingles % SKETCH_PARTS, minlength=SKETCH_PARTS)
            .astype(np.uint8)
            .tobytes()
        )
    yield pa.record_batch(
        {
            "doc_id": postings["doc_id"][starts],
            "n_shingles": set_sizes,
            "shingles": arrays.to_list_array(
                sort_keys[arrays.concat_ranges(starts + 1, shared_counts)],
                shared_counts,
            ),
            "set_key": pa.array(set_keys, pa.binary()),
            "sketch": pa.array(sketches, pa.binary()),
        }
    )
