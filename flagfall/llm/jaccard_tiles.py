"""Per-tile processing for the Jaccard join: probe the prefix index, then filter and verify candidate pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flagfall.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    from_list_array,
    concat_ranges,
    row_sums,
)
from flagfall.llm.texts import to_bytes_and_offsets

# Number of hash buckets in a set's sketch. Each bucket holds a shingle count modulo 256.
SKETCH_PARTS = 256
# Number of segments used by the suffix filter, equivalent to three levels of bisection.
SUFFIX_PARTS = 8

TILE_EDGE_SCHEMA = "doc_id long, root long, links long"


class JaccardThreshold(NamedTuple):
    """A Jaccard threshold stored as an exact fraction to avoid rounding errors in the bounds."""

    shared: int
    total: int

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any similar set, which is also a lower bound on that set's size."""
        return -(-sizes * self.shared // self.total)

    def least_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for two sets of these sizes to meet the threshold."""
        return -(-(sizes + other_sizes) * self.shared // (self.shared + self.total))


class Candidates(NamedTuple):
    """A probe set, its candidate matches, and the position of each pair's first common shingle in both sets."""

    probe: int
    partners: np.ndarray
    probe_places: np.ndarray
    partner_places: np.ndarray
    least_overlap: np.ndarray

    def where(self, mask: np.ndarray) -> "Candidates":
        """Return the pairs selected by ``mask``."""
        return Candidates(self.probe, *(column[mask] for column in self[1:]))


def filter_candidate_sets(tile: pa.Table, similarity: JaccardThreshold) -> pa.Table:
    """Keep the rows of a prefix tile that belong to a pair passing the length, positional and sketch filters."""
    tile = tile.sort_by("block")
    shared_counts = tile["n_shingles"].to_numpy() - tile["n_private"].to_numpy()
    sketches = to_bytes_and_offsets(tile["sketch"].combine_chunks())[0].reshape(
        -1, SKETCH_PARTS
    )
    is_candidate = np.zeros(tile.num_rows, bool)
    for pairs in _find_candidate_pairs(
        tile,
        *from_list_array(tile["routed"]),
        from_list_array(tile["positions"])[0],
        shared_counts,
        similarity
    ):
        if is_candidate[pairs.probe]:
            pairs = pairs.where(~is_candidate[pairs.partners])
        bucket_diffs = sketches[pairs.partners] - sketches[pairs.probe]
        min_unmatched = np.minimum(bucket_diffs, -bucket_diffs).sum(
            axis=1, dtype=np.int64
        )
        passes = (
            shared_counts[pairs.probe] + shared_counts[pairs.partners] - min_unmatched
            >= 2 * pairs.least_overlap
        )
        is_candidate[pairs.partners[passes]] = True
        is_candidate[pairs.probe] |= passes.any()
    return tile.filter(is_candidate)


def link_similar_sets(tile: pa.Table, similarity: JaccardThreshold) -> pa.Table:
    """Return each linked set's smallest connected id and document link count in this tile, as ``TILE_EDGE_SCHEMA``.

    A pair may appear in several tiles. It is verified only in the tile assigned its first common shingle.
    """
    tile = tile.sort_by("block")
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    shingles, counts = from_list_array(tile["shingles"])
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    offsets = lengths_to_offsets(counts)
    search_keys = parent_indices(counts) * len(vocabulary) + shingles
    is_assigned, in_probe = np.zeros((2, len(vocabulary)), bool)
    is_assigned[np.searchsorted(vocabulary, from_list_array(tile["routed"])[0])] = True
    prefix_lens = counts - similarity.least_shared(tile["n_shingles"].to_numpy()) + 1
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)

    for pairs in _find_candidate_pairs(
        tile,
        shingles[concat_ranges(offsets[:-1], prefix_lens)],
        prefix_lens,
        concat_ranges(0, prefix_lens),
        counts,
        similarity,
    ):
        probe_set = shingles[offsets[pairs.probe] : offsets[pairs.probe + 1]]
        pairs = pairs.where(is_assigned[probe_set[pairs.probe_places]])

        # Suffix filter: split both sets at the same pivots. Each segment's overlap is bounded by its shorter side.
        suffix_start = prefix_lens[pairs.probe] - 1
        pivots = (
            suffix_start
            + np.arange(1, SUFFIX_PARTS)
            * (len(probe_set) - suffix_start)
            // SUFFIX_PARTS
        )
        partners = pairs.partners[:, None]
        splits = (
            np.searchsorted(search_keys, partners * len(vocabulary) + probe_set[pivots])
            - offsets[partners]
        )
        partner_lens = np.diff(
            splits, prepend=pairs.partner_places[:, None], append=counts[partners]
        )
        probe_lens = np.diff(
            np.broadcast_to(pivots, splits.shape),
            prepend=pairs.probe_places[:, None],
            append=len(probe_set),
        )
        pairs = pairs.where(
            np.minimum(probe_lens, partner_lens).sum(axis=1) >= pairs.least_overlap
        )

        in_probe[probe_set] = True
        sizes = counts[pairs.partners]
        overlaps = row_sums(
            in_probe[shingles[concat_ranges(offsets[pairs.partners], sizes)]],
            lengths_to_offsets(sizes),
        )
        in_probe[probe_set] = False
        matches = pairs.partners[overlaps >= pairs.least_overlap]
        link_counts[matches] += copies[pairs.probe]
        link_counts[pairs.probe] += copies[matches].sum()
        should_merge = np.zeros(len(ids), bool)
        should_merge[roots[matches]] = True
        roots[should_merge[roots]] = roots[pairs.probe]

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table(
        {"doc_id": ids, "root": min_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_candidate_pairs(
    tile: pa.Table,
    prefixes: np.ndarray,
    prefix_lens: np.ndarray,
    positions: np.ndarray,
    shared_counts: np.ndarray,
    similarity: JaccardThreshold,
) -> Iterator[Candidates]:
    """Self-join a tile on prefix shingles, yielding each pair that passes the length and positional filters once.

    Rows must be sorted by block. Sets in the high block probe an inverted index of earlier sets in the low block.
    ``positions`` and ``shared_counts`` exclude private shingles.
    """
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    rows = parent_indices(prefix_lens)
    offsets = lengths_to_offsets(prefix_lens)
    min_sizes = similarity.least_shared(sizes)
    base_keys = np.unique(prefixes, return_inverse=True)[1] * len(sizes)
    order = np.argsort(base_keys + rows)
    postings = (base_keys + rows)[order]
    n_indexed = np.count_nonzero(blocks == tile["low_block"][0].as_py())
    starts = np.searchsorted(postings, base_keys)
    hit_counts = (
        np.searchsorted(postings, base_keys + np.minimum(rows, n_indexed)) - starts
    )

    for probe in np.flatnonzero(
        (blocks == tile["high_block"][0].as_py()) & (row_sums(hit_counts, offsets) > 0)
    ):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        hits = order[concat_ranges(starts[probe_slice], hit_counts[probe_slice])]
        first_hit = np.full(len(sizes), len(prefixes))
        np.minimum.at(first_hit, rows[hits], hits)
        partners = np.flatnonzero(
            (first_hit < len(prefixes))
            & (sizes >= min_sizes[probe])
            & (sizes[probe] >= min_sizes)
        )
        first_hit = first_hit[partners]
        probe_pos = positions[probe_slice][
            np.searchsorted(prefixes[probe_slice], prefixes[first_hit])
        ]
        min_overlap = similarity.least_overlap(sizes[probe], sizes[partners])
        passes = (
            np.minimum(
                shared_counts[probe] - probe_pos,
                shared_counts[partners] - positions[first_hit],
            )
            >= min_overlap
        )
        if passes.any():
            yield Candidates(
                probe, partners, probe_pos, positions[first_hit], min_overlap
            ).where(passes)
