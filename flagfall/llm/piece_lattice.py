"""Batched Viterbi search for SentencePiece word segmentation."""

import math
from collections.abc import Mapping

import numpy as np

from flagfall.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from flagfall.llm.merges import merge_steps
from flagfall.llm.texts import code_points

# A unigram model scores an unknown character as its minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_BITS = 20
NO_PIECE = -1

# Use windowed search when a word's length is at least this many times the number of words of that length.
LONG_WORD_THRESHOLD = 2048
# Most piece lengths divide this stride, which keeps the windows of a repetitive word aligned.
WINDOW_STRIDE = 240
WINDOW_BATCH_SIZE = 2048


class MergeOrder:
    """Checks whether two pieces of a BPE model can be adjacent by replaying the merges that form them."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        ranks = {piece: -float(scores[piece_id]) for piece, piece_id in ids.items()}
        stages = [(NO_PIECE, NO_PIECE, math.inf)]
        pairs = []
        self.first_stage = np.zeros(len(scores), np.int64)
        self.reachable = np.ones(len(scores), bool)
        for piece, piece_id in ids.items():
            self.first_stage[piece_id] = len(stages)
            for symbols, rank in merge_steps(
                piece, lambda left, right: ranks.get(left + right, math.inf)
            ):
                stages.append((ids[symbols[0]], ids[symbols[-1]], rank))
            self.reachable[piece_id] = stages[-1][0] == piece_id
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            pairs += [
                (ids[left], ids[right], ranks[piece])
                for left, right in splits
                if left in ids and right in ids
            ]
        self.first_symbol, self.last_symbol, self.next_rank = map(
            np.array, zip(*stages)
        )
        left_ids, right_ids, pair_ranks = np.array(pairs).reshape(-1, 3).T
        self.pairs = SortedHashIndex(
            _pair_keys(left_ids.astype(np.int64), right_ids.astype(np.int64))
        )
        self.pair_ranks = np.append(pair_ranks, math.inf)
        self.verdicts = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair can be adjacent. Results are cached in the lowest bit of the pair's key."""
        if self.verdicts is None:
            self.verdicts = np.zeros(1 << PAIR_CACHE_BITS, np.uint64)
        keys = _pair_keys(left, right)
        slots = (keys >> 64 - PAIR_CACHE_BITS).view(np.int64)
        results = self.verdicts[slots] ^ keys
        cache_misses = np.flatnonzero(results > 1)
        if len(cache_misses):
            results[cache_misses] = self._replay(
                left[cache_misses], right[cache_misses]
            )
            self.verdicts[slots[cache_misses]] = (
                keys[cache_misses] | results[cache_misses]
            )
        return results == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_allowed = self.reachable[right]
        pending = np.arange(len(left))
        left = self.first_stage[left]
        right = self.first_stage[right]
        while len(pending):
            boundary_rank = self.pair_ranks[
                self.pairs.find(
                    _pair_keys(self.last_symbol[left], self.first_symbol[right])
                )
            ]
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_allowed[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < math.inf
            )
            left = (left + (left_rank <= right_rank))[is_active]
            right = (right + (right_rank < left_rank))[is_active]
            pending = pending[is_active]
        return is_allowed


class Lattice:
    """Finds the highest-scoring segmentation of words into pieces.

    For a unigram model, each edge has the score of its piece. For a BPE model, an edge scores 0 if the merge order
    allows its piece to follow the previous one, and negative infinity otherwise. This leaves exactly one valid path,
    which is the BPE encoding.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        by_merges: bool,
    ):
        lengths = np.array([len(piece) for piece in ids])
        self.longest = int(lengths.max())
        self.unknown_id = unknown_id
        powers = np.cumprod(np.full(self.longest, GOLDEN_GAMMA))[
            np.repeat(lengths, lengths) - concat_ranges(1, lengths)
        ]
        self.keys = SortedHashIndex(
            row_sums(
                mix64(code_points("".join(ids)) + 1) * powers,
                lengths_to_offsets(lengths),
                np.uint64,
            )
        )
        self.ids = np.array([*ids.values(), NO_PIECE])
        self.scores = scores.astype(np.float64)
        self.scores[unknown_id] = scores[self.ids[:-1]].min() - UNKNOWN_PENALTY
        self.merge_order = MergeOrder(ids, scores) if by_merges else None

    def segment(self, characters: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Segment concatenated words, returning the id of the piece ending at each code point, or ``NO_PIECE``."""
        piece_ids = np.empty(len(characters), np.int32)
        order = np.argsort(word_lengths, kind="stable")
        word_offsets = lengths_to_offsets(word_lengths)
        group_offsets = run_offsets(word_lengths[order])
        for start, end in zip(group_offsets, group_offsets[1:]):
            char_idx = (
                word_offsets[order[start:end]]
                + np.arange(word_lengths[order[start]])[:, None]
            )
            words = mix64(characters[char_idx] + 1)
            if self.merge_order and len(words) >= LONG_WORD_THRESHOLD * (end - start):
                piece_ids[char_idx.T] = [self._long_path(word) for word in words.T]
            else:
                piece_ids[char_idx] = self._best_paths(words)
        return piece_ids

    def _long_path(self, word: np.ndarray) -> np.ndarray:
        """Segment one long word with a BPE model, avoiding a loop iteration per character.

        Only one path has all its adjacent pairs allowed. If the stitched path fails that check, fall back to
        searching the whole word.
        """
        path = self._stitched_path(word)
        piece_ids = path[path != NO_PIECE]
        if self.merge_order.allows(
            np.append(self.unknown_id, piece_ids[:-1]), piece_ids
        ).all():
            return path
        return self._best_paths(word[:, None])[:, 0]

    def _stitched_path(self, word: np.ndarray) -> np.ndarray:
        """Search overlapping windows in a batch and concatenate their paths while consecutive windows agree.

        Windows are compared on the middle section of their overlap. On a mismatch, the search restarts from the
        last piece boundary before the end of that section.
        """
        overlap_mid = slice(2 * self.longest, 3 * self.longest)
        window_size = WINDOW_STRIDE + 5 * self.longest
        path = np.full(len(word), NO_PIECE)
        start = 0
        batch_size = WINDOW_BATCH_SIZE
        while len(word) - start > window_size:
            window_starts = np.arange(
                start,
                min(start + batch_size * WINDOW_STRIDE, len(word) - window_size),
                WINDOW_STRIDE,
            )
            paths = self._best_paths(
                word[window_starts + np.arange(window_size)[:, None]]
            )
            matches_next = (
                paths[WINDOW_STRIDE:, :-1][overlap_mid] == paths[overlap_mid, 1:]
            ).all(axis=0)
            num_stitched = 1 + np.argmin(np.append(matches_next, False))
            stitched = np.append(
                paths[: overlap_mid.stop, 0],
                paths[
                    overlap_mid.stop : overlap_mid.stop + WINDOW_STRIDE, :num_stitched
                ].T,
            )
            path[start : start + len(stitched)] = stitched
            start += np.flatnonzero(stitched != NO_PIECE)[-1] + 1
            batch_size = min(8 * num_stitched, WINDOW_BATCH_SIZE)
        path[start:] = self._best_paths(word[start:, None])[:, 0]
        return path

    def _best_paths(self, char_hashes: np.ndarray) -> np.ndarray:
        """Run Viterbi search on a batch of equal-length words, each given as a column of character hashes."""
        length, num_words = char_hashes.shape
        word_idx = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.zeros((length + 1, num_words), np.int32)
        last_ids = np.full((length + 1, num_words), self.unknown_id)
        hashes = np.zeros((length, num_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self.longest), end)
            substring_hashes = hashes[starts]
            substring_hashes += char_hashes[end - 1]
            substring_hashes *= GOLDEN_GAMMA
            piece_ids = self.ids[self.keys.find(substring_hashes.ravel())]
            single_char_ids = piece_ids[-num_words:]
            single_char_ids[single_char_ids == NO_PIECE] = self.unknown_id
            edges = np.flatnonzero(piece_ids != NO_PIECE)
            path_scores = np.full(len(piece_ids), -math.inf)
            path_scores[edges] = best_scores[starts].ravel()[edges] + self._step_scores(
                last_ids[starts].ravel()[edges], piece_ids[edges]
            )
            best_offset = path_scores.reshape(-1, num_words).argmax(axis=0)
            best_edge = best_offset * num_words + word_idx
            best_scores[end], last_ids[end], backpointers[end] = (
                path_scores[best_edge],
                piece_ids[best_edge],
                starts.start + best_offset,
            )

        path = np.full((length, num_words), NO_PIECE)
        ends = np.full(num_words, length)
        while len(word_idx):
            path[ends - 1, word_idx] = last_ids[ends, word_idx]
            ends = backpointers[ends, word_idx]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return path

    def _step_scores(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        if self.merge_order is None:
            return self.scores[piece_ids]
        return np.where(
            self.merge_order.allows(previous_ids, piece_ids), 0.0, -math.inf
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a unique, even, non-zero hash for each pair of ids."""
    return ((left + 2 << 32) + (right + 1 << 1)).view(np.uint64) * GOLDEN_GAMMA
