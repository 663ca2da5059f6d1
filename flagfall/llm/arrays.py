"""NumPy building blocks for ragged arrays and 64-bit hashes, used inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into well-spread unsigned 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row of a ragged array starts, followed by where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The row number of each element of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    steps = np.repeat(starts - offsets[:-1], lengths)
    steps += np.arange(offsets[-1])
    return steps


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row of a ragged array; 0 for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which none of the columns changes."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable argsort for well-spread hashes.

    Sorting values is several times faster than sorting indices, so each index rides in the low bits of its hash.
    The second sort sees nearly sorted input, and only settles hashes that differ in those bits alone.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """The indices, in rising order, of all hashes that occur more than once."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.flatnonzero(
        SortedHashIndex(twice[run_offsets(twice)[:-1]]).find(hashes) >= 0
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    span = np.repeat(long, counts)
    skip = 8 * concat_ranges(1, counts)
    rest = mix64(
        blocks[starts[span] + skip]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - skip, 8)]
    )
    hashes[long] += row_sums(
        mix64(rest + skip.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(counts),
        np.uint64,
    )
    return mix64(hashes)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values that start at each position; zeros stand in beyond the end."""
    hashes = values.astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += values[shift:]
    return mix64(hashes)


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into consecutive slices, each of which exceeds the budget by less than its last row."""
    bounds = run_offsets(lengths_to_offsets(weights)[:-1] // budget).tolist()
    return map(slice, bounds, bounds[1:])


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and the row lengths of an Arrow list column; a null row is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return np.asarray(lists.flatten()), np.asarray(
        lists.value_lengths().fill_null(0), np.int64
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def release_memory() -> None:
    """End a task by returning freed memory. Idle workers stay alive, and would each hold on to their peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class SortedHashIndex:
    """Distinct hashes in sorted order. A directory of their leading bits takes the place of a binary search."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        bits = len(keys).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        slots = self._slots(self.keys)
        firsts = run_offsets(slots)[:-1]
        self.directory = np.full(1 << bits, -1, np.int32)
        self.directory[slots[firsts]] = firsts

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)

    def find(self, probes: np.ndarray) -> np.ndarray:
        """The position of each probe among the keys as they were given, or -1."""
        found = np.full(len(probes), -1)
        places = self.directory[self._slots(probes)]
        searching = np.flatnonzero(places >= 0)
        places = places[searching].astype(np.int64)
        while len(searching):
            keys = self.keys[places]
            wanted = probes[searching]
            found[searching] = np.where(keys == wanted, self.order[places], -1)
            further = np.flatnonzero((keys < wanted) & (places + 1 < len(self.keys)))
            searching = searching[further]
            places = places[further] + 1
        return found
