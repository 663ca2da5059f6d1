"""Flat byte-array representation of text columns, and helpers for running NumPy kernels on them in Spark."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flagfall.llm.arrays import hash_spans, release_memory, slice_by_weight

# Approximate input size per kernel call, which bounds task memory. A longer document is still passed whole.
SLICE_BYTES = 2 << 20


class Spans(NamedTuple):
    """Byte ranges grouped by text. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, each terminated by a newline so that no word or line crosses a text boundary."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build an instance from an Arrow column, treating nulls as empty strings."""
        return cls(
            *to_bytes_and_offsets(
                pc.binary_join_element_wise(
                    column.cast(pa.binary()).fill_null(b""), b"", b"\n"
                )
            )
        )

    def within(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive ASCII range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data | (self.within("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def spaces(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.within("\t", "\r")

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.spaces())

    def lines(self) -> Spans:
        """Return the spans of newline-delimited lines, including empty lines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return Spans(
            np.append(0, ends + 1)[:-1], ends, np.searchsorted(ends, self.offsets)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        return hash_spans(self.data, spans.starts, spans.ends)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def to_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and row offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def bounded_slices(column: pa.Array) -> Iterator[slice]:
    """Split a text or token-list column into row slices of about ``SLICE_BYTES`` each."""
    is_list = pa.types.is_nested(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return slice_by_weight(
        np.asarray(lengths.fill_null(0), np.int64) * (4 if is_list else 1) + 1,
        SLICE_BYTES,
    )


def iter_texts_with_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Texts]]:
    """Yield size-bounded ``(ids, texts)`` slices from batches with those two columns."""
    for ids, texts in (batch.columns for batch in batches):
        for row_slice in bounded_slices(texts):
            yield ids[row_slice].to_numpy(), Texts.of(texts[row_slice])


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply a kernel to size-bounded slices of a column in an Arrow UDF. It must return one value per row."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch):
                yield kernel(batch[row_slice])
        release_memory()

    # Mark the UDF nondeterministic, or the optimizer inlines it into each filter on its result and evaluates it twice.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(column)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine multiple kernel outputs into one struct column."""
    return pa.record_batch(fields).to_struct_array()
