"""Compute exact token counts without tokenizing, using a data-parallel finite-state transducer.

Texts are split into fixed-length chunks regardless of word boundaries. Each chunk is reduced to a map from its
possible entry states to an exit state and a token count. A prefix scan composes the maps (Mytkowicz, Musuvathi and
Schulte, 2014), so chunks are processed in parallel whether they come from one long text or many short ones.
"""

import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from flagfall.llm.arrays import lengths_to_offsets
from flagfall.llm.texts import apply_kernel, code_points
from flagfall.llm.token_transducer import (
    END,
    SPECIAL,
    START_STATE,
    Transducer,
    read_tokenizer,
)

CHUNK_CHARACTERS = 128
CHUNKS_PER_SCAN = 8192
# To bound memory, a worker that exceeds either limit resets its transducer before the next scan.
MAX_TRANSITIONS = 1_500_000
MAX_STATES = 600_000
NO_STATE = -1


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, matching the ``tokenizers`` library for a byte-level BPE file.

    No tokens are inserted, and no padding or truncation is applied. A special token in the text counts as one token.
    Null text is treated as empty. All rows, including duplicates, and all columns are preserved, except that existing
    ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    merges, special_tokens = read_tokenizer(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or SPECIAL
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"merges": merges}
    )

    def count_batch(column: pa.Array) -> pa.Array:
        # Workers retain broadcast values across tasks, so caching the transducer here reuses its compiled transitions.
        worker_cache = tokenizer_broadcast.value
        if "transducer" not in worker_cache:
            worker_cache["transducer"] = Transducer(worker_cache["merges"])
        raw_texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
        texts = [
            special_pattern.sub(SPECIAL, content.decode(errors="replace"))
            for content in raw_texts
        ]
        return pa.array(_count(worker_cache["transducer"], texts))

    text_col = col(text).cast("string")
    n_bytes = coalesce(octet_length(text_col), lit(0)).cast("long")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": apply_kernel(count_batch, text_col, "long")}
    )


def _count(transducer: Transducer, texts: list[str]) -> np.ndarray:
    chunks_per_text = [len(text) // CHUNK_CHARACTERS + 1 for text in texts]
    padded = "".join(
        text.ljust(n_chunks * CHUNK_CHARACTERS, END)
        for text, n_chunks in zip(texts, chunks_per_text)
    )
    chunks = code_points(padded).reshape(-1, CHUNK_CHARACTERS)
    state = START_STATE
    cumulative_counts = np.zeros(len(chunks) + 1, np.int64)
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        if transducer.compiled > MAX_TRANSITIONS or len(transducer.states) > MAX_STATES:
            transducer.forget()
        block = chunks[start : start + CHUNKS_PER_SCAN]
        entry_states, successors, counts = _build_state_maps(
            transducer, transducer.number(state), block
        )
        _scan(successors, counts)
        cumulative_counts[start + 1 : start + 1 + len(block)] = (
            cumulative_counts[start] + counts[:, 0]
        )
        state = transducer.states[entry_states[-1, successors[-1, 0]]]
    return np.diff(cumulative_counts[lengths_to_offsets(np.array(chunks_per_text))])


def _build_state_maps(
    transducer: Transducer, initial_state: int, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's entry states and, for each state, the next chunk's entry index and the token count.

    The first pass runs chunks speculatively from the start state. Later passes run them from each new exit state of
    the previous chunk. The transducer resets at word boundaries, so the maps almost always converge in two passes.
    A state only propagates further within a repetitive word, where chunks repeat, so later passes are memoized.
    """
    entry_states = np.zeros((len(chunks) + 1, 1), np.int64)
    entry_states[0] = initial_state
    successors, counts = np.zeros((2, len(chunks), 1), np.int64)
    n_entries = np.ones(len(entry_states), np.int64)
    rows = np.arange(len(chunks))
    n_passes = 0
    run_cached = partial(_run_cached, transducer, {})
    while len(rows):
        columns = n_entries[rows] - 1
        n_passes = n_passes + 1
        run = transducer.run if n_passes <= 2 else run_cached
        exit_states, counts[rows, columns] = run(
            entry_states[rows, columns], chunks[rows]
        )
        is_new = (entry_states[rows + 1] != exit_states[:, None]).all(axis=1)
        next_rows = rows[is_new] + 1
        if n_entries[next_rows].max(initial=0) == entry_states.shape[1]:
            entry_states = np.pad(
                entry_states, ((0, 0), (0, 1)), constant_values=NO_STATE
            )
            successors, counts = (
                np.pad(table, ((0, 0), (0, 1))) for table in (successors, counts)
            )
        entry_states[next_rows, n_entries[next_rows]] = exit_states[is_new]
        n_entries[next_rows] += 1
        successors[rows, columns] = (
            entry_states[rows + 1] == exit_states[:, None]
        ).argmax(axis=1)
        rows = next_rows[next_rows < len(chunks)]
    return entry_states, successors, counts


def _run_cached(
    transducer: Transducer, known: dict, states: np.ndarray, chunks: np.ndarray
) -> np.ndarray:
    """Memoize ``Transducer.run``, evaluating only the (state, chunk) pairs missing from the ``known`` cache."""
    keys = list(zip(states.tolist(), map(bytes, chunks)))
    if cache_misses := {key: row for row, key in enumerate(keys) if key not in known}:
        rows = list(cache_misses.values())
        known.update(
            zip(cache_misses, zip(*transducer.run(states[rows], chunks[rows])))
        )
    return np.array([known[key] for key in keys]).T


def _scan(successors: np.ndarray, counts: np.ndarray) -> None:
    """Compose each chunk's map with all preceding maps in place, using a Hillis-Steele prefix scan."""
    stride = 1
    while stride < len(successors):
        entry_indices = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_indices, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], entry_indices, axis=1
        )
        stride *= 2
