"""Byte-pair encoding (BPE) merges for a single short string, used to build the tokenizers' lookup tables.

Both tokenizers rely on the same property: a token sequence is the BPE encoding of its text if and only if every
adjacent pair stays separate when encoded on its own. The last token of any prefix can therefore be derived from the
last tokens of shorter prefixes, so a text can be tokenized from left to right without running the merges.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import AnyStr


def merge_steps(
    symbols: Sequence[AnyStr], rank_fn: Callable[[AnyStr, AnyStr], float]
) -> Iterator[tuple[tuple[AnyStr, ...], float]]:
    """Yield the symbols at each BPE step, together with the rank of the next merge.

    Each step merges the lowest-ranked adjacent pair, taking the leftmost on ties. Pairs that cannot merge have an
    infinite rank, as does the final step.
    """
    symbols = tuple(symbols)
    while True:
        ranks = list(map(rank_fn, symbols, symbols[1:]))
        min_rank = min(ranks, default=math.inf)
        yield symbols, min_rank
        if min_rank == math.inf:
            return
        idx = ranks.index(min_rank)
        symbols = (*symbols[:idx], symbols[idx] + symbols[idx + 1], *symbols[idx + 2 :])
