"""A byte-level BPE tokenizer modeled as a deterministic transducer whose transitions emit token counts.

Each state has two parts. The pre-tokenizer state holds the character class of the current run, plus any characters
buffered until the next character determines which word they belong to. The BPE state lists each suffix of the
current word that could still extend to a token, with its preceding token and the token count at that position
relative to the current count. A transition emits the change in token count, which is negative when one long token
replaces several shorter ones.

The full automaton is finite but far larger than any corpus needs, so transitions are compiled lazily.
"""

import json
import math
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from flagfall.llm.arrays import GOLDEN_GAMMA
from flagfall.llm.merges import merge_steps

# Surrogates never occur in valid text, so two of them serve as sentinels for end of text and special tokens.
END, SPECIAL = "\ud800", "\ud801"
# Each character class is identified by a representative character.
LETTER, NUMBER, OTHER, SPACE = "a", "1", "!", " "
# Suffixes that the byte-level pre-tokenizer splits into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

NEW_WORD = ((b"", b"", 0),)
START_STATE = (None, "", NEW_WORD)

SLOT_BITS = 22
EMPTY_SLOT = -1
# A packed transition stores the next state ID in the high bits and the count plus this bias in the low byte.
COUNT_BIAS = 128


def read_tokenizer(content: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """The merges in order and the added tokens of a ``tokenizers`` JSON file that holds a plain byte-level BPE."""
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin1 = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
    ):
        raise ValueError("Only a plain byte-level BPE tokenizer can be compiled.")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(symbol.translate(to_latin1).encode("latin-1") for symbol in pair)
        for pair in pairs
    ]
    return merges, [token["content"] for token in added_tokens]


class Transducer:
    """Lazily compiled transducer that stores transitions in an open-addressing hash table for vectorized lookup."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = {left + right for left, right in merges} | {
            bytes([byte]) for byte in range(256)
        }
        self.unfinished = {
            token[:end] for token in self.tokens for end in range(1, len(token))
        }
        self.keys = np.empty(1 << SLOT_BITS, np.int64)
        self.moves = np.empty(1 << SLOT_BITS, np.int32)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled transitions. The start state always has ID 0."""
        self.keys.fill(EMPTY_SLOT)
        self.states, self.numbers, self.endings, self.compiled = (
            [START_STATE],
            {START_STATE: 0},
            {},
            0,
        )
        self.kind, self.follows = cache(_classify_character), cache(self._follows)

    def number(self, state: tuple) -> int:
        """Return the ID of a state, assigning one if the state is new."""
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its entry state, and return the exit states and token counts."""
        counts = np.full(len(states), -COUNT_BIAS * chunks.shape[1])
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self.moves[
                self._slots(states.astype(np.int64) << 21 | symbols)
            ]
            counts += transitions & 0xFF
            states = transitions >> 8
        return states, counts

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - SLOT_BITS).view(np.int64)
        misses = np.flatnonzero(self.keys[slots] != keys)
        while len(misses):
            is_occupied = self.keys[slots[misses]] != EMPTY_SLOT
            to_insert = misses[~is_occupied]
            for slot, key in dict(
                zip(slots[to_insert].tolist(), keys[to_insert].tolist())
            ).items():
                state, count = self._read(self.states[key >> 21], chr(key & 0x1FFFFF))
                self.keys[slot], self.moves[slot] = (
                    key,
                    self.number(state) << 8 | count + COUNT_BIAS,
                )
                self.compiled += 1
            slots[misses] = (slots[misses] + is_occupied) % len(self.keys)
            misses = misses[self.keys[slots[misses]] != keys[misses]]
        return slots

    def _read(self, state: tuple, character: str) -> tuple[tuple, int]:
        """Consume one character, and return the next state and the change in token count."""
        run_class, pending, word_state = state
        char_class = self.kind(character)
        if not pending:
            if char_class is None:
                return START_STATE, int(character == SPECIAL)
            if char_class == SPACE or (character == "'" and run_class != OTHER):
                return (char_class, character, NEW_WORD), 0
            word_state, count = self._extend(
                word_state if char_class == run_class else NEW_WORD, character
            )
            return (char_class, "", word_state), count

        if run_class == SPACE and char_class in (SPACE, None):
            word_state, count = self._extend(word_state, pending)
            return (
                ((SPACE, character, word_state), count)
                if char_class
                else (START_STATE, count + (character == SPECIAL))
            )
        if pending == " ":
            word_state, count = self._extend(NEW_WORD, pending + character)
            return (char_class, "", word_state), count
        if pending + character in CONTRACTIONS:
            return START_STATE, self._extend(NEW_WORD, pending + character)[1]
        if any(
            contraction.startswith(pending + character) for contraction in CONTRACTIONS
        ):
            return (run_class, pending + character, NEW_WORD), 0

        # The buffered characters match no special case, so each starts a new word of its own character class.
        flushed = [self._extend(NEW_WORD, pending_char) for pending_char in pending]
        state, count = self._read(
            (self.kind(pending[-1]), "", flushed[-1][0]), character
        )
        return state, count + sum(count for _, count in flushed)

    def _extend(self, word_state: tuple, characters: str) -> tuple[tuple, int]:
        """Append characters to a word, and return its new BPE state and the change in token count."""
        total_delta = 0
        token_prefixes = self.unfinished
        intern = self.endings.setdefault
        for byte in characters.encode():
            candidates = [
                (suffix + bytes((byte,)), prev_token, rel_count)
                for suffix, prev_token, rel_count in word_state
            ]
            last_token, _, rel_count = next(
                entry
                for entry in candidates
                if entry[0] in self.tokens and self.follows(entry[1], entry[0])
            )
            delta = rel_count + 1
            suffixes = [
                (suffix, prev_token, rel_count - delta)
                for suffix, prev_token, rel_count in candidates
                if suffix in token_prefixes
            ]
            suffixes.append((b"", last_token, 0))
            word_state, total_delta = (
                tuple(map(intern, suffixes, suffixes)),
                total_delta + delta,
            )
        return word_state, total_delta

    def _follows(self, prev_token: bytes, token: bytes) -> bool:
        symbols = [bytes((byte,)) for byte in prev_token + token]
        *_, (merged, _) = merge_steps(
            symbols, lambda *pair: self.ranks.get(pair, math.inf)
        )
        return merged == ((prev_token, token) if prev_token else (token,))


def _classify_character(character: str) -> str | None:
    """Classify a character using the pre-tokenizer's Unicode tables, which may differ from Python's."""
    if character in (END, SPECIAL):
        return None
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class in (LETTER, NUMBER, OTHER)
            if len(pre_tokenize(char_class + character)) == 1
        ),
        SPACE,
    )
