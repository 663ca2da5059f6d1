"""Heuristic quality filtering backed by a ledger of per-document rule results.

Texts are scanned once. The ledger stores each document's metrics and a bitmask of failed rules, so applying or
changing a policy and running rule ablations need only bitwise operations, without rescanning the text.
The rules are stored in the bitmask column's metadata, which Parquet preserves, so an old ledger is never
interpreted using newer rules.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from flagfall.llm import arrays
from flagfall.llm.tables import with_struct_fields
from flagfall.llm.texts import (
    Spans,
    Texts,
    apply_kernel,
    to_struct_array,
    is_utf8_start_byte,
)

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs twice or more",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines whose first word is a dash, a star or a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_distinct_words": "different words",
    "n_letters": "code points that are A-Z, a-z or beyond ASCII",
    "n_capitals": "characters A-Z",
}
SYMBOLS = b"#*$%&|<>"
BULLETS = ("-", "*", "•")
ELLIPSES = ("...", "…")
REPEAT_WINDOW = 8

# SQL failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "small_vocabulary": "n_distinct_words * n_distinct_words < n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
}
MAX_RULES = 63


@dataclass(frozen=True)
class Policy:
    """A filtering policy that allows no ``fatal`` rule failures and at most ``tolerance`` ``minor`` ones."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column, rules: Mapping[str, str] = RULES) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        fatal, minor = (
            failures.bitwiseAND(rule_mask(names, rules))
            for names in (self.fatal, self.minor)
        )
        return (fatal == 0) & (bit_count(minor) <= self.tolerance)


MINIMAL = Policy("v1", fatal=("too_short", "repeated_passages"))
STANDARD = Policy(
    "v2",
    fatal=(
        *MINIMAL.fatal,
        "many_symbols",
        "small_vocabulary",
        "few_letters",
        "mostly_capitals",
    ),
    minor=("odd_word_length", "repeated_lines", "mostly_bullets", "many_ellipses"),
    tolerance=1,
)
STRICT = Policy("v3", fatal=(*STANDARD.fatal, *STANDARD.minor))
POLICIES = (MINIMAL, STANDARD, STRICT)


def rule_mask(names: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """Return the bitmask for the named rules."""
    if unknown := sorted(set(names) - set(rules)):
        raise ValueError(f"There are no rules named {unknown}.")
    return sum(1 << bit for bit, name in enumerate(rules) if name in names)


def build_rule_ledger(
    documents: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return each row's ``doc_id``, the ``MEASUREMENTS`` of its full ``text``, and a ``failures`` bitmask.

    Null text is treated as empty, and a condition that evaluates to null is not a failure. Every row is included,
    even duplicates and rows with a null id. Other columns are ignored, and empty input gives an empty ledger.
    """
    metrics = documents.select(
        "doc_id", _measurements_column().alias("measured")
    ).select("doc_id", "measured.*")
    return apply_rules(metrics, rules)


def apply_rules(ledger: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Compute ``failures`` from a ledger's metrics, for example after a threshold change. No text is needed."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"A ledger has room for {MAX_RULES} rules.")
    bits = (
        when(expr(condition), 1 << bit).otherwise(0)
        for bit, condition in enumerate(rules.values())
    )
    failures = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long"))
    metadata = {"rules": list(rules), "conditions": list(rules.values())}
    return ledger.withColumn("failures", failures).withMetadata("failures", metadata)


def get_ledger_rules(ledger: DataFrame) -> Mapping[str, str]:
    """Return a ledger's rules in bit order, or ``RULES`` if its storage format dropped the column metadata."""
    metadata = ledger.schema["failures"].metadata
    return (
        dict(zip(metadata["rules"], metadata["conditions"]))
        if "rules" in metadata
        else RULES
    )


def apply_policy(
    ledger: DataFrame, policy: Policy = STANDARD, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version to a ledger. ``rules`` defaults to the ledger's own rules."""
    is_kept = policy.keeps(col("failures"), rules or get_ledger_rules(ledger))
    return with_struct_fields(
        ledger, struct(is_kept.alias("kept"), lit(policy.version).alias("policy"))
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return the rows that pass the policy, without a shuffle. Input columns are preserved regardless of name."""
    metrics = documents.select(
        struct("*").alias("row"), _measurements_column().alias("measured")
    )
    ledger = apply_rules(metrics.select("row", "measured.*"), rules)
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the impact of each rule under each policy. ``rules`` defaults to the ledger's own rules.

    ``documents`` is the total count, ``failed`` counts those that fail the rule, and ``kept`` those that pass the
    policy. ``kept_without`` and ``kept_if_fatal`` count those that would pass if the rule were ignored or fatal.
    ``always_with`` is the bitmask of other rules that fail whenever this one does, or null if it never fails.
    Everything is derived from one count per distinct bitmask. An empty ledger gives no rows.
    """
    rules = rules or get_ledger_rules(ledger)
    mask_counts = ledger.groupBy("failures").count()
    failures = col("failures")
    rule_bits = array(
        *(
            struct(lit(name), lit(1 << bit).cast("long"))
            for bit, name in enumerate(rules)
        )
    )
    by_rule = mask_counts.select("*", inline(rule_bits).alias("rule", "bit"))
    rule_failed = failures.bitwiseAND(col("bit")) != 0
    other_failures = failures.bitwiseAND(bitwise_not("bit"))
    outcomes = [
        struct(lit(p.version), p.keeps(failures, rules), p.keeps(other_failures, rules))
        for p in policies
    ]
    by_policy = by_rule.select(
        "*", inline(array(*outcomes)).alias("policy", "keeps", "keeps_without")
    )
    count_conditions = {
        "documents": lit(True),
        "failed": rule_failed,
        "kept": col("keeps"),
        "kept_without": col("keeps_without"),
        "kept_if_fatal": col("keeps") & ~rule_failed,
    }
    return by_policy.groupBy("policy", "rule").agg(
        *(
            F.sum(col("count") * condition.cast("long")).alias(name)
            for name, condition in count_conditions.items()
        ),
        bit_and(when(rule_failed, other_failures)).alias("always_with"),
    )


def _measurements_column() -> Column:
    return apply_kernel(
        _measure_texts,
        col("text").cast("string"),
        ", ".join(f"{name} long" for name in MEASUREMENTS),
    )


def _measure_texts(column: pa.Array) -> pa.StructArray:
    texts = Texts.of(column)
    words, lines = texts.words(), texts.lines()
    word_hashes = texts.hashes(words)
    word_text_indices = arrays.parent_indices(words.counts)
    first_words, end_words = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_words = end_words > first_words
    line_text_indices = arrays.parent_indices(lines.counts)[has_words]
    last_words = end_words[has_words] - 1
    suffix_ends = words.ends[last_words]
    suffix_hashes = arrays.hash_spans(
        texts.data, np.maximum(suffix_ends - 3, words.starts[last_words]), suffix_ends
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return arrays.row_sums(mask, texts.offsets)

    def count_by_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(column))

    return to_struct_array(
        n_words=words.counts,
        word_chars=count_bytes(is_utf8_start_byte(texts.data) & ~texts.spaces()),
        n_symbols=count_bytes(
            reduce(np.logical_or, (texts.data == symbol for symbol in SYMBOLS))
        ),
        n_dup_lines=count_by_text(line_text_indices)
        - count_by_text(
            _distinct_hash_text_indices(
                texts.hashes(lines)[has_words], line_text_indices
            )
        ),
        n_repeat_words=_count_repeated_words(words, word_hashes, word_text_indices),
        n_lines=count_by_text(line_text_indices),
        n_bullet_lines=count_by_text(
            line_text_indices[
                np.isin(word_hashes[first_words[has_words]], _hash_words(BULLETS))
            ]
        ),
        n_ellipsis_lines=count_by_text(
            line_text_indices[np.isin(suffix_hashes, _hash_words(ELLIPSES))]
        ),
        n_distinct_words=count_by_text(
            _distinct_hash_text_indices(word_hashes, word_text_indices)
        ),
        n_letters=count_bytes(texts.lower().within("a", "z") | (texts.data >= 0xC0)),
        n_capitals=count_bytes(texts.within("A", "Z")),
    )


def _hash_words(words: Sequence[str]) -> np.ndarray:
    texts = Texts.of(pa.array(words))
    return texts.hashes(texts.words())


def _distinct_hash_text_indices(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the text index of each distinct (text, hash) pair."""
    keys = hashes + text_indices.view(np.uint64) * arrays.GOLDEN_GAMMA
    order = arrays.argsort_hashes(keys)
    return text_indices[order[arrays.run_offsets(keys[order])[:-1]]]


def _count_repeated_words(
    words: Spans, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    keys = (
        arrays.hash_windows(hashes, REPEAT_WINDOW)
        + text_indices.view(np.uint64) * arrays.GOLDEN_GAMMA
    )
    starts = starts[arrays.find_duplicate_indices(keys[starts])]
    covered_counts = np.minimum(np.diff(starts, append=len(hashes)), REPEAT_WINDOW)
    return arrays.row_sums(covered_counts, np.searchsorted(starts, words.offsets))
