"""Information-theoretic PII sanitization, based on C-sanitization (Sánchez and Batet, 2016).

Masking an address is not enough if the surrounding words uniquely identify it. Each value detected by ``pii_patterns``
is a protected entity ``c`` with information content ``IC(c) = -log2 p(c)``. A term ``t`` discloses
``PMI(c; t) = log2(p(c, t) / (p(c) p(t)))`` bits of it, where probabilities are relative document frequencies. A term
that discloses at least ``IC(c) / strictness`` is generalized if that brings it below the threshold, or else redacted.

Every entity is scored. If an entity and a term co-occur in only one distinct text, however often duplicated, this may
be chance, so the estimate is smoothed by counting one extra document that contains the term but not the entity.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    bit_xor,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    inline,
    log2,
    md5,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from flagfall.llm import arrays
from flagfall.llm.parcels import Batches
from flagfall.llm.pii_patterns import PREFILTER_PATTERN, KINDS, Mention, find_mentions
from flagfall.llm.tables import salted_join, settled
from flagfall.llm.texts import (
    Spans,
    Texts,
    apply_kernel,
    is_utf8_start_byte,
    bounded_slices,
)
from flagfall.operators.joins import MAX_BROADCAST_ROWS

SPAN_KINDS = (*KINDS, "listed", "term")
SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)
SANITIZED = pa.struct({"spans": pa.list_(SPAN), "sanitized_text": pa.string()})
REMOVED = "[REDACTED]"


@dataclass(frozen=True)
class SanitizationConfig:
    """Settings for which entities to protect and how strictly.

    ``listed`` adds custom entities, such as names or diagnoses. A term and an entity must co-occur in ``min_texts``
    distinct texts to count as related; values above 1 leave terms that disclose rarer entities unmasked.
    ``broader`` maps a lowercase term to its generalization. Other terms are truncated to their first
    ``stem_characters`` characters, for example a postcode to its district.
    """

    strictness: float = 1.25
    min_texts: int = 1
    listed: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_characters: int = 3

    def mentions(self, text: str) -> list[Mention]:
        """Find all mentions of protected entities in a text."""
        mentions = list(find_mentions(text))
        if self.listed:
            listed_pattern = "|".join(
                map(re.escape, sorted(self.listed, key=len, reverse=True))
            )
            matches = re.finditer(
                rf"(?<!\w)(?:{listed_pattern})(?!\w)", text, re.IGNORECASE
            )
            mentions += [
                Mention("listed", *match.span(), match[0].lower()) for match in matches
            ]
        return mentions

    def terms(self, texts: Texts) -> tuple[Spans, np.ndarray]:
        """Return the spans of alphanumeric terms and one (term hash, generalization hash) row per term."""
        texts = texts.lower()
        spans = texts.runs(
            texts.within("a", "z") | texts.within("0", "9") | (texts.data >= 0x80)
        )
        term_hashes = texts.hashes(spans)
        stem_ends = spans.starts
        for _ in range(self.stem_characters):
            lead = texts.data[stem_ends]
            stem_ends = np.minimum(
                stem_ends + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0),
                spans.ends,
            )
        generalized_hashes = ~arrays.hash_spans(texts.data, spans.starts, stem_ends)
        if self.broader:
            pairs = Texts.of(
                pa.array([term for pair in self.broader.items() for term in pair])
            ).lower()
            source_hashes, target_hashes = pairs.hashes(pairs.lines()).reshape(-1, 2).T
            match_indices = arrays.SortedHashIndex(source_hashes).find(term_hashes)
            generalized_hashes = np.where(
                match_indices < 0, generalized_hashes, target_hashes[match_indices]
            )
        return spans, np.stack([term_hashes, generalized_hashes], axis=1).view(np.int64)


def sanitize(
    documents: DataFrame, config: SanitizationConfig = SanitizationConfig()
) -> DataFrame:
    """Add ``sanitized_text`` and ``spans``, an array of (``kind``, ``start``, ``end``, ``replacement``) structs.

    Spans use end-exclusive code point offsets and are sorted by start, then in ``SPAN_KINDS`` order. Terms are
    replaced only in texts that mention the entity they disclose, so texts without entities are unchanged. Null text
    stays null and has no spans. Every row, including duplicates, is preserved and counts as a document. Only the two
    output columns are overwritten. Texts are never truncated, and only those containing an entity are shuffled.
    """
    text = col("text").cast("string")
    scanned = documents.select(
        struct("*").alias("row"),
        text,
        _extract_entities(text, config).alias("entities"),
    )
    pii_docs = settled(
        scanned.filter("size(entities) > 0").select("row", "entities", _text_key())
    )
    risky_terms = _find_risky_terms(
        documents.select(text),
        pii_docs.select("text_key", "entities", "row.text"),
        config,
    )

    @arrow_udf(from_arrow_type(SANITIZED))
    def sanitize_udf(texts: pa.Array, terms: pa.Array) -> pa.Array:
        rows = zip(_iter_strings(texts), terms)
        return pa.array(
            [
                _sanitize_text(content, hashes.as_py(), config)
                for content, hashes in rows
            ],
            SANITIZED,
        )

    salt_cols = [
        f"row.`{column.name}`"
        for column in documents.schema
        if "map<" not in column.dataType.simpleString()
    ]
    sanitized = salted_join(
        pii_docs, risky_terms, ["text_key"], salt_cols, "left"
    ).select(
        "row", sanitize_udf(col("row.text").cast("string"), "terms").alias("result")
    )
    passthrough = struct(
        array().alias("spans"), col("text").alias("sanitized_text")
    ).cast(sanitize_udf.returnType)
    results = (
        scanned.filter("size(entities) = 0")
        .select("row", passthrough.alias("result"))
        .union(sanitized)
    )
    updated_row = col("row")
    for name in SANITIZED.names:
        updated_row = updated_row.withField(name, col("result")[name])
    return results.select(updated_row.alias("row")).select("row.*")


def _text_key() -> Column:
    return unhex(md5("text")).alias("text_key")


def _iter_strings(column: pa.Array) -> Iterator[str]:
    return (
        content.as_py().decode(errors="replace")
        for content in column.cast(pa.binary()).fill_null(b"")
    )


def _extract_entities(text: Column, config: SanitizationConfig) -> Column:
    """Return the distinct entities mentioned in each text, formatted as ``kind:value``."""

    def extract_batch(column: pa.Array) -> pa.Array:
        candidates = np.flatnonzero(
            pc.match_substring_regex(
                column, "" if config.listed else PREFILTER_PATTERN
            ).fill_null(False)
        )
        entities = [[]] * len(column)
        for row, content in zip(candidates, _iter_strings(column.take(candidates))):
            entities[row] = sorted(
                {
                    f"{mention.kind}:{mention.value}"
                    for mention in config.mentions(content)
                }
            )
        return pa.array(entities, pa.list_(pa.string()))

    return apply_kernel(extract_batch, text, "array<string>")


def _extract_term_sets(
    column: pa.Array, config: SanitizationConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term and generalization hashes as a ragged array of (values, lengths)."""
    spans, hashes = config.terms(Texts.of(column))
    hashes = hashes.ravel()
    offsets = 2 * spans.offsets
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    unique_indices = arrays.run_offsets(
        hashes, arrays.parent_indices(2 * spans.counts)
    )[:-1]
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def _document_frequencies(texts: DataFrame, config: SanitizationConfig) -> DataFrame:
    """Compute ``n_term``, the corpus-wide document frequency of each ``term``."""

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches):
            for row_slice in bounded_slices(column):
                terms, counts = np.unique(
                    _extract_term_sets(column[row_slice], config)[0], return_counts=True
                )
                yield pa.record_batch({"term": terms, "n_term": counts})

    return (
        texts.mapInArrow(count_terms, "term long, n_term long")
        .groupBy("term")
        .agg(F.sum("n_term").alias("n_term"))
    )


def _find_risky_terms(
    corpus: DataFrame, holders: DataFrame, config: SanitizationConfig
) -> DataFrame:
    """Return, per ``text_key``, the ``terms`` that reach the disclosure threshold for an entity in that text."""
    n_docs = corpus.count()
    texts = holders.groupBy("text_key", "entities").agg(count("*").alias("copies"))
    mentions = settled(
        texts.select("text_key", "copies", explode("entities").alias("entity"))
    )
    has_min_support = count("*") >= config.min_texts
    # Entities that occur in exactly the same texts, such as the entries of a directory, are scored as one.
    entities = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("text_key")).alias("whereabouts"),
        F.sum("copies").alias("n_entity"),
        has_min_support.alias("supported"),
    )
    supported_mentions = salted_join(
        mentions, entities.filter("supported"), ["entity"], ["text_key"]
    )
    entity_set = collect_set(
        struct(col("whereabouts").alias("entity"), "n_entity")
    ).alias("named")
    text_entities = settled(
        supported_mentions.groupBy("text_key", "copies").agg(entity_set)
    )

    def discloses_entity(n_joint: Column, smoothing: Column | int = 0) -> Column:
        information = -log2(col("n_entity") / n_docs)
        return (
            information + log2(n_joint / (col("n_term") + smoothing))
            >= information / config.strictness
        )

    # Prune terms that are too frequent to disclose an entity even if they occurred in all of its documents.
    may_disclose = discloses_entity(col("n_entity"))
    frequencies = settled(
        _document_frequencies(corpus, config).filter(col("n_term") >= config.min_texts)
    )
    (n_occurrences,) = frequencies.agg(F.sum("n_term")).first()
    # Safe to broadcast: fewer than MAX_BROADCAST_ROWS terms can each exceed this fraction of all occurrences.
    frequent_terms = broadcast(
        frequencies.filter(col("n_term") > (n_occurrences or 0) / MAX_BROADCAST_ROWS)
    )

    # A term too frequent to disclose a text's most frequent entity cannot disclose the rest; drop it before shuffling.
    max_counts = text_entities.select(
        "text_key", array_max("named.n_entity").alias("n_entity")
    )
    distinct_texts = (
        holders.select("text_key", col("text").cast("string"))
        .distinct()
        .join(max_counts, "text_key")
    )
    term_sets = apply_kernel(
        lambda column: arrays.to_list_array(*_extract_term_sets(column, config)),
        "text",
        "array<long>",
    )
    terms = distinct_texts.withColumn("set", term_sets).select(
        "text_key", "n_entity", explode("set").alias("term")
    )
    candidates = terms.join(frequent_terms, "term", "left").filter(
        col("n_term").isNull() | may_disclose
    )
    term_counts = salted_join(
        settled(candidates.select("text_key", "term")),
        frequencies,
        ["term"],
        ["text_key"],
    )

    joined = term_counts.join(text_entities, "text_key").select(
        "text_key", "copies", "term", "n_term", inline("named")
    )
    pairs = settled(joined.filter(may_disclose & (col("n_entity") < n_docs)))
    is_risky = has_min_support & discloses_entity(
        F.sum("copies"), smoothing=(count("*") == 1).cast("int")
    )
    risk_flags = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(
        is_risky.alias("risky")
    )
    risky_pairs = salted_join(
        pairs,
        risk_flags.filter("risky").select("entity", "term"),
        ["entity", "term"],
        ["text_key"],
    )
    return risky_pairs.groupBy("text_key").agg(collect_set("term").alias("terms"))


def _sanitize_text(
    text: str, risky_hashes: list[int] | None, config: SanitizationConfig
) -> dict:
    spans = [
        (kind, start, end, f"[{kind.upper()}]")
        for kind, start, end, _ in config.mentions(text)
    ]
    if risky_hashes:
        spans += _find_term_spans(text, risky_hashes, spans, config)
    spans.sort(key=lambda span: (span[1], SPAN_KINDS.index(span[0])))
    parts, position = [], 0
    for _, start, end, replacement in spans:
        if end > position:
            parts += [text[position:start], replacement]
            position = end
    return {"spans": spans, "sanitized_text": "".join([*parts, text[position:]])}


def _find_term_spans(
    text: str,
    risky_hashes: list[int],
    masked_spans: list[tuple],
    config: SanitizationConfig,
) -> list[tuple]:
    """Return a replacement span for each risky term that is not already fully masked."""
    is_masked = np.zeros(len(text), bool)
    for _, start, end, _ in masked_spans:
        is_masked[start:end] = True
    encoded = Texts.of(pa.array([text]))
    terms, hashes = config.terms(encoded)
    is_risky = np.isin(hashes, risky_hashes)
    char_offsets = arrays.lengths_to_offsets(is_utf8_start_byte(encoded.data))
    spans = []
    for term_index in np.flatnonzero(is_risky[:, 0]):
        start = int(char_offsets[terms.starts[term_index]])
        end = int(char_offsets[terms.ends[term_index]])
        word = text[start:end]
        stem = (
            f"{word[: config.stem_characters]}*"
            if len(word) > config.stem_characters
            else REMOVED
        )
        generalization = config.broader.get(word.encode().lower().decode(), stem)
        if not is_masked[start:end].all():
            spans.append(
                (
                    "term",
                    start,
                    end,
                    REMOVED if is_risky[term_index, 1] else generalization,
                )
            )
    return spans
