"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re

import pytest

from flagfall.llm import jobs, pii
from flagfall.llm.pii import SanitizationConfig, sanitize
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(digits):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_matches(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df):
    return [
        [tuple(span)[:3] for span in spans]
        for _, spans in values(df, "doc_id", "spans")
    ]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "10.0.0.1",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        *"@.+- 19xé😀٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)),
    ]
    sanitized_df = sanitize(
        make_documents_df(spark, texts), SanitizationConfig(min_texts=len(texts))
    )
    assert collect_spans(sanitized_df) == list(map(plain_matches, texts))


@pytest.mark.parametrize("broadcast_limit", [400, 1_000_000])
def test_term_spans_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(pii, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(2)
    vocabulary = [
        "".join(random.Random(seed).choices("abcé", k=5)) for seed in range(300)
    ]
    texts = [" ".join(rng.choices(vocabulary, k=6)) for _ in range(300)]
    for person in range(12):
        correlated_terms = rng.sample(vocabulary, 4)
        texts += [
            " ".join(
                [
                    *rng.sample(correlated_terms, 2),
                    rng.choice(vocabulary),
                    f"😀 p{person}@x.org",
                ]
            )
            for _ in range(person)
        ]
    texts += texts[-3:]

    terms_by_doc = [
        list(re.finditer("[a-z0-9\x80-\U0010ffff]+", text)) for text in texts
    ]
    expected = []
    for text, doc_terms in zip(texts, terms_by_doc):
        expected.append(doc_spans := plain_matches(text))
        for _, start, end in list(doc_spans):
            entity_docs = {
                doc_id
                for doc_id, other_text in enumerate(texts)
                if other_text.endswith(f" {text[start:end]}")
            }
            for term in (term for term in doc_terms if term.start() < start):
                term_docs = {
                    doc_id
                    for doc_id, matches in enumerate(terms_by_doc)
                    if term[0] in (match[0] for match in matches)
                }
                shared_docs = entity_docs & term_docs
                smoothing = len({texts[doc_id] for doc_id in shared_docs}) == 1
                pmi = math.log2(
                    len(shared_docs)
                    * len(texts)
                    / len(entity_docs)
                    / (len(term_docs) + smoothing)
                )
                threshold = math.log2(len(texts) / len(entity_docs)) / 1.25
                if pmi >= threshold:
                    doc_spans.insert(-1, ("term", *term.span()))
    assert 10 < sum(len(spans) > 1 for spans in expected) < 69
    assert collect_spans(sanitize(make_documents_df(spark, texts))) == expected


def test_generalizes_or_redacts_quasi_identifiers_and_preserves_clean_texts(spark):
    clean_texts = [f"a doctor in the city of Brighton saw case {i}" for i in range(200)]
    identifying_texts = [
        f"Jo Bloggs, a Hepatologist in Brixham of Zyzzyx, saw case {suffix}"
        for suffix in ("a", "the", "of")
    ]
    duplicate_texts = ["a quokka saw 10.1.2.3"] * 5
    config = SanitizationConfig(
        listed=["jo bloggs"], broader={"hepatologist": "doctor"}
    )
    sanitized_df = sanitize(
        make_documents_df(
            spark, [*identifying_texts, *duplicate_texts, "Zyzzyx", *clean_texts]
        ),
        config,
    )
    texts = [text for _, text in values(sanitized_df, "doc_id", "sanitized_text")]
    assert texts[0] == "[LISTED], a doctor in Bri* of [REDACTED], saw case a"
    assert texts[3:] == ["a [REDACTED] saw [IP]"] * 5 + ["Zyzzyx", *clean_texts]


def test_single_document_entity_masks_quasi_identifiers_but_not_chance_cooccurrences(
    spark,
):
    clean_texts = ["write to the quay at noon"] * 198 + ["tomorrow"]
    sanitized_df = sanitize(
        make_documents_df(
            spark, ["write to Quarrendon at jq@example.org tomorrow", *clean_texts]
        )
    )
    texts = [text for _, text in values(sanitized_df, "doc_id", "sanitized_text")]
    assert texts == ["write to Qua* at [EMAIL] tomorrow", *clean_texts]


def test_long_runs_take_linear_time_and_overlapping_spans_are_fully_redacted(spark):
    texts = [
        "a" * 10**6 + " @ x@y.z",
        "1" * 10**6 + " .1.2.3.4",
        "1 " * 500_000,
        "mail 1.2.3.4@host.org now",
    ]
    sanitized_df = sanitize(make_documents_df(spark, texts))
    assert [[kind for kind, *_ in spans] for spans in collect_spans(sanitized_df)] == [
        ["email"],
        ["ip"],
        [],
        ["email", "ip"],
    ]
    assert values(sanitized_df.filter("doc_id = 3"), "sanitized_text") == [
        "mail [EMAIL] now"
    ]


def test_near_duplicate_contact_lists_avoid_entity_term_cross_join(spark):
    contact_list = " ".join(f"name{i} box{i}@example.org" for i in range(10_000))
    sanitized_df = sanitize(
        make_documents_df(
            spark, [f"{contact_list} edition {i}" for i in range(3)] + ["edition"] * 50
        )
    )
    assert values(
        sanitized_df.filter("doc_id < 4").selectExpr("size(spans) AS spans")
    ) == [0, *[20_000] * 3]


def test_handles_duplicates_nulls_extra_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, ["a@b.c", "a@b.c", None, "a@b.c"], [1, 1, 2, None])
    )
    sanitized_df = sanitize(df.selectExpr("*", "0 AS spans"))
    assert sanitized_df.columns == [*df.columns, "spans", "sanitized_text"]
    assert values(sanitized_df, "doc_id", "sanitized_text") == [
        (None, "[EMAIL]"),
        *[(1, "[EMAIL]")] * 2,
        (2, None),
    ]
    assert set(values(sanitized_df, "terms")) == {"mine"}
    assert sanitize(make_documents_df(spark, [])).collect() == []


def test_personal_data_job_counts_and_hashes_matches(spark, data_dir):
    texts = dict(values(jobs.read(spark, data_dir, "documents"), "doc_id", "text"))
    rows = jobs.personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = plain_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in matches]
        assert list(row[1:5]) == [
            sum(kind == span[0] for span in matches) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialized_spans
        assert matches or not row.spans
