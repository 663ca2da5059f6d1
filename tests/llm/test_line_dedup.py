import math
import random

import pytest

from flagfall.llm import jobs, line_dedup, tables
from flagfall.llm.line_dedup import dedup_lines, repeated_lines
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def distance(left, right):
    row = range(len(right) + 1)
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def max_unedited_words(left, right, max_edits):
    """Return the maximum number of unchanged words when turning ``left`` into ``right`` within ``max_edits`` edits."""
    if abs(len(left) - len(right)) > max_edits:
        return -math.inf
    if not left or not right:
        return 0
    if left[0] == right[0]:
        return 1 + max_unedited_words(left[1:], right[1:], max_edits)
    return max(
        max_unedited_words(left[a:], right[b:], max_edits - 1)
        for a, b in [(1, 1), (1, 0), (0, 1)]
    )


def brute_force_line_dedup(texts, max_edits, min_words):
    seen, deduped_texts = [], []
    for text in texts:
        unique_lines = []
        for line in (text or "").split("\n"):
            words = split_words(line)
            candidates = (
                other
                for other in seen
                if other
                and max_unedited_words(words, other, max_edits) >= min_words - max_edits
            )
            if not words or not (
                words in seen
                or any(distance(words, other) <= max_edits for other in candidates)
            ):
                unique_lines.append(line)
            seen.append(words)
        deduped_texts.append(text and "\n".join(unique_lines))
    return list(enumerate(deduped_texts))


def make_duplicate_line_corpus():
    rng = random.Random(4)
    originals = [
        make_random_text(rng, rng.randint(1, 11), rng.choice([2, 3, 50]))
        for _ in range(40)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4), vocabulary=3)
        for _ in range(500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, 500, 5)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("max_edits", "min_words"), [(0, 8), (1, 8), (1, 1), (2, 5), (3, 7)]
)
def test_dedup_lines_matches_brute_force(spark, max_edits, min_words):
    texts = make_duplicate_line_corpus()
    deduped_df = dedup_lines(make_documents_df(spark, texts), max_edits, min_words)
    assert values(deduped_df, "doc_id", "text") == brute_force_line_dedup(
        texts, max_edits, min_words
    )


def test_falls_back_to_shuffle_join_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    texts = make_duplicate_line_corpus()
    assert values(
        dedup_lines(make_documents_df(spark, texts)), "doc_id", "text"
    ) == brute_force_line_dedup(texts, 1, 5)


def test_single_edit_is_duplicate_for_five_words_but_not_four(spark):
    texts = [
        "a b c d e",
        "a b x d e",
        "a b d e",
        "p q r s",
        "p q x s",
        "p q s",
        "p q r s t",
    ]
    assert values(
        repeated_lines(make_documents_df(spark, texts)), "doc_id", "earlier_doc_id"
    ) == [(1, 0), (2, 0), (6, 3)]


def test_line_one_deletion_below_min_words_matches_original(spark):
    texts = ["a b c d e f g h", "a b c e f g h"]
    assert values(repeated_lines(make_documents_df(spark, texts), min_words=8)) == [
        (1, 0, 0, 0, 1)
    ]


def test_each_duplicate_reports_earlier_line_and_edit_distance(spark):
    texts = make_duplicate_line_corpus()
    for doc_id, line_index, earlier_id, earlier_index, edits in values(
        repeated_lines(make_documents_df(spark, texts), 2, 3)
    ):
        line = texts[doc_id].split("\n")[line_index]
        earlier_line = texts[earlier_id].split("\n")[earlier_index]
        assert (earlier_id, earlier_index) < (doc_id, line_index)
        assert distance(split_words(line), split_words(earlier_line)) == edits <= 2


def test_verify_matches_drops_false_positives(spark):
    docs_df = make_documents_df(spark, ["a b c d", "b c d e\na b c e"]).select(
        "doc_id", "text"
    )
    matches_df = spark.createDataFrame(
        [(1, 0, 0, 0), (1, 1, 0, 0)], line_dedup.MATCH_SCHEMA
    )
    assert values(line_dedup._verify_matches(matches_df, docs_df, 1)) == [
        (1, 1, 0, 0, 1)
    ]


def test_handles_frequent_lines_long_lines_and_long_documents(spark):
    long_line = make_random_text(random.Random(5), 100_000)
    boilerplate = [
        f"this page was last changed by user {i} at noon\nmenu" for i in range(3000)
    ]
    long_doc = "\n".join(f"line {i % 30_000}" for i in range(60_000))
    texts = [
        long_line,
        f"{long_line} more",
        f"two {long_line} more words",
        "la " * 50_000,
        "la " * 49_999,
        long_doc,
        *boilerplate,
    ]
    deduped_df = dedup_lines(make_documents_df(spark, texts)).filter("text != ''")
    expected = [
        (0, long_line),
        (2, texts[2]),
        (3, texts[3]),
        (5, long_doc[: len(long_doc) // 2]),
        (6, boilerplate[0]),
    ]
    assert values(deduped_df, "doc_id", "text") == expected


def test_handles_edge_case_ids_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, ["a\nb", "a\nb", "c", "b\n\nc\nc", None], [-4, -4, None, 9, 3]
        )
    )
    deduped_df = dedup_lines(docs_df, removed_column="removed")
    assert deduped_df.columns == [*docs_df.columns, "removed"]
    assert values(deduped_df, "doc_id", "text", "removed", "lines") == [
        (-4, "a\nb", [], "mine"),
        (3, None, [], "mine"),
        (9, "\nc", [0, 3], "mine"),
    ]
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_unique_lines_job_removes_all_duplicates_and_is_idempotent(spark, small_dir):
    deduped_df = jobs.unique_lines(spark, small_dir)
    lines = [
        line
        for text in values(deduped_df, "text")
        for line in text.split("\n")
        if split_words(line)
    ]
    assert len(lines) == len(set(lines)) > 0
    assert repeated_lines(deduped_df).collect() == []
