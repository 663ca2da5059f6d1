import random
from collections import Counter

import pytest

from flagfall.llm import jobs, jobs_sql
from flagfall.llm import quality_rules as rules
from tests.builders import values
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.test_scale import get_plan_operators

VALID_TEXT = (
    "The ferry left at dawn and crossed a calm grey bay while gulls followed it.\n"
    "Most riders slept, though two children counted every buoy until they reached the pier."
)
# One synthetic failing text per rule.
INVALID_TEXTS_BY_RULE = {
    "too_short": "Only a few words here.",
    "repeated_passages": f"{VALID_TEXT} {VALID_TEXT}",
    "odd_word_length": " ".join(word * 9 for word in VALID_TEXT.split()),
    "many_symbols": VALID_TEXT.replace(" ", " | "),
    "repeated_lines": VALID_TEXT + "\nshare" * 5,
    "mostly_bullets": "• " + VALID_TEXT.replace("\n", "\n - "),
    "many_ellipses": VALID_TEXT.replace(".\n", "...\n") + " more… ",
    "small_vocabulary": " ".join(
        random.Random(1).choices(["red", "green", "blue", "pink"], k=30)
    ),
    "few_letters": make_random_text(random.Random(1), 40),
    "mostly_capitals": VALID_TEXT.upper(),
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    characters = "".join(words)
    return (
        len(words),
        len(characters),
        sum(character in "#*$%&|<>" for character in characters),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        len(lines),
        sum(split_words(line)[0] in ("-", "*", "•") for line in lines),
        sum(split_words(line)[-1].endswith(("...", "…")) for line in lines),
        len(set(words)),
        sum(character.isalpha() or not character.isascii() for character in characters),
        sum("A" <= character <= "Z" for character in characters),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        VALID_TEXT,
        VALID_TEXT,
        *INVALID_TEXTS_BY_RULE.values(),
        "a " * 8,
        "a " * 9,
        "x" * 5_000_000,
        make_random_text(rng, 200_000, 5),
    ]
    texts += [
        "".join(rng.choices("a  \n.-#É", k=rng.randrange(300))) for _ in range(200)
    ]
    ledger_df = rules.build_rule_ledger(make_documents_df(spark, texts))
    assert values(ledger_df, "doc_id", *rules.MEASUREMENTS) == [
        (i, *compute_expected_metrics(text)) for i, text in enumerate(texts)
    ]


def test_each_rule_sets_its_bit_and_policies_apply_to_stored_ledger(spark, tmp_path):
    rules.build_rule_ledger(
        make_documents_df(spark, [VALID_TEXT, *INVALID_TEXTS_BY_RULE.values()])
    ).write.parquet(str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    (_, valid_doc_failures), *invalid_rows = values(ledger_df, "doc_id", "failures")
    assert valid_doc_failures == 0
    assert all(
        failures & rules.rule_mask([name])
        for (_, failures), name in zip(invalid_rows, rules.RULES, strict=True)
    )
    kept_ids = [
        values(rules.apply_policy(ledger_df, policy).filter("kept"), "doc_id")
        for policy in rules.POLICIES
    ]
    assert kept_ids == [[0, *range(3, 11)], [0, 3, 5, 6, 7], [0]]


def test_stored_ledger_uses_saved_rules_and_supports_new_rules_without_source_texts(
    spark, tmp_path
):
    old_rules = dict(reversed(rules.RULES.items()))
    ledger_dir = str(tmp_path / "ledger")
    missing_data_dir = str(tmp_path / "absent")
    rules.build_rule_ledger(
        make_documents_df(
            spark, [VALID_TEXT, INVALID_TEXTS_BY_RULE["too_short"], VALID_TEXT.upper()]
        ),
        old_rules,
    ).write.parquet(ledger_dir)
    ledger_df = jobs.quality_ledger(spark, missing_data_dir, ledger_dir)
    assert list(rules.get_ledger_rules(ledger_df).items()) == list(old_rules.items())
    assert values(ledger_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, True, False),
        (2, False, False),
    ]
    ablations_df = jobs.rule_ablations(spark, missing_data_dir, ledger_dir).filter(
        "policy = 'v2' AND failed > 0"
    )
    assert values(ablations_df, "rule", "kept_without") == [
        ("mostly_capitals", 2),
        ("too_short", 2),
    ]
    relaxed_df = rules.apply_rules(
        ledger_df, rules.RULES | {"too_short": "n_words < 3"}
    )
    assert values(rules.apply_policy(relaxed_df).filter("kept"), "doc_id") == [0, 1]


def test_partially_written_ledger_is_rebuilt_then_reused(spark, tmp_path):
    make_documents_df(spark, [VALID_TEXT, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    failed_attempt_dir = tmp_path / "ledger" / "attempt_1"
    ledger_dir = str(tmp_path / "ledger")
    failed_attempt_dir.mkdir(parents=True)
    # Simulate an interrupted write with a truncated Parquet file.
    (failed_attempt_dir / "part-0.parquet").write_bytes(b"PAR1")
    for input_dir in (tmp_path, tmp_path / "absent"):
        assert values(
            jobs.quality_ledger(spark, str(input_dir), ledger_dir), "doc_id", "kept"
        ) == [(0, True), (1, False)]


def test_ablations_match_hand_computed_counts(spark):
    custom_rules = {"a": "n_words = 1", "b": "n_words = 2", "c": "n_words = 3"}
    ledger_df = spark.createDataFrame(
        [(mask,) for mask in (0, 0, 0b001, 0b010, 0b110, 0b110, 0b111)], "failures long"
    )
    policy = rules.Policy("trial", fatal=("a",), minor=("b", "c"), tolerance=1)
    assert values(rules.compute_ablations(ledger_df, [policy], custom_rules)) == [
        ("trial", "a", 7, 2, 3, 4, 3, 0),
        ("trial", "b", 7, 4, 3, 5, 2, 0),
        ("trial", "c", 7, 3, 3, 5, 3, 0b010),
    ]
    with pytest.raises(ValueError, match="no rules named"):
        rules.apply_policy(ledger_df, policy)


def test_filter_preserves_rows_and_computes_metrics_once(spark):
    df = with_conflicting_columns(
        make_documents_df(
            spark, [VALID_TEXT, VALID_TEXT, VALID_TEXT, None, ""], [1, 1, None, 2, 3]
        )
    )
    filtered_df = rules.filter_by_policy(df)
    assert filtered_df.columns == df.columns
    assert values(filtered_df, "doc_id", "kept") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert get_plan_operators(filtered_df).count("ArrowEvalPython") == 1
    assert rules.build_rule_ledger(df).count() == 5
    assert (
        rules.compute_ablations(
            rules.build_rule_ledger(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_quality_ledger_job_matches_sql_and_labels(spark, data_dir):
    ledger_df = jobs.quality_ledger(spark, data_dir)
    assert_matches_sql(
        ledger_df.select(ledger_df.columns[:7]), data_dir, jobs_sql.BASE_MEASUREMENTS
    )
    assert "Exchange" not in get_plan_operators(ledger_df)
    labeled_rows = values(
        ledger_df.join(jobs.read(spark, data_dir, "labels"), "doc_id"),
        "base_failed",
        "kept",
        "quality",
    )
    assert not any(base_failed and kept for base_failed, kept, _ in labeled_rows)
    assert (
        sum(
            kept != quality
            for base_failed, kept, quality in labeled_rows
            if not base_failed
        )
        < len(labeled_rows) / 100
    )


def test_ablation_job_matches_recomputation_with_rule_disabled(spark, small_dir):
    ledger_df = rules.build_rule_ledger(
        jobs.read(spark, small_dir, "documents"),
        rules.RULES | {"many_symbols": "false"},
    )
    ablations_df = jobs.rule_ablations(spark, small_dir).filter("rule = 'many_symbols'")
    expected = [
        (policy.version, rules.apply_policy(ledger_df, policy).filter("kept").count())
        for policy in rules.POLICIES
    ]
    assert values(ablations_df, "policy", "kept_without") == expected
