import random
from fractions import Fraction

import pytest

from flagfall.llm import jaccard, jobs, jobs_sql, shingles
from flagfall.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.builders import values
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_jaccard_clusters(texts, width, threshold):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    sets = list(map(get_shingles, texts))
    min_similarity = Fraction(str(threshold))
    adjacency = [
        {
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        }
        for i, a in enumerate(sets)
    ]
    labels = list(range(len(texts)))
    while (
        new_labels := [
            min(labels[j] for j in {i, *neighbours})
            for i, neighbours in enumerate(adjacency)
        ]
    ) != labels:
        labels = new_labels
    return [(i, len(sets[i]), labels[i], len(adjacency[i])) for i in range(len(texts))]


def make_near_duplicate_corpus():
    """Generate borderline near-duplicates, exact duplicates, a transitive chain, shared boilerplate and edge cases."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tB",
        "a a a a a a",
        "a a a a a a a a a",
        "a",
    ]
    for num_words in (6, 30, 80, 300):
        original = make_random_text(rng, num_words)
        texts += [
            apply_random_edits(
                rng, original, rng.randrange(num_words // 25 + 2), vocabulary=4
            )
            for _ in range(40)
        ]
    texts += [make_random_text(rng, rng.randrange(12), vocabulary=2) for _ in range(60)]
    boilerplate = make_random_text(rng, 100)
    chain_words = make_random_text(rng, 400).split()
    texts += [
        f"{make_random_text(rng, rng.randrange(25))} {boilerplate}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 7)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_jaccard_join_matches_brute_force(spark, width, threshold):
    texts = make_near_duplicate_corpus()
    assert values(
        jaccard_join(make_documents_df(spark, texts), width, threshold)
    ) == brute_force_jaccard_clusters(texts, width, threshold)


def test_counts_each_link_once_with_small_tiles_and_common_shingles(spark, monkeypatch):
    monkeypatch.setattr(shingles, "MIN_COMMON_HOLDERS", 5)
    monkeypatch.setattr(shingles, "MAX_COMMON_SHINGLES", 300)
    texts = make_near_duplicate_corpus()
    assert values(
        jaccard_join(make_documents_df(spark, texts), 3, 0.75, block_load=20_000)
    ) == brute_force_jaccard_clusters(texts, 3, 0.75)


def test_disabling_link_counts_preserves_components_of_large_groups(spark):
    texts = make_near_duplicate_corpus()
    components_df = jaccard_join(
        make_documents_df(spark, texts), 3, 0.85, block_load=2048, count_links=False
    )
    assert values(components_df) == [
        row[:3] for row in brute_force_jaccard_clusters(texts, 3, 0.85)
    ]


def test_avoids_all_pairs_comparison_of_connected_near_duplicates(spark, monkeypatch):
    tile_row_counts, original_link = [], jaccard._link

    def link_spy(sets, tiled, similarity):
        tile_row_counts.append(tiled.count())
        return original_link(sets, tiled, similarity)

    monkeypatch.setattr(jaccard, "_link", link_spy)
    base_text = make_random_text(random.Random(3), 100)
    texts = [f"{base_text} visitor{i}" for i in range(1000)]
    components_df = jaccard_join(
        make_documents_df(spark, texts), block_load=40_960, count_links=False
    )
    assert values(components_df, "component_id") == [0] * len(texts)
    # Comparing all 50 blocks pairwise would replicate each shingle set to 50 tiles.
    assert sum(tile_row_counts) < 3 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(20)]
    long_text = make_random_text(rng, 300_000, 10**9)
    texts = [
        " ".join(words),
        " ".join(words[:17]),
        " ".join(words[4:]),
        long_text,
        f"{long_text} x",
        f"{long_text} {long_text[::-1]}",
    ]
    assert values(
        jaccard_join(make_documents_df(spark, texts), 1, 0.85), "component_id"
    ) == [0, 0, 2, 3, 3, 5]


def test_handles_edge_case_ids_and_preserves_extra_columns(spark):
    texts = ["a b", "a b", "a b", "a", "x", "x", None]
    ids = [7, 7, None, -3, -3, 2**62, 5]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    assert values(jaccard_join(docs_df)) == [
        (-3, 1, -3, 1),
        (5, 0, 5, 0),
        (7, 1, 7, 0),
        (2**62, 1, -3, 1),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text", "root") == [
        (-3, "x", "mine"),
        (5, None, "mine"),
        (7, "a b", "mine"),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)


def test_similar_documents_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.similar_documents(spark, data_dir), data_dir, jobs_sql.SIMILAR_DOCUMENTS
    )
