import random

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from flagfall.llm import jobs, tables
from flagfall.llm.mixing import cyclic_weights, plan_mix, apply_mix_plan
from flagfall.session import setting
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns, split_words


def compute_expected_allocation(sizes, weights, volume, max_copies):
    capped = set()
    while True:
        remaining_budget = volume * sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        scale = remaining_budget / (
            sum(weights[source] for source in sizes.keys() - capped) or 1
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if scale * weights[source] > max_copies * sizes[source]
        }
        if not over_cap:
            return {
                name: max_copies * size if name in capped else scale * weights[name]
                for name, size in sizes.items()
            }
        capped |= over_cap


def test_source_mix_job_matches_reference_allocation(spark, data_dir):
    rows = (
        jobs.source_mix(spark, data_dir)
        .join(jobs.read(spark, data_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert list(rows["size"]) == [len(split_words(text)) for text in rows.text]
    sizes = rows.groupby("source")["size"].sum().to_dict()
    targets = compute_expected_allocation(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    for source, group in rows.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        assert list(group.target) == pytest.approx([targets[source]] * len(group))
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2
        assert group.copies.max() <= min(2, group.copies.min() + 1)
        assert list(group.taken) == list(group.copies * group["size"])


def test_sampling_rates_match_inclusion_probabilities(spark):
    priority = get(lit([1.0, 2.0, 4.0, 64.0]), col("doc_id").cast("int") % 4)
    plan = plan_mix(
        make_documents_df(spark, ["a b"] * 20_000),
        {"web": 1},
        volume=1.6,
        priority=priority,
    ).toPandas()
    by_priority = plan.groupby(plan.doc_id % 4)
    assert plan.copies.sum() == 32_000
    np.testing.assert_allclose(by_priority.inclusion.mean(), [0.2, 0.4, 0.8, 1])
    np.testing.assert_allclose(
        by_priority.copies.mean() - 1, [0.2, 0.4, 0.8, 1], atol=0.02
    )
    assert set(plan.copies[plan.doc_id % 4 == 3]) == {2}


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(spark, monkeypatch):
    rng = random.Random(6)
    texts = ["w " * rng.randrange(50) for _ in range(400)]
    sources = rng.choices(["a", "b", None, "unlisted"], k=400)
    docs_df = make_documents_df(spark, texts, sources=sources)
    weights = {"a": 3, "b": 1, None: 2}
    plan_df, reseeded_plan_df = (
        plan_mix(docs_df, weights, 0.8, seed=seed) for seed in (0, 1)
    )
    assert values(plan_df) != values(reseeded_plan_df)
    assert set(
        values(plan_df.join(docs_df, "doc_id").filter("copies > 0"), "source")
    ) == {"a", "b", None}
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert_same_rows(plan_mix(docs_df.repartition(5), weights, 0.8), plan_df)


def test_weights_follow_code_point_order_across_partitions(spark):
    names = sorted(["", "B", "a", "é", "￮", "😀", *(f"s{i}" for i in range(50))])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        weights_df = cyclic_weights(
            make_documents_df(spark, ["w"] * 57, sources=[None, *names]), (5, 2, 1)
        )
    assert dict(weights_df.collect()) == {
        name: (5, 2, 1)[i % 3] for i, name in enumerate([*names, None])
    }


def test_handles_edge_case_rows_capped_sources_and_empty_input(spark):
    texts = ["a b", "a b", "c", None, " ", "w " * 500_000]
    ids = [1, 1, None, 2, 3, 4]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids, ["x", "x", "x", "blank", "blank", None])
    )
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (5, 2, 1)), volume=3)
    assert values(plan_df, "doc_id", "target", "taken") == [
        (1, 4, 4),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1e6, 1e6),
    ]
    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert values(mixed_df, "doc_id", "copies") == [
        (1, "mine"),
        (1, "mine"),
        (4, "mine"),
        (4, "mine"),
    ]
    assert jobs.plan_standard_mix(make_documents_df(spark, [])).collect() == []
