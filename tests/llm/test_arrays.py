from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from flagfall.llm import arrays, tables
from flagfall.llm.components import connected_components
from flagfall.llm.parcels import PACKED_SCHEMA, ShuffleChannel
from flagfall.llm.texts import Texts
from tests.builders import values
from tests.llm.corpus import split_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
hashes = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9))


@deterministic_settings
@given(hashes, hashes)
def test_hash_helpers_are_exact_for_skewed_values(keys, probes):
    array = np.array(keys, np.uint64)
    assert (
        arrays.argsort_hashes(array).tolist()
        == np.argsort(array, kind="stable").tolist()
    )
    assert arrays.find_duplicate_indices(array).tolist() == [
        i for i, key in enumerate(keys) if keys.count(key) > 1
    ]
    distinct = list(dict.fromkeys(keys))
    indices = arrays.SortedHashIndex(np.array(distinct, np.uint64)).find(
        np.array(probes + keys, np.uint64)
    )
    assert indices.tolist() == [
        distinct.index(probe) if probe in distinct else -1 for probe in probes + keys
    ]


@deterministic_settings
@given(st.lists(st.none() | st.text("ab\0é \n\t\x1c", max_size=40), min_size=2))
def test_word_hashes_match_only_for_equal_words(column):
    texts = Texts.of(pa.array(column, pa.string())[1:])
    spans = texts.words()
    words = [word for text in column[1:] for word in split_words(text)]
    assert spans.counts.tolist() == [len(split_words(text)) for text in column[1:]]
    assert texts.lines().counts.tolist() == [
        (text or "").count("\n") + 1 for text in column[1:]
    ]
    assert (
        len(set(words))
        == len(set(texts.hashes(spans)))
        == len(set(zip(words, texts.hashes(spans), strict=True)))
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_fan_out": 2}, {"max_fan_out": 2, "max_tasks": 5}], ids=str
)
def test_shuffle_colocates_equal_keys_without_losing_records(spark, limits):
    record_dtype = np.dtype([("key", "<i8"), ("value", "<i4")])
    channel = ShuffleChannel(
        "numbers",
        record_dtype,
        lambda records: arrays.mix64(records["key"]),
        11,
        **limits,
    )

    def emit_records(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield from channel.send(channel.records(key=ids % 50, value=ids))

    def sum_by_key(records):
        keys = np.unique(records["key"])
        yield pa.record_batch(
            {
                "key": keys,
                "sum": [records["value"][records["key"] == key].sum() for key in keys],
            }
        )

    sums_df = channel.deliver(
        spark.range(1000, numPartitions=5).mapInArrow(emit_records, PACKED_SCHEMA),
        sum_by_key,
        "key long, sum long",
    )
    assert values(sums_df) == [(key, sum(range(key, 1000, 50))) for key in range(50)]


def test_deduplicate_by_id_breaks_ties_independently_of_row_order(spark):
    rows = [
        (1, "same", source, {source or "": 1}) for source in ("a", "b", None, "c")
    ] + [(1, "lesser", "z", {})]
    schema = "doc_id long, text string, source string, `odd.name` map<string, int>"
    rotated_dfs = (
        spark.createDataFrame(rows[shift:] + rows[:shift], schema).coalesce(1)
        for shift in range(3)
    )
    first, *others = (
        tables.deduplicate_by_id(df, "doc_id", "text").collect() for df in rotated_dfs
    )
    assert [row.text for row in first] == ["same"]
    assert others == [first, first]


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn("key", expr("if(id < 6000, 0, id)"))
    totals_df = tables.with_group_totals(
        skewed_df, ["key"], ["id"], size=(F.sum, lit(1))
    )
    joined_df = tables.salted_join(
        skewed_df,
        skewed_df.groupBy("key").agg(count("*").alias("size")),
        ["key"],
        ["id"],
    )
    for df in (totals_df, joined_df):
        with tables.setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            rows = df.select("size", spark_partition_id()).collect()
        assert Counter(size for size, _ in rows) == {6000: 6000, 1: 3000}
        assert max(Counter(partition_id for _, partition_id in rows).values()) < 3500


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_connected_components_handles_long_chain_star_and_cycles(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_limit)
    chain = np.random.default_rng(1).permutation(range(-5, 60)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots = dict(
        values(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    assert roots == dict.fromkeys(range(-4, 60), -5) | dict.fromkeys(
        [*range(501, 600), 999], 500
    ) | {801: 800}
