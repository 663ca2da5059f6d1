import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from flagfall.llm import jobs
from flagfall.llm.classifier import (
    FeatureConfig,
    SubwordClassifier,
    TrainingConfig,
    train_classifier,
)
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FAST_TRAINING_CONFIG = TrainingConfig(shards=2, passes=2, steps=600)
LABEL_SCHEMA = "doc_id long, label int"


def make_three_class_corpus(num_docs):
    """Generate texts of mostly unique words, where only the word suffix identifies the class."""
    rng = random.Random(1)
    stems_by_doc = (
        ["".join(rng.choices("bcdfglmnprst", k=6)) for _ in range(12)]
        for _ in range(num_docs)
    )
    return [
        " ".join(stem + ("ción", "heit", "ment")[i % 3] for stem in stems)
        for i, stems in enumerate(stems_by_doc)
    ]


def test_features_include_word_and_boundary_marked_ngrams_except_for_consecutive_repeats():
    texts = pa.array(["añob a\tañob", None, "baño\nbaño", "baño"])
    word_ids, word_offsets, feature_ids, feature_offsets = FeatureConfig(1 << 60).of(
        texts
    )
    assert (word_ids.tolist(), word_offsets.tolist()) == (
        [0, 1, 0, 2, 3, 2],
        [0, 3, 3, 5, 6],
    )
    first, second, third, _ = map(set, np.split(feature_ids, feature_offsets[1:-1]))
    assert (
        len(first),
        len(second),
        len(third),
        len(first & third),
        len(first & second),
    ) == (8, 2, 8, 1, 0)


def test_model_classifies_unseen_words_and_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_three_class_corpus(600))
    labels_df = docs_df.filter("doc_id < 450").selectExpr(
        "doc_id", "doc_id % 3 AS label"
    )
    config = TrainingConfig(max_examples=150, shards=2, passes=2, steps=600)
    model, repartitioned_model = (
        train_classifier(df, labels_df, 3, config)
        for df in (docs_df, docs_df.repartition(7))
    )
    held_out = values(
        model.classify(docs_df.filter("doc_id >= 450")), "doc_id", "probabilities"
    )
    assert all(
        np.argmax(probabilities) == doc_id % 3 for doc_id, probabilities in held_out
    )
    np.testing.assert_array_equal(model.vectors, repartitioned_model.vectors)


def test_edge_case_probabilities_are_valid_and_depend_only_on_full_text(spark):
    texts = make_three_class_corpus(30)
    labels = [(doc_id, doc_id % 3) for doc_id in range(60)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    train_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, texts[0]], [*range(41), 0])
    )
    model = train_classifier(
        train_df, spark.createDataFrame(labels, LABEL_SCHEMA), 3, FAST_TRAINING_CONFIG
    )
    mixed_class_text = f"{texts[0]} " * 500 + f"{texts[1]} " * 40_000
    edge_case_df = with_conflicting_columns(
        make_documents_df(
            spark, [mixed_class_text, *EDGE_CASE_TEXTS, "one"], [*range(12), None]
        )
    )
    predictions = dict(values(model.classify(edge_case_df), "doc_id", "probabilities"))
    assert all(
        sum(probabilities) == pytest.approx(1) and min(probabilities) >= 0
        for probabilities in predictions.values()
    )
    assert np.argmax(predictions[0]) == 1
    assert (predictions[1], predictions[6]) == (predictions[2], predictions[None])


def test_save_and_load_preserves_predictions(spark, tmp_path):
    rng = np.random.default_rng(1)
    path = str(tmp_path / "model [1]")
    model_params = (
        rng.standard_normal(shape, np.float32) for shape in ((100, 4), (4, 3), 3)
    )
    model = SubwordClassifier(FeatureConfig(100, (2, 5)), *model_params)
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model.save(spark, path)
    loaded = SubwordClassifier.load(spark, path)
    assert loaded.features == model.features
    assert values(loaded.classify(docs_df)) == values(model.classify(docs_df))


def test_empty_training_set_gives_uniform_probabilities(spark):
    model = train_classifier(
        make_documents_df(spark, []),
        spark.createDataFrame([], LABEL_SCHEMA),
        training=FAST_TRAINING_CONFIG,
    )
    assert (
        values(model.classify(make_documents_df(spark, ["a b", None])), "probabilities")
        == [[0.5, 0.5]] * 2
    )
    assert model.classify(make_documents_df(spark, [])).collect() == []


def test_quality_scores_job_is_accurate_on_held_out_labels(spark, data_dir, tmp_path):
    labels_df = jobs.read(spark, data_dir, "labels")
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    # Flip the held-out labels so that any leakage into training lowers accuracy.
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    jobs.read(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = jobs.quality_scores(spark, str(tmp_path)).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.3)
    test_set = scores[scores.held_out].merge(labels_df.toPandas())
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.9
