import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import get_file_mtimes, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    with_conflicting_columns,
)


def make_random_words(rng, count):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(count))


def test_stages_read_previous_output_and_rerun_skips_completed_stages(spark, tmp_path):
    rng = random.Random(1)
    body = make_random_words(rng, 200)
    boilerplate = make_random_words(rng, 12)
    other_body = make_random_words(rng, 60)
    near_duplicate = f"Two more {body} words added"
    texts = [
        *[f"{body}\n{boilerplate}"] * 2,
        near_duplicate,
        f"{boilerplate} today\n{other_body}",
        "spam " * 50,
        *EDGE_CASE_TEXTS,
    ]
    pq.write_table(make_documents_table(texts), tmp_path / "documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    filtered_df, trimmed_df, deduplicated_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{stage_number}_*/*")
        for stage_number in range(1, 5)
    )
    assert all(
        df.toArrow().schema == DOCUMENT_SCHEMA
        for df in (filtered_df, trimmed_df, deduplicated_df, mixed_df)
    )
    assert values(filtered_df, "doc_id") == [0, 1, 2, 3]
    assert values(trimmed_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, near_duplicate),
        (3, other_body),
    ]
    assert values(deduplicated_df, "doc_id", "n_chars") == [
        (0, len(texts[0])),
        (3, len(other_body)),
    ]
    assert values(mixed_df, "doc_id") in ([0, 0, 3], [0, 3, 3])
    assert values(encoded_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in values(mixed_df, "doc_id")
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert values(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    ) == values(encoded_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark):
    body = make_random_words(random.Random(2), 40)
    texts = [*EDGE_CASE_TEXTS, body, body, body]
    df = make_documents_df(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None], [None] * len(texts)
    )
    df = with_conflicting_columns(df)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, df, "")
        assert 50 in values(result_df, "doc_id"), name
        assert result_df.columns == df.columns or name == corpus_pipeline.STAGES[-1][0]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
