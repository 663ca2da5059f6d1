import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from flagfall.llm import jobs, token_counts
from flagfall.llm.piece_lattice import NO_PIECE, Lattice
from flagfall.llm.pieces import PieceModel
from flagfall.llm.texts import code_points
from flagfall.llm.token_transducer import read_tokenizer
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.test_scale import get_plan_operators

FRAGMENTS = [
    *"'strevmld   \n\n\t\r.,!-=0129aAéßΩж中😀▁\xa0 \x1c\x85́²Ⅷ\U00011f04\U0010ffff",
    *[
        "'re",
        "'ll",
        " the",
        "ing",
        "tion",
        "    ",
        "<|endoftext|>",
        "<|endof",
        "<s>",
        "<0x41>",
        "<unk>",
        "�",
    ],
]


def make_adversarial_texts():
    """Generate texts with pre-tokenization and merge edge cases, plus runs much longer than a chunk."""
    rng = random.Random(7)
    mixed = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([3, 10, 400]))) for _ in range(900)
    ]
    runs = [
        prefix + unit * size
        for unit in (*"a -\n0", "ab")
        for prefix in ("", "b")
        for size in (37, 1500)
    ]
    long_word = "".join(rng.choices("etaoinshr", k=5000))
    random_unicode = "".join(
        map(chr, rng.sample([*range(0xD800), *range(0xE000, 0x32000)], 9000))
    )
    return [
        *EDGE_CASE_TEXTS,
        *mixed,
        *runs,
        long_word,
        random_unicode,
        *(" " * size + "x" for size in range(40)),
    ]


def make_long_word_texts():
    """Generate words much longer than a window: aligned, offset and variable-length runs, and random letters."""
    rng = random.Random(10)
    runs = [
        prefix + unit * 12_000
        for unit in (*"a-= ", "ha", "abc")
        for prefix in ("", "x.")
    ]
    variable_runs = "".join(rng.choice("aeo") * rng.randrange(900) for _ in range(20))
    return [
        *runs,
        variable_runs,
        *("".join(rng.choices(alphabet, k=30_000)) for alphabet in ("ACGT", "aeinst")),
    ]


@pytest.fixture(scope="module")
def byte_path():
    return jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def piece_path():
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)


def get_reference_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (len((text or "").encode()), len(encoding))
        for text, encoding in zip(texts, encodings)
    ]


def test_token_counts_match_reference_tokenizer(spark, byte_path):
    texts = [
        *make_adversarial_texts(),
        *make_long_word_texts(),
        "It's a very long text, isn't it?  " * 70_000,
    ]
    rows = values(
        token_counts.count_tokens(make_documents_df(spark, texts), byte_path),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert [row[1:] for row in rows] == get_reference_counts(byte_path, texts)


def test_transition_cache_eviction_mid_word_preserves_counts(
    spark, byte_path, monkeypatch
):
    for name, value in {
        "CHUNK_CHARACTERS": 5,
        "CHUNKS_PER_SCAN": 300,
        "MAX_TRANSITIONS": 100,
    }.items():
        monkeypatch.setattr(token_counts, name, value)
    texts = make_adversarial_texts()[850:]
    rows = values(
        token_counts.count_tokens(make_documents_df(spark, texts), byte_path),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert [row[1:] for row in rows] == get_reference_counts(byte_path, texts)


def test_rejects_unsupported_tokenizer(byte_path):
    spec = json.loads(Path(byte_path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        read_tokenizer(json.dumps(spec))


def assert_matches_reference_tokenizer(spark, path, texts):
    model = PieceModel(path)
    reference = SentencePieceProcessor(model_file=str(path))
    encoded_df = make_documents_df(spark, texts).withColumn("ids", model.encode("text"))
    for doc_id, ids, decoded in values(
        encoded_df.withColumn("decoded", model.decode("ids")),
        "doc_id",
        "ids",
        "decoded",
    ):
        assert ids == reference.encode(texts[doc_id] or ""), texts[doc_id]
        assert decoded == (reference.decode(ids) or ""), texts[doc_id]


def test_piece_model_matches_sentencepiece(spark, piece_path):
    assert_matches_reference_tokenizer(
        spark,
        piece_path,
        [
            *make_adversarial_texts(),
            *make_long_word_texts(),
            "A very long text goes on.\n" * 200_000,
        ],
    )


def test_segments_long_word_whose_first_piece_depends_on_its_end():
    # In this synthetic vocabulary later pairs have higher merge priority, so characters merge right to left.
    word = "".join(map(chr, range(0x4E00, 0x4E00 + 2501)))
    pieces = ["", *word, *(word[i : i + 2] for i in range(len(word) - 1))]
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
    lattice = Lattice(
        piece_to_id, np.arange(len(pieces), dtype=float), unknown_id=0, by_merges=True
    )
    path = lattice.segment(code_points(word), np.array([len(word)]))
    expected = [word[0], *(word[i : i + 2] for i in range(1, len(word), 2))]
    assert [pieces[piece_id] for piece_id in path[path != NO_PIECE]] == expected


def test_unigram_model_with_whitespace_collapsing_and_no_byte_fallback(
    spark, piece_path, tmp_path
):
    # Reuse the vocabulary with synthetic scores, chosen so that sums are exact in single precision.
    model = ModelProto.FromString(Path(piece_path).read_bytes())
    rng = random.Random(8)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for entry in model.pieces[3:]:
        entry.score = -rng.randrange(16, 200) / 16
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    assert_matches_reference_tokenizer(
        spark, tmp_path / "unigram.model", make_adversarial_texts()
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, piece_path):
    rng = random.Random(9)
    reference = SentencePieceProcessor(model_file=piece_path)
    id_sequences = [
        rng.choices([0, 1, 2, 28705, *range(120, 270)], k=rng.randint(1, 6))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        [*enumerate([None, [], [None, -1, 32_000], *id_sequences])],
        "number int, ids array<int>",
    )
    decoded = [
        text
        for _, text in values(
            df.select("number", PieceModel(piece_path).decode("ids").alias("text"))
        )
    ]
    assert decoded == ["", "", *reference.decode([[0, 0, 0], *id_sequences])]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark, byte_path):
    df = with_conflicting_columns(
        make_documents_df(spark, ["Hello world"] * 3, [1, 1, None])
    ).withColumn("n_tokens", lit(9))
    counts_df = token_counts.count_tokens(df, byte_path)
    assert values(counts_df, "doc_id", "n_tokens", "count") == [
        (None, 2, "mine"),
        (1, 2, "mine"),
        (1, 2, "mine"),
    ]
    assert values(jobs.encode_with_round_trip_check(df), "doc_id", "n_pieces") == [
        (None, 2),
        (1, 2),
        (1, 2),
    ]
    assert (
        token_counts.count_tokens(make_documents_df(spark, []), byte_path).collect()
        == []
    )
    assert (
        jobs.encode_with_round_trip_check(make_documents_df(spark, [])).collect() == []
    )


def test_jobs_tokenize_full_documents_without_shuffle(
    spark, small_dir, byte_path, piece_path
):
    texts = [
        text
        for _, text in values(
            jobs.read(spark, small_dir, "documents"), "doc_id", "text"
        )
    ]
    counts_df = jobs.document_tokens(spark, small_dir)
    encoded_df = jobs.document_pieces(spark, small_dir)
    assert [row[1:] for row in values(counts_df)] == [
        (*row, row[1] > 512) for row in get_reference_counts(byte_path, texts)
    ]
    expected = SentencePieceProcessor(model_file=piece_path).encode(texts)
    assert [row[1:] for row in values(encoded_df)] == [
        (len(ids), ids, True) for ids in expected
    ]
    assert "Exchange" not in get_plan_operators(counts_df) + get_plan_operators(
        encoded_df
    )
