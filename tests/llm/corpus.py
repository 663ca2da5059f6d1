"""Builders for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "one",
    "One\xa0word still\x85one\x1c",
    "ÉCOLE École école İI ß",
    "nul\x00byte \x00 \x00\x00",
    "日本語のテキストです。 😀👍🏽 é",
    "  leading and trailing  \r\nlines\r\n\r\nlines\r\n",
]

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "count row salt place fields size words lines line copies priority source_key weight measured failures kept "
    "n_words entities text_key terms result trimmed_id trimmed_lines planned_id set_key root label cell payload"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocabulary: int = 5000
) -> str:
    """Apply ``num_edits`` random word insertions, deletions or substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randint(0, len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_removed] = [
            f"w{rng.randrange(vocabulary)}"
        ] * num_added
    return " ".join(words)


def make_documents_table(texts, ids=None, sources=None) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    char_counts = [text and len(text) or 0 for text in texts]
    return pa.table(
        [list(ids), texts, ["en"] * len(texts), sources, char_counts], DOCUMENT_SCHEMA
    )


def make_documents_df(spark, texts, ids=None, sources=None):
    """Build a multi-partition documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    return spark.createDataFrame(make_documents_table(texts, ids, sources)).repartition(
        3
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]),
        "map(1, 2) AS pairs",
    )
