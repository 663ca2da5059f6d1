"""Jobs that run each operator on a full table in the data directory, using the project's default settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    substring_index,
    transform,
)

from flagfall.errors import MissingInputError
from flagfall.llm import (
    classifier,
    jaccard,
    line_dedup,
    mixing,
    neighbours,
    pii,
    quality_rules,
    token_counts,
    warc,
)
from flagfall.llm.pieces import PieceModel
from flagfall.llm.pii_patterns import KINDS
from flagfall.llm.tables import load_or_build_table
from flagfall.session import new_scratch_path
from flagfall.sources import filesystem

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Weights are assigned to sources cyclically. The mix is 1.5x the corpus size, with at most two copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(
        filesystem.literal_path(f"{data_dir}/{table_name}.parquet")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


def similar_documents(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component id and link count."""
    return jaccard.jaccard_join(read(spark, data_dir, "documents"), width, threshold)


def load_or_build_ledger(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Compute document metrics and save the rule ledger as Parquet, by default in the shared scratch directory.

    A complete ledger in ``ledger_dir`` is reused without reading any text. A partially written one is not reused.
    """
    path = ledger_dir or new_scratch_path(spark)
    return load_or_build_table(
        spark,
        path,
        lambda: quality_rules.build_rule_ledger(read(spark, data_dir, "documents")),
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's metrics, failure bitmask, and results under the standard and minimal policies."""
    evaluated = quality_rules.apply_policy(
        load_or_build_ledger(spark, data_dir, ledger_dir)
    )
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    passes_base = quality_rules.MINIMAL.keeps(
        col("failures"), quality_rules.get_ledger_rules(evaluated)
    )
    evaluated = evaluated.withColumn("base_failed", ~passes_base)
    return evaluated.select(
        *leading, *(name for name in evaluated.columns if name not in leading)
    )


def rule_ablations(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """For each policy and rule, count the documents retained if the rule were removed or made a hard filter."""
    return quality_rules.compute_ablations(
        load_or_build_ledger(spark, data_dir, ledger_dir)
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % every == 0), k
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match counts by kind, a hash of the match offsets, and all sanitised spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.sanitize(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_term"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, folds: int = 5, cutoff: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained with one fold held out."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % folds == 0
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    score = col("probabilities")[1]
    predictions = classifier.train_classifier(documents, labels).classify(documents)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= cutoff).cast("int").alias("predicted"),
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    documents = read(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, by default in the shared scratch directory, and read back their metadata."""

    def parse_page_id(column: str) -> Column:
        return substring_index(column, ":", -1).cast("long")

    path = archive_dir or new_scratch_path(spark)
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        parse_page_id("record_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        parse_page_id("refers_to").alias("refers_to"),
        *("n_segments", "status"),
    )


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan the data mix using the default source weights, volume and copy limit."""
    return mixing.plan_mix(
        documents,
        mixing.cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_COPIES,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read(spark, data_dir, "documents"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and report the removed line numbers."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    deduped = line_dedup.dedup_lines(documents, removed_column="removed_lines")
    return deduped.withColumn("n_removed", size("removed_lines").cast("long"))


def encode_with_round_trip_check(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``piece_ids``, piece count, and whether decoding reproduces the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = documents.select(
        "doc_id", model.encode_checked("text").alias("encoded")
    ).select("doc_id", "encoded.*")
    return encoded.select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trips",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode all documents as SentencePiece ids, with a round-trip check."""
    return encode_with_round_trip_check(
        read(spark, data_dir, "documents"), tokenizer_dir
    )
