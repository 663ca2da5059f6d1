"""Pipeline that transforms raw documents into the token IDs of a training mix.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns. Null, blank and duplicate rows are handled as documented by each stage's operator: null or blank
text fails the quality rules, and rows with a null or duplicate ID are dropped during line deduplication.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flagfall.llm import jaccard, jobs, line_dedup, mixing, quality_rules
from flagfall.llm.tables import load_or_build_table
from flagfall.session import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the standard quality policy."""
    return quality_rules.filter_by_policy(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that end up blank."""
    deduped_df = line_dedup.dedup_lines(docs).filter(
        col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, so each appears zero, one or two times."""
    return mixing.apply_mix_plan(docs, jobs.plan_standard_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as SentencePiece IDs, with a round-trip decoding check."""
    return jobs.encode_with_round_trip_check(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet for the next stage.

    Results are written under ``output_dir``, where an interrupted run resumes after its last completed stage.
    By default they go to a new path in the shared scratch directory.
    """
    checkpoint_dir = output_dir or new_scratch_path(spark)
    docs = jobs.read(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES, 1):
        docs = load_or_build_table(
            spark,
            f"{checkpoint_dir}/{index}_{name}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs
