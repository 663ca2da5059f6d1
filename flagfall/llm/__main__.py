"""Command-line interface for running a corpus job on a data directory and writing the result as Parquet."""

import argparse
from collections.abc import Sequence

from flagfall.errors import MissingInputError
from flagfall.llm import jobs
from flagfall.session import build_session, tune_shuffle_partitions
from flagfall.sources import filesystem

# Command -> (job, input table).
COMMANDS = {
    "quality-rules": (jobs.quality_ledger, "documents"),
    "rule-ablations": (jobs.rule_ablations, "documents"),
    "quality-scores": (jobs.quality_scores, "documents"),
    "personal-data": (jobs.personal_data, "documents"),
    "unique-lines": (jobs.unique_lines, "documents"),
    "near-copies": (jobs.similar_documents, "documents"),
    "mix": (jobs.source_mix, "documents"),
    "count-tokens": (jobs.document_tokens, "documents"),
    "encode": (jobs.document_pieces, "documents"),
    "neighbours": (jobs.similar_embeddings, "embeddings"),
    "archive": (jobs.archive_pages, "pages"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job with shuffle partitions sized to its input. Exit with a short message if an input is missing."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, table = COMMANDS[options.pop("command")]
    spark = build_session(options.pop("cores"))
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    if filesystem.exists(spark, output_dir):
        parser.error(f"{output_dir} exists already; name a new folder.")
    try:
        if not filesystem.exists(spark, path := f"{data_dir}/{table}.parquet"):
            raise MissingInputError(f"{data_dir} has no table {table}.parquet.")
        tune_shuffle_partitions(spark, filesystem.total_bytes(spark, path))
        job(spark, data_dir, **options).write.parquet(output_dir)
    except MissingInputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Unset options are suppressed so that each job's own defaults apply."""
    parser = argparse.ArgumentParser(
        prog="flagfall.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name, (job, _) in COMMANDS.items():
        command = commands[name] = subparsers.add_parser(
            name, help=job.__doc__, argument_default=argparse.SUPPRESS
        )
        command.add_argument("--input", required=True, help="the data folder")
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.add_argument(
            "--cores",
            type=int,
            default=None,
            help="local cores; omit under spark-submit",
        )
    for name in ("quality-rules", "rule-ablations"):
        commands[name].add_argument(
            "--ledger-dir", help="where to keep the rule ledger, or find it again"
        )
    for name in ("count-tokens", "encode"):
        commands[name].add_argument(
            "--tokenizer-dir",
            help="the folder of vocabulary files; TOKENIZER_DIR by default",
        )
    commands["near-copies"].add_argument("--width", type=int, help="words in a shingle")
    commands["near-copies"].add_argument(
        "--threshold", type=float, help="the least Jaccard similarity of a link"
    )
    commands["neighbours"].add_argument("-k", type=int, help="neighbours per query")
    commands["neighbours"].add_argument(
        "--every", type=int, help="query the ids that are divisible by this"
    )
    commands["archive"].add_argument(
        "--archive-dir", required=True, help="a new folder for the WARC files"
    )
    return parser


if __name__ == "__main__":
    main()
