"""A persistent log of completed steps that lets a job resume after an interruption."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flagfall.schema import Schema, create_small_df
from flagfall.sources import filesystem


@dataclass(frozen=True)
class ProgressLog:
    """An append-only log with one small JSON file per completed step.

    Record a step after its output is committed. A failure in between then leaves the step
    unrecorded, and the next run retries it.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> dict[str, dict]:
        """Return the recorded details of each completed step, keyed by step name."""
        return {
            name.removesuffix(".json"): json.loads(
                filesystem.read_text(self.spark, f"{self.folder}/{name}")
            )
            for name in filesystem.list_names(self.spark, self.folder)
            if name.endswith(".json")
        }

    def table(self, step_column: str, details_schema: Schema) -> DataFrame:
        """Return the log as a DataFrame with the step name and the fields in ``details_schema``."""
        rows = [
            {step_column: step, **details} for step, details in self.entries().items()
        ]
        return create_small_df(
            self.spark, rows, {step_column: "string", **details_schema}
        )

    def record(self, step: str, **details: object) -> None:
        """Mark a step as completed."""
        filesystem.write_text_atomic(
            self.spark, self.folder, f"{step}.json", json.dumps(details)
        )

    def next_run_no(self) -> int:
        """Return the highest recorded ``run_no`` plus one, or 1 if the log is empty."""
        return 1 + max(
            (details["run_no"] for details in self.entries().values()), default=0
        )
