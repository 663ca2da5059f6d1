"""Read and write CSV with a header, using options that round-trip every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall import schema
from flagfall.errors import MissingInputError
from flagfall.sources import filesystem

# Escape quotes by doubling them, as in RFC 4180, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Null is written as an empty field and an empty string as "". The reader only distinguishes them
# when nullValue is set to something else, here a Unicode noncharacter.
_NULL_SENTINEL = chr(0xFDD0)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a sorted CSV directory, refusing to overwrite anything other than a previous report.

    A small DataFrame produces one part file; a large one produces several, in sort order.
    """
    if not all(
        name.startswith(("part-", "_", "."))
        for name in filesystem.list_names(df.sparkSession, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier report, so it is not overwritten."
        )
    df.orderBy(*order_by).write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, csv_schema: schema.Schema, check_header: bool = True
) -> DataFrame:
    """Read a CSV file or directory. With ``check_header``, the header must match ``csv_schema`` in order, ignoring case."""
    if not filesystem.is_complete(spark, path):
        raise MissingInputError(f"There is no complete CSV table at {path}.")
    reader = spark.read.schema(schema.to_ddl(csv_schema)).options(
        **_CSV_OPTIONS, nullValue=_NULL_SENTINEL
    )
    return reader.csv(
        filesystem.literal_path(path),
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=not check_header,
    )
