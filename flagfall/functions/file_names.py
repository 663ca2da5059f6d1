"""Parse a trip file's month, which is recorded only in its name: ``anything_yyyy-MM.parquet``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring, when

_MONTH = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def month_of_name(file_name: str) -> str | None:
    """Return the yyyy-MM in a monthly file name, or None if the name does not match."""
    match = re.search(rf"_({_MONTH})\.parquet\Z", file_name)
    return match.group(1) if match else None


def source_month(file_name: str = "source_file") -> Column:
    """Parse the month from a file name column, using the same rules as ``month_of_name``."""
    return when(
        col(file_name).rlike(rf"_{_MONTH}\.parquet\z"), extract_month(file_name)
    )


def extract_month(file_name: str = "source_file") -> Column:
    """Extract the month from file names that are already known to be valid."""
    return substring(file_name, -len("yyyy-MM.parquet"), len("yyyy-MM"))


def matches_months(months: Sequence[str], file_name: str = "source_file") -> Column:
    """Build a predicate matching files for the given months. It is pushed down to Parquet to skip row groups."""
    malformed = [month for month in months if not re.fullmatch(_MONTH, month)]
    if malformed:
        raise ValueError(f"Months must be written as yyyy-MM, not as {malformed}.")
    return expr(
        " OR ".join(f"endswith(`{file_name}`, '_{month}.parquet')" for month in months)
        or "false"
    )
