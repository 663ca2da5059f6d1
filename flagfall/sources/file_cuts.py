"""Split each month's stored files into evenly sized row ranges that tasks can read without a shuffle."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, unix_date


@dataclass(frozen=True)
class FileSplit:
    """A range of a month's files, from row ``start`` of the first file to row ``stop`` (exclusive) of the last."""

    month: str
    url_names: Sequence[str]
    start: int
    stop: int

    @property
    def files(self) -> list[str]:
        """The URL-decoded file names, as they appear in a directory listing."""
        return list(map(unquote, self.url_names))


def plan_even_splits(
    df: DataFrame, splits_per_month: Mapping[str, int]
) -> list[FileSplit]:
    """Sort each month's files by mean pickup date and divide them into the requested number of even splits."""
    file_stats = df.groupBy(
        "source_month", col("_metadata.file_name").alias("name")
    ).agg(count("*").alias("rows"), avg(unix_date("pickup_date")).alias("day"))
    sorted_files = sorted(
        file_stats.collect(),
        key=lambda file: (file.source_month, file.day or 0, file.name),
    )
    splits = []
    for month, files in groupby(sorted_files, key=lambda file: file.source_month):
        names, row_counts = zip(*((file.name, file.rows) for file in files))
        offsets = [0, *accumulate(row_counts)]
        boundaries = sorted(
            {
                offsets[-1] * i // splits_per_month[month]
                for i in range(splits_per_month[month] + 1)
            }
        )
        for start, stop in pairwise(boundaries):
            first = bisect_right(offsets, start) - 1
            last = bisect_left(offsets, stop) - 1
            splits.append(
                FileSplit(
                    month,
                    names[first : last + 1],
                    start - offsets[first],
                    stop - offsets[last],
                )
            )
    return splits


def is_in_split(split: FileSplit) -> Column:
    """Return a predicate for whether a row read from the split's files falls within its row range."""
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    return ((file_name != split.url_names[0]) | (row_index >= split.start)) & (
        (file_name != split.url_names[-1]) | (row_index < split.stop)
    )
