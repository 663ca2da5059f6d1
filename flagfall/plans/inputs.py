"""Loaders for common job inputs: a year's trips, the following hold-out months and the zone dimension."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.errors import MissingInputError
from flagfall.functions.calendar import format_months
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.kpi import aggregate_kpis
from flagfall.operators.series import build_daily_history
from flagfall.operators.zones import zone_dimension
from flagfall.session import cached
from flagfall.sources.clean_table import CleanTable
from flagfall.sources.tables import read_raw_trips, read_zone_lookup

DEFAULT_YEAR = 2019
HOLD_OUT_MONTHS = (1, 2)
ZONE_KEYS = ("pulocationid",)


@dataclass(frozen=True)
class StoredTrips:
    """A source that makes an analysis job read an existing clean table instead of cleaning raw trips again.

    Pass it in place of a data directory. The job then scans only the columns it needs and picks up reissued and
    late-arriving trips. ``data_dir`` locates any other inputs, such as the zone lookup or the hold-out months.
    """

    clean_table: str
    data_dir: str | None = None


Source = str | StoredTrips


def get_data_dir(source: Source) -> str:
    """Return the source's data directory, or raise ``MissingInputError`` if it has none."""
    data_dir = source.data_dir if isinstance(source, StoredTrips) else source
    if data_dir is None:
        raise MissingInputError(
            "This job reads more than clean trips, so it needs a data folder too."
        )
    return data_dir


def load_monthly_raw_trips(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Load raw trips from every file that has a source month, or only for the given months (yyyy-MM)."""
    return read_raw_trips(spark, data_dir, months).where(
        col("source_month").isNotNull()
    )


def load_year_raw_trips(
    spark: SparkSession, data_dir: str, year: int, months: Sequence[int] | None = None
) -> DataFrame:
    """Load a year's raw trips for all available months, or for the given months, each of which must have a file."""
    if months is None:
        return read_raw_trips(spark, data_dir, format_months(year), any_months=True)
    return read_raw_trips(spark, data_dir, format_months(year, months))


def load_hold_out_raw_trips(
    spark: SparkSession,
    source: Source,
    year: int,
    months: Sequence[int] = HOLD_OUT_MONTHS,
) -> DataFrame:
    """Load raw trips for the given months of the year after ``year``. Each month must have a file."""
    return load_year_raw_trips(spark, get_data_dir(source), year + 1, months)


def load_clean_trips(spark: SparkSession, source: Source, year: int) -> DataFrame:
    """Load a year's clean trips by cleaning raw files or reading a clean table, which must have data for that year."""
    if not isinstance(source, StoredTrips):
        return clean_trips(load_year_raw_trips(spark, source, year))
    table = CleanTable(spark, source.clean_table)
    if set(format_months(year)).isdisjoint(table.months()):
        raise MissingInputError(
            f"{table.path} has no clean trips of {year}. Clean the year first."
        )
    return table.read(format_months(year))


def cached_clean_trips(
    spark: SparkSession, source: Source, year: int, columns: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the given columns of ``load_clean_trips`` for multiple passes.

    Trips from raw files are cached so that they are cleaned only once.
    """
    trips = load_clean_trips(spark, source, year).select(*columns)
    return nullcontext(trips) if isinstance(source, StoredTrips) else cached(trips)


def load_daily_history(
    spark: SparkSession, source: Source, year: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Load a year's gap-filled daily counts of clean trips."""
    return build_daily_history(
        aggregate_kpis(
            load_clean_trips(spark, source, year), [*keys, "date"], ["trips"]
        ),
        keys,
    )


def load_zone_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Load the zone dimension directly from the zone lookup."""
    return zone_dimension(read_zone_lookup(spark, get_data_dir(source)))
