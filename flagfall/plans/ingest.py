"""Ingestion jobs that parse loosely structured inputs into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import exports
from flagfall.plans.inputs import load_zone_dimension
from flagfall.plans.outputs import OutputFolder
from flagfall.session import cached
from flagfall.sources.tables import read_trip_exports


def parse_trip_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse trips from CSV exports, write them to Parquet and return them. Malformed lines are quarantined."""
    out = OutputFolder(spark, output_dir)
    with cached(exports.read_export_lines(read_trip_exports(spark, data_dir))) as lines:
        out.store("trip_export_rejects", exports.rejected_lines(lines))
        return out.store("exported_trips", exports.accepted_trips(lines))


def trip_export_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV export lines with their rejection reasons, so that data providers can fix them."""
    lines = exports.read_export_lines(read_trip_exports(spark, data_dir))
    return OutputFolder(spark, output_dir).store(
        "trip_export_rejects", exports.rejected_lines(lines)
    )


def zone_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the zone dimension, deduplicated to the last zone lookup row for each zone."""
    return OutputFolder(spark, output_dir).store(
        "zone_dimension", load_zone_dimension(spark, data_dir)
    )
