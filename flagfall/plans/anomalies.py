"""Jobs that detect and explain hourly anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import anomalies, incidents
from flagfall.operators.anomalies import Z_SCORE_THRESHOLD
from flagfall.operators.kpi import kpi_hourly_timeseries
from flagfall.plans.inputs import ZONE_KEYS, DEFAULT_YEAR, Source, load_clean_trips
from flagfall.plans.outputs import OutputFolder
from flagfall.session import checkpoint_df


def publish_anomaly_report(
    output: OutputFolder, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Publish the unusual hours of the published hourly series."""
    return output.publish(
        "anomaly_report",
        anomalies.anomaly_report(output.report("kpi_hourly_timeseries"), threshold),
    )


def anomaly_report(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    threshold: float = Z_SCORE_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a year's hourly series and its hours of unusual demand, slow traffic or high revenue per mile."""
    output = OutputFolder(spark, output_dir, year)
    output.publish("kpi_hourly_timeseries", _hourly_series(spark, source, year))
    return publish_anomaly_report(output, threshold)


def seasonal_zscores(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return z-scores and anomaly flags for every hour of the year, relative to its weekday and hour baseline."""
    return anomalies.label_anomalies(
        anomalies.seasonal_zscores(_hourly_series(spark, source, year)), threshold
    )


def zone_anomaly_report(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Detect anomalous hours in each pickup zone, relative to that zone's weekly seasonality."""
    return anomalies.anomaly_report(
        _hourly_series(spark, source, year, ZONE_KEYS), threshold, ZONE_KEYS
    )


def clipped_volume_anomalies(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Detect hourly demand anomalies, including those masked by more extreme outliers."""
    return anomalies.clipped_volume_anomalies(
        _hourly_series(spark, source, year), threshold
    )


def anomaly_episodes(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Group consecutive anomalous or zero-trip hours into episodes, such as a storm, a festival night or an outage."""
    return incidents.anomaly_episodes(_hourly_series(spark, source, year), threshold)


def zones_behind_anomalies(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    threshold: float = Z_SCORE_THRESHOLD,
    count: int = 5,
) -> DataFrame:
    """Return the top contributing pickup zones for each hour of anomalous citywide demand."""
    zone_series = checkpoint_df(_hourly_series(spark, source, year, ZONE_KEYS))
    return incidents.top_contributing_zones(zone_series, threshold, count)


def _hourly_series(
    spark: SparkSession, source: Source, year: int, keys: Sequence[str] = ()
) -> DataFrame:
    return kpi_hourly_timeseries(load_clean_trips(spark, source, year), keys)
