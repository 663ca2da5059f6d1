"""Group anomalous hours into episodes and identify the zones that contributed most to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lead,
    row_number,
    weekday,
    when,
)

from flagfall.functions.calendar import hour_number, hour_start
from flagfall.operators import anomalies
from flagfall.operators.anomalies import SLOT_KEYS, Z_SCORE_THRESHOLD

NO_TRIPS = "No Trips"
EPISODE_LABELS = (
    anomalies.HIGH_DEMAND,
    anomalies.LOW_DEMAND,
    anomalies.TRAFFIC_JAM,
    anomalies.HIGH_PRICE,
    NO_TRIPS,
)


def anomaly_episodes(
    series: DataFrame, threshold: float = Z_SCORE_THRESHOLD, keys: Sequence[str] = ()
) -> DataFrame:
    """One row per unbroken run of unusual or silent hours in an hourly series.

    An hour is silent if it has no trips but lies between two hours that do. A series is ordered in
    one task, which the calendar bounds at 8,784 rows a year.
    """
    time_window = Window.partitionBy(*keys).orderBy("first")
    labeled_hours = (
        anomalies.label_anomalies(anomalies.seasonal_zscores(series, keys), threshold)
        .select(
            *keys, hour_number("date", "hour").alias("first"), "trips", "anomaly_type"
        )
        .withColumn("following", lead("first").over(time_window))
    )
    # Expand each row into two intervals: its own hour, and the gap before the next row.
    intervals = labeled_hours.select(
        *keys,
        expr(
            f"stack(2, first, first, trips, anomaly_type, first + 1, following - 1, 0L, '{NO_TRIPS}')"
            " AS (first, last, trips, label)"
        ),
    ).where(f"first <= last AND label != '{anomalies.NORMAL}'")

    interval_hours = col("last") - col("first") + 1
    # Gaps and islands: the number of unflagged hours before an interval is constant within an episode.
    episode_id = col("last") - F.sum(interval_hours).over(time_window)
    observed_labels = (
        F.max(when(col("label").contains(label), label)) for label in EPISODE_LABELS
    )
    return (
        intervals.withColumn("episode", episode_id)
        .groupBy(*keys, "episode")
        .agg(
            hour_start(F.min("first")).alias("first_hour"),
            hour_start(F.max("last")).alias("last_hour"),
            F.sum(interval_hours).alias("hours"),
            F.sum(when(col("label") == NO_TRIPS, interval_hours).otherwise(0)).alias(
                "silent_hours"
            ),
            F.sum("trips").alias("trips"),
            concat_ws(", ", *observed_labels).alias("labels"),
        )
        .drop("episode")
    )


def top_contributing_zones(
    zone_series: DataFrame, threshold: float = Z_SCORE_THRESHOLD, top_n: int = 5
) -> DataFrame:
    """For each hourly citywide demand anomaly, return the pickup zones furthest from baseline in the same direction.

    ``zone_series`` is the hourly series per ``pulocationid``. It is read three times.
    """
    city_series = zone_series.groupBy("date", "hour").agg(
        F.sum("trips").alias("trips"),
        expr("sum(speed_mean * trips) / sum(trips) AS speed_mean"),
        F.sum("total_money").alias("total_money"),
        F.sum("distance_sum").alias("distance_sum"),
    )
    anomalous_hours = (
        anomalies.label_anomalies(anomalies.seasonal_zscores(city_series), threshold)
        .withColumn("weeks", count("*").over(Window.partitionBy(*SLOT_KEYS)))
        .where("anomaly_volume")
        .select(
            "date", *SLOT_KEYS, "weeks", anomalies.demand_direction().alias("direction")
        )
    )
    slot_totals = zone_series.groupBy(
        weekday("date").alias("dow"), "hour", "pulocationid"
    ).agg(F.sum("trips").alias("slot_trips"))
    join_keys = ["date", "hour", "pulocationid"]
    zone_counts = (
        anomalous_hours.join(slot_totals, list(SLOT_KEYS))
        .join(zone_series.select(*join_keys, "trips"), join_keys, "left")
        .fillna(0, ["trips"])
    )

    # Scaling the excess by the number of weeks keeps it an integer, so zones are compared exactly.
    scaled_excess = col("trips") * col("weeks") - col("slot_trips")
    contribution = when(
        col("direction") == anomalies.HIGH_DEMAND, scaled_excess
    ).otherwise(-scaled_excess)
    rank_window = Window.partitionBy("date", "hour").orderBy(
        contribution.desc(), "pulocationid"
    )
    return (
        zone_counts.where(contribution > 0)
        .select(
            "date",
            "hour",
            row_number().over(rank_window).alias("driver_rank"),
            "direction",
            "pulocationid",
            "trips",
            (col("slot_trips") / col("weeks")).alias("usual_trips"),
            (scaled_excess / col("weeks")).alias("excess"),
        )
        .where(col("driver_rank") <= top_n)
    )
