"""The zone dimension and the distribution of trips across zones.

Clean trips reference at most 265 zones, which bounds every ranking and broadcast here
regardless of trip volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    substring,
)

from flagfall.functions.numeric import percent
from flagfall.schema import MAX_ZONE_ID

# The zone id column for each side of a trip.
ZONE_COLUMN_BY_SIDE = {"pickup": "pulocationid", "dropoff": "dolocationid"}

TOP_ZONE_COUNT = 50


def zone_dimension(lookup_df: DataFrame) -> DataFrame:
    """Deduplicate the zone lookup by id, keeping the entire last record, including its nulls."""
    last_record = max_by(struct("borough", "zone_name", "service_zone"), "line_no")
    return (
        lookup_df.where(col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(last_record.alias("last_line"), F.count("*").alias("listed_times"))
        .select("locationid", "last_line.*", "listed_times")
    )


def join_zone_attribute(
    df: DataFrame,
    zones: DataFrame,
    id_column: str,
    attribute: str = "zone_name",
    alias: str | None = None,
) -> DataFrame:
    """Left join a zone attribute on ``id_column``. Unmatched or out-of-range zone ids get null."""
    # The dimension has one row per id, so filtering to the valid id range bounds the broadcast size.
    valid_zones = zones.where(col("locationid").between(1, MAX_ZONE_ID)).select(
        col("locationid").alias(id_column), col(attribute).alias(alias or attribute)
    )
    return df.join(broadcast(valid_zones), id_column, "left").select(
        *df.columns, alias or attribute
    )


def count_trips_by_side(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count trips per ``side`` and ``locationid``, covering pickups and dropoffs in a single pass."""
    stack_args = ", ".join(
        f"'{side}', {column}" for side, column in ZONE_COLUMN_BY_SIDE.items()
    )
    unpivoted_df = trips.select(
        *keys,
        expr(f"stack({len(ZONE_COLUMN_BY_SIDE)}, {stack_args}) AS (side, locationid)"),
    )
    return unpivoted_df.groupBy("side", *keys, "locationid").agg(
        F.count("*").alias("trips")
    )


def zone_totals(
    monthly_kpis: DataFrame, side: str, measure: str = "trips"
) -> DataFrame:
    """Roll up one side's monthly zone KPIs to one row per ``side`` and ``locationid``."""
    totals = monthly_kpis.groupBy(
        col(ZONE_COLUMN_BY_SIDE[side]).alias("locationid")
    ).agg(F.sum(measure).alias(measure))
    return totals.select(lit(side).alias("side"), "*")


def rank_zones(
    totals: DataFrame, keys: Sequence[str], measure: str = "trips"
) -> DataFrame:
    """Add ``zone_rank`` and ``cumulative_pct`` in descending ``measure`` order, breaking ties by the lower zone id."""
    rank_window = Window.partitionBy(*keys).orderBy(desc(measure), "locationid")
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        *keys,
        "locationid",
        row_number().over(rank_window).alias("zone_rank"),
        measure,
        percent(
            F.sum(measure).over(running_window), F.sum(measure).over(full_window)
        ).alias("cumulative_pct"),
    )


def zone_pareto(
    totals: DataFrame,
    zones: DataFrame,
    keys: Sequence[str] = ("side",),
    measure: str = "trips",
) -> DataFrame:
    """Rank all zones and join their names. Zones with the same name remain separate rows."""
    return join_zone_attribute(rank_zones(totals, keys, measure), zones, "locationid")


def top_zones(pareto_df: DataFrame, count: int = TOP_ZONE_COUNT) -> DataFrame:
    """Return the top ``count`` zones of a ranking. Percentages remain relative to all zones."""
    return pareto_df.where(col("zone_rank") <= count)


def zone_concentration(trips: DataFrame) -> DataFrame:
    """Compute the minimum number of zones that account for half of all trips, per side for each month and year."""
    periods = explode(array("source_month", substring("source_month", 1, 4)))
    totals = (
        count_trips_by_side(trips, ["source_month"])
        .withColumn("period", periods)
        .groupBy("side", "period", "locationid")
        .agg(F.sum("trips").alias("trips"))
    )
    return (
        rank_zones(totals, ["side", "period"])
        .groupBy("side", "period")
        .agg(
            F.count("*").alias("zones"),
            (count_if(col("cumulative_pct") < 50) + 1).alias("zones_for_half"),
            min_by("locationid", "zone_rank").alias("top_zone"),
            F.min("cumulative_pct").alias("top_zone_pct"),
        )
    )
