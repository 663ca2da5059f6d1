"""Derived metrics for individual trips and trip aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from flagfall.functions.calendar import elapsed_seconds
from flagfall.functions.numeric import as_column
from flagfall.schema import DROPOFF, PICKUP


def trip_duration(
    pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF
) -> Column:
    """Return the signed wall-clock duration in fractional minutes, or null if either timestamp is null."""
    return elapsed_seconds(pickup, dropoff) / 60


def signed_speed(
    miles: Column | str = "trip_distance", minutes: Column | str = "trip_duration"
) -> Column:
    """Return the speed in mph: negative if dropoff precedes pickup, null if undefined."""
    return try_divide(miles, as_column(minutes) / 60)


def avg_speed(
    miles: Column | str = "trip_distance",
    minutes: Column | str = "trip_duration",
    signed: bool = False,
) -> Column:
    """Return the speed in mph, or 0 if undefined. Negative durations also give 0 unless ``signed`` is set."""
    speed = signed_speed(miles, minutes)
    return coalesce(speed if signed else when(as_column(minutes) > 0, speed), lit(0.0))


def revenue_per_mile(
    revenue: Column | str = "total_money", miles: Column | str = "distance_sum"
) -> Column:
    """Return revenue in dollars per mile, or 0 if no distance was covered."""
    return coalesce(try_divide(revenue, miles), lit(0.0))


def revenue_per_trip(
    revenue: Column | str = "total_money", trips: Column | str = "trips"
) -> Column:
    """Return revenue in dollars per trip, or null if there are no trips."""
    return try_divide(revenue, trips)
