"""Daily demand time series: gap filling, lags, future dates and calendar features.

``keys`` lists the columns that identify a series, such as the pickup zone; without keys there is a
single series. A series has one row per day, so every window partition is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    to_date,
    transform,
    trunc,
    when,
)

from flagfall.functions.holidays import holiday_name, is_holiday

HORIZON_DAYS = 60
DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 365


def densify_daily(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``date`` and ``trips`` for every day in each series' date range, with null trips for missing days."""
    gap_end = coalesce(
        date_sub(lead("date").over(_date_ordered_window(keys)), 1), "date"
    )
    return (
        daily_df.select(*keys, "trips", sequence("date", gap_end).alias("dates"))
        .select(*keys, "trips", posexplode("dates").alias("days_later", "date"))
        .select(
            *keys, "date", when(col("days_later") == 0, col("trips")).alias("trips")
        )
    )


def forward_fill(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``historical``, which is ``trips`` forward-filled with the last non-null value."""
    running_window = _date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return series.withColumn(
        "historical", last("trips", ignorenulls=True).over(running_window)
    )


def build_daily_history(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the training series: one row per day, with ``trips`` and the forward-filled ``historical``."""
    return forward_fill(densify_daily(daily_df, keys), keys)


def add_circular_lag(
    history: DataFrame, keys: Sequence[str] = (), days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Add ``lag_<days>``, the historical value that many days earlier.

    For the first rows, the lag wraps around to the end of the series. Series shorter than ``days`` get nulls.
    """
    date_window = _date_ordered_window(keys)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_tail = lead("date", days).over(date_window).isNull()
    tail_values = collect_list("tail_value").over(full_window)
    wrapped_value = when(
        size(tail_values) == days, get(tail_values, row_number().over(date_window) - 1)
    )
    return (
        history.withColumn("tail_value", when(is_tail, col("historical")))
        .withColumn(
            f"lag_{days}",
            coalesce(lag("historical", days).over(date_window), wrapped_value),
        )
        .drop("tail_value")
    )


def last_n_days(series: DataFrame, days: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the last ``days`` days of each series, or the whole series if it is shorter."""
    return (
        _with_last_date(series, keys)
        .where(datediff("last_date", "date") < days)
        .drop("last_date")
    )


def explode_future_dates(df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Explode each row into the ``horizon`` days after its ``last_date``, adding ``date`` and a zero-based ``step``."""
    _check_horizon(horizon)
    future_dates = sequence(date_add("last_date", 1), date_add("last_date", horizon))
    return df.select("*", posexplode(future_dates).alias("step", "date"))


def repeat_last_period(
    history: DataFrame,
    period: int,
    horizon: int = HORIZON_DAYS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Repeat each series' last ``period`` rows cyclically over the forecast horizon.

    A shorter series is repeated in full. ``step`` is zero-based, and ``replayed_days`` is the cycle length.
    """
    _check_horizon(horizon)
    cycle_length = least(count("*").over(Window.partitionBy(*keys)), lit(period)).cast(
        "int"
    )
    cycle_index = col("replayed_days") - datediff("last_date", "date") - 1
    return (
        _with_last_date(history, keys)
        .withColumn("replayed_days", cycle_length)
        .where(cycle_index.between(0, horizon - 1))
        .withColumn(
            "step", explode(sequence(cycle_index, lit(horizon - 1), "replayed_days"))
        )
        .withColumn("date", date_add("last_date", col("step") + 1))
        .drop("last_date")
    )


def forecast_baseline(
    history: DataFrame,
    horizon: int = HORIZON_DAYS,
    keys: Sequence[str] = (),
    period: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Return a seasonal naive forecast from the last ``period`` days. Weekdays aren't aligned, and gaps stay null."""
    repeated_df = repeat_last_period(history, period, horizon, keys)
    return repeated_df.select(
        *keys, "date", "step", col("trips").cast("double").alias("baseline")
    )


def build_backtest_splits(
    history: DataFrame, horizon: int = HORIZON_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """Build an expanding-window split for each month-end ``origin`` with a week of history and a full horizon after it."""
    series_window = Window.partitionBy(*keys)
    months = sequence(trunc("date", "month"), "last_date", expr("INTERVAL 1 MONTH"))
    return (
        _with_last_date(history, keys)
        .withColumn("first_date", F.min("date").over(series_window))
        .withColumn("origin", explode(transform(months, last_day)))
        .where(
            (datediff("origin", "first_date") + 1 >= DAYS_PER_WEEK)
            & (datediff("last_date", "origin") >= horizon)
        )
        .drop("first_date", "last_date")
    )


def repartition_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all cores. The series are slow to fit but so small they would otherwise get one task."""
    return (
        series.repartition(series.sparkSession.sparkContext.defaultParallelism, *keys)
        if keys
        else series
    )


def add_holiday_flag(df: DataFrame) -> DataFrame:
    """Add a 0/1 ``is_holiday`` flag based on the ``date`` column."""
    return df.withColumn("is_holiday", is_holiday("date"))


def holiday_dimension(df: DataFrame, time_column: Column | str) -> DataFrame:
    """Return the observed holidays within the date range of ``time_column``."""
    date_range = df.select(
        to_date(F.min(time_column)).alias("first_date"),
        to_date(F.max(time_column)).alias("last_date"),
    )
    dates = date_range.select(
        explode(sequence("first_date", "last_date")).alias("date")
    )
    return dates.withColumn("holiday_name", holiday_name("date")).dropna()


def _date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def _with_last_date(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    return series.withColumn("last_date", F.max("date").over(Window.partitionBy(*keys)))


def _check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon}.")
