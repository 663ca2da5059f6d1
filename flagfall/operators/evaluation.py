"""Evaluate forecasts against actuals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from flagfall.functions.accuracy import mae, mape, rmse
from flagfall.functions.numeric import percent
from flagfall.operators.cleaning import filter_to_source_month
from flagfall.operators.forecasting import MODELS
from flagfall.operators.joins import null_safe_join
from flagfall.operators.series import last_n_days
from flagfall.schema import PICKUP

METRICS = {"rmse": rmse, "mae": mae, "mape": mape}

# Scores within this tolerance are tied, and ties go to the simpler model.
TIE_TOLERANCE = 1e-6


def daily_actuals(raw: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count daily pickups within their source month as ``real_data``, including invalid and duplicate rows."""
    return (
        filter_to_source_month(raw)
        .groupBy(*keys, to_date(PICKUP).alias("date"))
        .agg(count("*").alias("real_data"))
    )


def zone_and_city_actuals(raw: DataFrame) -> DataFrame:
    """Return daily actuals per ``pulocationid``, plus citywide totals under a null zone."""
    areas = explode(array_distinct(array("pulocationid", lit(None))))
    return (
        daily_actuals(raw, ["pulocationid"])
        .withColumn("pulocationid", areas)
        .groupBy("pulocationid", "date")
        .agg(F.sum("real_data").alias("real_data"))
    )


def attach_actuals(
    forecasts: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``real_data`` to forecasts. Unmatched days are dropped, or kept with a null if ``how`` is 'left'."""
    return null_safe_join(forecasts, actuals, [*keys, "date"], how)


def score_models(
    eval_df: DataFrame, models: Sequence[str] = tuple(MODELS), keys: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE and MAPE per series and model over the ``days`` that have an actual.

    A model missing a prediction on such a day gets null scores, as skipping the day would bias them in its favor.
    """

    def build_score_struct(model: str) -> Column:
        missing_days = count_if(col("real_data").isNotNull() & col(model).isNull())
        return struct(
            lit(MODELS.get(model, model)).alias("model"),
            count("real_data").alias("days"),
            missing_days.alias("missing_days"),
            *(
                when(missing_days == 0, metric("real_data", model)).alias(name)
                for name, metric in METRICS.items()
            ),
        )

    return (
        eval_df.groupBy(*keys)
        .agg(array(*map(build_score_struct, models)).alias("scores"))
        .select(*keys, inline("scores"))
    )


def mark_best(
    scores: DataFrame, keys: Sequence[str], models: Sequence[str] = tuple(MODELS)
) -> DataFrame:
    """Flag each series' lowest-RMSE model with ``is_best``. Ties go to the one listed first in ``models``."""
    series_window = Window.partitionBy(*keys)
    priority = array_position(
        lit([MODELS.get(model, model) for model in models]), col("model")
    )
    candidate_priority = when(
        col("rmse") <= F.min("rmse").over(series_window) + TIE_TOLERANCE, priority
    )
    is_best = coalesce(
        col("contender") == F.min("contender").over(series_window), lit(False)
    )
    return (
        scores.withColumn("contender", candidate_priority)
        .withColumn("is_best", is_best)
        .drop("contender")
    )


def running_errors(
    eval_df: DataFrame, model: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the daily ``error`` and running MAE and MAPE, which are null from the first missing prediction on."""
    running_window = Window.partitionBy(*keys).orderBy("date")
    is_complete = count("error").over(running_window) == count("*").over(running_window)
    return eval_df.withColumn("error", col("real_data") - col(model)).select(
        *keys,
        "date",
        model,
        "real_data",
        "error",
        when(is_complete, avg(F.abs("error")).over(running_window)).alias(
            "running_mae"
        ),
        when(
            is_complete, avg(percent(F.abs("error"), "real_data")).over(running_window)
        ).alias("running_mape"),
    )


def forecast_by_model(eval_df: DataFrame) -> DataFrame:
    """Unpivot to one row per day and model, with the prediction and the actual. Null predictions are kept."""
    renamed = eval_df.withColumnsRenamed(MODELS)
    unpivoted = renamed.unpivot(
        ["date", "real_data"], list(MODELS.values()), "model", "predicted"
    )
    return unpivoted.select("date", "model", "predicted", "real_data")


def forecast_overlay(
    history: DataFrame, eval_df: DataFrame, days: int = 30
) -> DataFrame:
    """Union recent history, forecasts and actuals into one long-format table."""
    recent_history = last_n_days(history, days).selectExpr(
        "date", "'Historical' AS series", "historical AS value"
    )
    labels = {**MODELS, "real_data": "Real_Data"}
    return recent_history.unionByName(
        eval_df.withColumnsRenamed(labels).unpivot(
            "date", list(labels.values()), "series", "value"
        )
    )


def interval_coverage(eval_df: DataFrame) -> DataFrame:
    """Add ``covered``, true if a day's interval contains its actual, and the coverage percentage per ``level``."""
    flagged = eval_df.withColumn(
        "covered", expr("real_data BETWEEN lower_bound AND upper_bound")
    )
    return flagged.withColumn(
        "coverage_pct", expr("100 * avg(int(covered)) OVER (PARTITION BY level)")
    )
