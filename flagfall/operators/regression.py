"""Least-squares regression of daily demand on calendar features and a 7-day lag.

Spark aggregates each model's training rows into moments per combination of calendar flags. There
are at most 168 combinations, whether the model covers one series or all series pooled, and only
these aggregates are passed to the solver.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
    pandas_udf,
    sequence,
    sort_array,
    var_pop,
    when,
)

from flagfall.operators.joins import null_safe_join
from flagfall.operators.series import (
    HORIZON_DAYS,
    DAYS_PER_WEEK,
    add_circular_lag,
    add_holiday_flag,
    repeat_last_period,
)
from flagfall.session import register_pickle_by_value

WEEKDAY_FLAGS = {f"day_{weekday}": f"weekday(date) = {weekday}" for weekday in range(7)}
MONTH_FLAGS = {f"month_{month}": f"month(date) = {month}" for month in range(1, 13)}
FLAGS = ("is_holiday", *WEEKDAY_FLAGS, *MONTH_FLAGS)
TERMS = ("intercept", *FLAGS, "lag_7")

# Singular values below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-10


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and one-hot encoded weekday and month columns."""
    flags = (
        f"int({condition}) AS {name}"
        for name, condition in (WEEKDAY_FLAGS | MONTH_FLAGS).items()
    )
    return add_holiday_flag(df).selectExpr("*", *flags)


def build_training_features(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each day's calendar flags, ``lag_7`` and ``target``. Series shorter than a week yield no rows."""
    lagged_df = add_circular_lag(history, keys).where(col("lag_7").isNotNull())
    return add_calendar_features(lagged_df).select(
        *keys, "date", *FLAGS, "lag_7", col("historical").alias("target")
    )


def fit_linear(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit one model per ``keys`` group, returned as a ``coefficients`` map from term to coefficient.

    Without keys, a single model is fitted on all rows. The flags are collinear, so this returns
    the minimum-norm solution, with the intercept excluded from the norm.
    """
    register_pickle_by_value(__name__)
    moments = array(
        count("*"),
        avg("lag_7"),
        avg("target"),
        var_pop("lag_7"),
        covar_pop("lag_7", "target"),
        *FLAGS,
    )
    moments_df = features.groupBy(*keys, *FLAGS).agg(moments.alias("cell"))
    model_inputs = (
        moments_df.groupBy(*keys)
        .agg(sort_array(collect_list("cell")).alias("cells"))
        .where("size(cells) > 0")
    )

    @pandas_udf("array<double>")
    def solve(batch: pd.Series) -> pd.Series:
        return batch.map(lambda moment_rows: _least_squares(np.stack(moment_rows)))

    return model_inputs.select(
        *keys, map_from_arrays(lit(list(TERMS)), solve("cells")).alias("coefficients")
    )


def explode_coefficients(models: DataFrame) -> DataFrame:
    """Explode fitted models into one row per ``term`` and ``coefficient``."""
    return models.select(
        "*", explode_outer("coefficients").alias("term", "coefficient")
    ).drop("coefficients")


def forecast_linear(
    history: DataFrame,
    models: DataFrame,
    horizon: int = HORIZON_DAYS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Forecast each series recursively as ``linear_reg``, using earlier predictions as the 7-day lag.

    Models are joined on their keys, so a model without keys applies to every series. Series shorter than
    a week get nulls and the ``status`` 'too_short'. Each prediction depends only on the same weekday's
    previous value, so the recursion is a fold over that weekday's dates, starting from its last observation.
    """
    future_df = add_holiday_flag(
        repeat_last_period(history, DAYS_PER_WEEK, horizon, keys)
    ).withColumn("dow", F.weekday("date"))
    models_by_weekday = models.withColumn(
        "dow", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
    )
    model_keys = [key for key in keys if key in models.columns]

    calendar_effect = expr(
        "coefficients['intercept'] + coefficients['is_holiday'] * is_holiday"
        " + coefficients['day_' || dow] + coefficients['month_' || month(date)]"
    )
    effects_to_date = collect_list(calendar_effect).over(
        Window.partitionBy(*keys, "dow").orderBy("date")
    )
    lag_coef = col("coefficients")["lag_7"]
    prediction = aggregate(
        "chain",
        col("historical").cast("double"),
        lambda acc, effect: effect + lag_coef * acc,
    )
    can_forecast = (col("replayed_days") == DAYS_PER_WEEK) & lag_coef.isNotNull()
    return (
        null_safe_join(future_df, models_by_weekday, [*model_keys, "dow"], "left")
        .withColumn("chain", effects_to_date)
        .select(
            *keys,
            "date",
            "step",
            when(can_forecast, prediction).alias("linear_reg"),
            when(can_forecast, "ok").otherwise("too_short").alias("status"),
        )
    )


def _least_squares(moments: np.ndarray) -> np.ndarray:
    """Solve for the coefficients, in ``TERMS`` order, from the moments of each flag combination.

    The lag and target are first regressed on the flags alone, and the lag coefficient is estimated from
    their residuals. This avoids mixing counts in the billions with 0/1 flags in one design matrix.
    """
    counts, means, (lag_variance, covariance), flags = (
        moments[:, 0],
        moments[:, 1:3],
        moments[:, 3:5].T,
        moments[:, 5:],
    )
    overall_means = counts @ means / counts.sum()
    flag_means = counts @ flags / counts.sum()
    scale = np.sqrt(counts)[:, None]
    design = (flags - flag_means) * scale
    responses = (means - overall_means) * scale

    flag_fit = np.linalg.lstsq(design, responses, rcond=RANK_TOLERANCE)[0]
    (lag_on_flags, target_on_flags), (lag_residuals, target_residuals) = (
        flag_fit.T,
        (responses - design @ flag_fit).T,
    )
    lag_rss = lag_residuals @ lag_residuals + counts @ lag_variance
    if lag_rss > RANK_TOLERANCE**2 * (responses[:, 0] @ responses[:, 0]):
        lag_coef = (lag_residuals @ target_residuals + counts @ covariance) / lag_rss
    else:
        # The lag is collinear with the flags, so any coefficient fits equally well. Use the minimum-norm solution.
        lag_coef = lag_on_flags @ target_on_flags / (1 + lag_on_flags @ lag_on_flags)

    flag_coefs = target_on_flags - lag_coef * lag_on_flags
    intercept = overall_means[1] - lag_coef * overall_means[0] - flag_means @ flag_coefs
    return np.concatenate([[intercept], flag_coefs, [lag_coef]])
