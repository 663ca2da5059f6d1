"""Seasonal ARIMA on log daily demand with a holiday regressor, fitted to many series in parallel.

Each (series, candidate order) pair is one row that any executor can fit. Only the likelihood
optimization runs in Python. Validation, forecasting and order selection are Spark expressions,
and a fitted model is a plain row that can be stored and reused for any horizon.
"""

from collections.abc import Sequence
from itertools import product
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    pandas_udf,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from flagfall.operators import arima_solver
from flagfall.operators.arima_solver import Order
from flagfall.operators.series import (
    HORIZON_DAYS,
    explode_future_dates,
    add_holiday_flag,
    repartition_series,
)
from flagfall.schema import Schema, to_ddl
from flagfall.session import register_pickle_by_value

DEFAULT_ORDER = Order()
CANDIDATE_ORDERS = tuple(
    Order(p=p, q=q, seasonal_p=seasonal_p, seasonal_q=seasonal_q)
    for p, q, seasonal_p, seasonal_q in product(range(3), range(3), range(2), range(2))
)
MIN_DAYS = 28

# Bias correction: the fraction of the MSE added to a log forecast before back-transforming it.
BIAS_WEIGHT = 0.25

# errors: one-step-ahead prediction errors. feedback: autoregressive weights for the values in recent.
# recent: the latest observations with the holiday effect removed. echo: the contribution of past shocks
# to each forecast day. spreads: forecast standard errors for the first interval_days days.
FIT_SCHEMA: Schema = {
    "beta": "double",
    **dict.fromkeys(("ar", "ma", "sar", "sma"), "array<double>"),
    "sigma2": "double",
    "log_likelihood": "double",
    **dict.fromkeys(
        ("errors", "feedback", "recent", "echo", "spreads"), "array<double>"
    ),
}


def fit_sarimax(
    history: DataFrame,
    keys: Sequence[str] = (),
    orders: Sequence[Order] = (DEFAULT_ORDER,),
    burn_in: int = 0,
    interval_days: int = 0,
) -> DataFrame:
    """Fit one model per series and order. A bad series is reported in ``status`` and never fails the job.

    The status is 'too_short', 'constant', 'not_converged' or 'ok', and only 'ok' rows have parameters.
    ``mse`` covers all days after ``burn_in``. The first day has no history, so its error is roughly the
    log level itself; a burn-in of 1 excludes it, which lowers the forecasts of a high-volume series.
    ``prediction_intervals`` are available for the first ``interval_days`` of a forecast.
    """
    register_pickle_by_value(__name__, arima_solver.__name__)
    observation = struct("date", log("historical").alias("value"), "is_holiday")
    skip_reason = when(count("*") < MIN_DAYS, "too_short").when(
        F.min("historical") == F.max("historical"), "constant"
    )
    series = (
        add_holiday_flag(history)
        .groupBy(*keys)
        .agg(
            count("*").alias("days"),
            F.max("date").alias("last_date"),
            skip_reason.alias("status"),
            sort_array(collect_list(observation)).alias("series"),
        )
        .where("days > 0")
        .withColumn("orders", explode(array(*map(_order_literal, orders))))
    )
    if keys or len(orders) > 1:
        # Include "orders": Spark could drop a repartition on the keys alone as redundant with the groupBy shuffle.
        series = repartition_series(series, [*keys, "orders"])

    @pandas_udf(to_ddl(FIT_SCHEMA))
    def fit(
        values: pd.Series, holidays: pd.Series, model_orders: pd.DataFrame
    ) -> pd.DataFrame:
        results = [
            (
                None
                if log_demand is None
                else arima_solver.fit(
                    log_demand, holiday_flags, Order(*order), interval_days
                )
            )
            for log_demand, holiday_flags, order in zip(
                values, holidays, model_orders.itertuples(index=False)
            )
        ]
        return pd.DataFrame(
            [result or dict.fromkeys(FIT_SCHEMA) for result in results],
            columns=list(FIT_SCHEMA),
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again inside a filter.
    fit_result = fit.asNondeterministic()(
        expr("if(status IS NULL, series.value, NULL)"), "series.is_holiday", "orders"
    )
    errors_after_burn_in = F.slice("errors", burn_in + 1, col("days").cast("int"))
    squared_error_sum = aggregate(
        errors_after_burn_in, lit(0.0), lambda acc, error: acc + error * error
    )
    return (
        series.withColumn("fit", fit_result)
        .select(*keys, "orders", "days", "last_date", "status", "fit.*")
        .withColumn(
            "status",
            expr("coalesce(status, if(sigma2 IS NULL, 'not_converged', 'ok'))"),
        )
        .withColumn("mse", try_divide(squared_error_sum, size(errors_after_burn_in)))
        .drop("errors")
    )


def parameter_columns() -> list[Column]:
    """Return one column per parameter of a default-order model."""
    lags = {
        "ar1": ("ar", 0),
        "ar2": ("ar", 1),
        "ma1": ("ma", 0),
        "sar": ("sar", 0),
        "sma": ("sma", 0),
    }
    return [
        col("beta"),
        *(get(*lag).alias(name) for name, lag in lags.items()),
        col("sigma2"),
    ]


def forecast_sarimax(
    models: DataFrame, horizon: int = HORIZON_DAYS, bias_weight: float = BIAS_WEIGHT
) -> DataFrame:
    """Return ``log_forecast`` and ``arima`` per model and forecast day; both are null unless the status is 'ok'."""

    def prepend_next_forecast(lagged_values: Column, step: Column) -> Column:
        ar_terms = zip_with(
            "feedback",
            lagged_values,
            lambda weight, value: coalesce(weight * value, lit(0.0)),
        )
        ma_term = coalesce(get("echo", step), lit(0.0))
        return array_prepend(
            lagged_values, aggregate(ar_terms, ma_term, lambda acc, term: acc + term)
        )

    reversed_path = aggregate(
        sequence(lit(0), lit(horizon - 1)), "recent", prepend_next_forecast
    )
    days = add_holiday_flag(
        explode_future_dates(
            models.withColumn("path", reverse(F.slice(reversed_path, 1, horizon))),
            horizon,
        )
    )
    return (
        days.withColumn("log_forecast", expr("path[step] + beta * is_holiday"))
        .withColumn("arima", exp(col("log_forecast") + col("mse") * bias_weight))
        .withColumn("log_se", get("spreads", "step"))
        .drop("path", "feedback", "recent", "echo", "spreads")
    )


def prediction_intervals(forecast: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Return bounds per ``forecast_sarimax`` row and ``level`` (in percent), ignoring parameter uncertainty."""
    z_scores = (
        struct(lit(level), lit(NormalDist().inv_cdf(0.5 + level / 200)))
        for level in levels
    )
    bounds = {
        "lower_bound": "exp(log_forecast - z * log_se)",
        "upper_bound": "exp(log_forecast + z * log_se)",
    }
    by_level = forecast.select("*", inline(array(*z_scores)).alias("level", "z"))
    return by_level.withColumns(
        {name: expr(bound) for name, bound in bounds.items()}
    ).drop("z")


def back_transforms() -> dict[str, Column]:
    """Return the published and the two textbook back-transforms from ``forecast_sarimax`` output to trip counts."""
    return {
        "published": col("arima"),
        "uncorrected": exp("log_forecast"),
        "half_variance": exp(col("log_forecast") + col("sigma2") / 2),
    }


def search_orders(
    history: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[Order] = CANDIDATE_ORDERS,
) -> DataFrame:
    """Select the candidate with the lowest BIC per series, and report its ``bic_gain`` over the default order.

    Seasonal AR and MA terms can nearly cancel and fit noise. AIC overfits this way on about one in
    five simple series, BIC hardly ever. The orders are null unless ``status`` is 'ok'.
    """
    if (
        len(
            {
                (order.d, order.seasonal_d, order.seasonal_d * order.period)
                for order in candidates
            }
        )
        != 1
    ):
        raise ValueError(
            "Likelihoods can only be compared between orders with the same differencing."
        )
    num_parameters = expr(
        "orders.p + orders.q + orders.seasonal_p + orders.seasonal_q + 2"
    )
    num_observations = expr("days - orders.d - orders.seasonal_d * orders.period")
    bic = -2 * col("log_likelihood") + num_parameters * log(num_observations)
    best_candidate = F.min(
        when(col("status") == "ok", struct("bic", "orders", "log_likelihood"))
    )
    return (
        fit_sarimax(history, keys, candidates)
        .withColumn("bic", bic)
        .groupBy(*keys, "days")
        .agg(
            when(count("bic") > 0, "ok").otherwise(F.min("status")).alias("status"),
            count("bic").alias("fitted_candidates"),
            best_candidate.alias("winner"),
            F.min(
                when(col("orders") == _order_literal(DEFAULT_ORDER), col("bic"))
            ).alias("default_bic"),
        )
        .select(
            *keys,
            "days",
            "status",
            "fitted_candidates",
            "winner.orders.*",
            "winner.log_likelihood",
            "winner.bic",
            (col("default_bic") - col("winner.bic")).alias("bic_gain"),
        )
    )


def _order_literal(order: Order) -> Column:
    return expr(
        f"struct({', '.join(f'{value} AS {name}' for name, value in order._asdict().items())})"
    )
