"""Forecast evaluation jobs. ``year`` is the training year; the hold-out period follows it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.operators import arima, evaluation
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.forecasting import arima_forecast, forecast_all
from flagfall.operators.revisions import get_latest_forecasts
from flagfall.operators.series import HORIZON_DAYS, build_backtest_splits
from flagfall.plans.forecasts import fit_city_arima
from flagfall.plans.inputs import (
    ZONE_KEYS,
    HOLD_OUT_MONTHS,
    DEFAULT_YEAR,
    Source,
    get_data_dir,
    load_hold_out_raw_trips,
    load_daily_history,
)
from flagfall.plans.outputs import OutputFolder
from flagfall.schema import FILED_MODEL_COLUMNS
from flagfall.session import checkpoint_df
from flagfall.sources.tables import read_filed_forecasts

# Models that are fast enough to refit for every zone and every backtest origin.
QUICK_MODELS = ("baseline", "linear_reg")


def publish_scores(
    source: Source, out: OutputFolder, months: Sequence[int] = HOLD_OUT_MONTHS
) -> DataFrame:
    """Join the stored forecasts to actuals and publish the comparison and scores. Every month must have an input file."""
    raw_trips = load_hold_out_raw_trips(out.spark, source, out.year, months)
    joined_df = checkpoint_df(
        evaluation.attach_actuals(
            out.report("demand_forecast"), evaluation.daily_actuals(raw_trips)
        )
    )
    out.publish("forecast_by_model", evaluation.forecast_by_model(joined_df))
    return out.publish("model_scorecard", evaluation.score_models(joined_df))


def publish_overlay(out: OutputFolder) -> DataFrame:
    """Publish the overlay chart dataset from the stored history, forecasts and actuals."""
    actuals = out.report("forecast_by_model").select("date", "real_data").distinct()
    joined_df = evaluation.attach_actuals(out.report("demand_forecast"), actuals)
    return out.publish(
        "forecast_overlay",
        evaluation.forecast_overlay(out.report("forecast_history"), joined_df),
    )


def model_scorecard(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = HOLD_OUT_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the three citywide forecasts and their RMSE, MAE and MAPE on the hold-out months."""
    out = OutputFolder(spark, output_dir, year)
    out.publish(
        "demand_forecast",
        forecast_all(checkpoint_df(load_daily_history(spark, source, year))),
    )
    return publish_scores(source, out, months)


def daily_actuals(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    months: Sequence[int] = HOLD_OUT_MONTHS,
) -> DataFrame:
    """Count raw trips per day in the hold-out months, as the ground truth for scoring forecasts."""
    return evaluation.daily_actuals(
        load_hold_out_raw_trips(spark, source, year, months)
    )


def forecast_by_model(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each model's daily forecast joined to the actual trip count."""
    forecasts = forecast_all(checkpoint_df(load_daily_history(spark, source, year)))
    return evaluation.forecast_by_model(
        evaluation.attach_actuals(forecasts, daily_actuals(spark, source, year))
    )


def forecast_overlay(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR, days: int = 30
) -> DataFrame:
    """Return recent history, the three forecasts and actuals in long format for an overlay chart."""
    history = checkpoint_df(load_daily_history(spark, source, year))
    joined_df = evaluation.attach_actuals(
        forecast_all(history), daily_actuals(spark, source, year)
    )
    return evaluation.forecast_overlay(history, joined_df, days)


def forecast_intervals(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
    levels: Sequence[int] = (80, 95),
) -> DataFrame:
    """Compute prediction intervals for the citywide ARIMA forecast and each level's coverage of hold-out days."""
    model = fit_city_arima(load_daily_history(spark, source, year), horizon)
    intervals = arima.prediction_intervals(
        arima.forecast_sarimax(model, horizon), levels
    )
    joined_df = evaluation.attach_actuals(
        intervals, daily_actuals(spark, source, year), how="left"
    )
    return evaluation.interval_coverage(joined_df).select(
        *(
            "date",
            "level",
            "step",
            "log_forecast",
            "log_se",
            "arima",
            "lower_bound",
            "upper_bound",
        ),
        *("real_data", "covered", "coverage_pct", *arima.parameter_columns(), "mse"),
    )


def arima_bias_scorecard(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Score the ARIMA bias correction variants against raw and clean hold-out counts.

    The published correction raises a high-volume series by several percent. The model is trained on clean counts
    but scored on raw counts, which are also higher, so one bias can mask the other.
    """
    variants = arima.back_transforms()
    raw_trips = load_hold_out_raw_trips(spark, source, year)
    forecast = (
        arima_forecast(load_daily_history(spark, source, year))
        .withColumns(variants)
        .select("date", *variants)
    )
    raw_actuals, clean_actuals = (
        evaluation.daily_actuals(trips).withColumn("actuals", lit(name))
        for name, trips in {"raw": raw_trips, "clean": clean_trips(raw_trips)}.items()
    )
    joined_df = evaluation.attach_actuals(
        forecast, raw_actuals.unionByName(clean_actuals)
    )
    return evaluation.score_models(
        joined_df, list(variants), ["actuals"]
    ).withColumnRenamed("model", "correction")


def zone_model_scorecard(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Score each pickup zone's baseline and regression forecasts on the hold-out period and flag the better model."""
    history = checkpoint_df(load_daily_history(spark, source, year, ZONE_KEYS))
    actuals = evaluation.daily_actuals(
        load_hold_out_raw_trips(spark, source, year), ZONE_KEYS
    )
    joined_df = evaluation.attach_actuals(
        forecast_all(history, HORIZON_DAYS, ZONE_KEYS, QUICK_MODELS),
        actuals,
        ZONE_KEYS,
        "left",
    )
    return evaluation.mark_best(
        evaluation.score_models(joined_df, QUICK_MODELS, ZONE_KEYS), ZONE_KEYS
    )


def rolling_backtest(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Refit the baseline and regression models at each month end and score them on the subsequent clean counts."""
    history = checkpoint_df(load_daily_history(spark, source, year))
    forecasts = forecast_all(
        build_backtest_splits(history, horizon), horizon, ["origin"], QUICK_MODELS
    )
    joined_df = evaluation.attach_actuals(
        forecasts, history.selectExpr("date", "trips AS real_data")
    )
    return evaluation.score_models(joined_df, QUICK_MODELS, ["origin"])


def filed_forecast_scorecard(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish scores per run and model for the latest forecast entries submitted by external planners."""
    forecasts = get_latest_forecasts(
        read_filed_forecasts(spark, get_data_dir(source))
    ).withColumnRenamed("forecast_date", "date")
    actuals = evaluation.zone_and_city_actuals(
        load_hold_out_raw_trips(spark, source, year)
    )
    scores = evaluation.score_models(
        evaluation.attach_actuals(forecasts, actuals, ZONE_KEYS),
        FILED_MODEL_COLUMNS,
        ["run_id"],
    )
    return OutputFolder(spark, output_dir, year).publish(
        "filed_forecast_scorecard", scores
    )
