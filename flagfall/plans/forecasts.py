"""Jobs that forecast citywide daily trip counts from one year of history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import arima, forecasting, regression, series
from flagfall.operators.series import HORIZON_DAYS
from flagfall.plans.inputs import DEFAULT_YEAR, Source, get_data_dir, load_daily_history
from flagfall.plans.kpis import kpi_daily, publish_kpi_tables
from flagfall.plans.outputs import OutputFolder
from flagfall.schema import PICKUP
from flagfall.session import checkpoint_df
from flagfall.sources.tables import read_raw_trips

log = logging.getLogger(__name__)


def publish_forecasts(out: OutputFolder, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Publish the gap-filled history and the three forecasts from the published daily KPI table."""
    history = out.publish(
        "forecast_history",
        series.build_daily_history(out.report("kpi_daily").select("date", "trips")),
    )
    forecasts = out.publish(
        "demand_forecast", forecasting.forecast_all(history, horizon)
    )
    if forecasts.where("arima IS NOT NULL").isEmpty():
        log.warning(
            "No ARIMA model fits the city's history of %d, so its published forecast is empty.",
            out.year,
        )
    return forecasts


def fit_city_arima(history: DataFrame, interval_days: int = 0) -> DataFrame:
    """Fit an ARIMA model to a single series. Log a warning and return an empty DataFrame if the fit fails."""
    model = checkpoint_df(arima.fit_sarimax(history, interval_days=interval_days))
    for days, status in (
        model.where("status != 'ok'").select("days", "status").collect()
    ):
        log.warning(
            "No ARIMA model fits the city's %d days of history, so it has no forecast: %s.",
            days,
            status,
        )
    return model.where("status = 'ok'")


def demand_forecast(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a year's history and a combined table of its seasonal naive, regression and ARIMA forecasts.

    Both are derived from the output folder's daily KPI table, which is first rebuilt from ``source``. If the folder
    already holds the year's clean trips, they are used instead of ``source``, and an up-to-date KPI table is reused.
    """
    out = OutputFolder(spark, output_dir, year)
    if not out.has_clean_trips():
        out.publish("kpi_daily", kpi_daily(spark, source, year))
    elif (
        not out.has_report("kpi_daily")
        or out.report_version("kpi_daily") < out.table_version()
    ):
        publish_kpi_tables(out, ["kpi_daily"])
    return publish_forecasts(out, horizon)


def holiday_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return the observed holidays in the date range of all raw pickups, including those with erroneous timestamps."""
    return series.holiday_dimension(read_raw_trips(spark, get_data_dir(source)), PICKUP)


def forecast_history(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the gap-filled citywide daily trip counts used to train the models."""
    return load_daily_history(spark, source, year)


def forecast_features(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the regression training set, with calendar flags and 7-day lagged demand for each day."""
    return regression.build_training_features(load_daily_history(spark, source, year))


def forecast_baseline(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the seasonal naive baseline forecast, which repeats the past year from its first day."""
    return series.forecast_baseline(load_daily_history(spark, source, year), horizon)


def linear_demand_fit(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Fit a linear regression of daily trips and return the coefficients of the calendar flags and the 7-day lag."""
    return regression.explode_coefficients(
        regression.fit_linear(forecast_features(spark, source, year))
    )


def forecast_linear(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast recursively with linear regression, feeding predictions back in as the 7-day lag."""
    history = checkpoint_df(load_daily_history(spark, source, year))
    return (
        forecasting.linear_forecast(history, horizon)
        .where("status = 'ok'")
        .drop("status")
    )


def seasonal_arima_fit(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the weekly seasonal ARIMA model's parameters. Log a warning and return no rows if the fit fails."""
    model = fit_city_arima(load_daily_history(spark, source, year))
    return model.select("days", *arima.parameter_columns(), "log_likelihood", "mse")


def forecast_arima(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the ARIMA forecast, adjusted for upcoming holidays, along with the fitted model parameters."""
    forecast = arima.forecast_sarimax(
        fit_city_arima(load_daily_history(spark, source, year)), horizon
    )
    return forecast.select(
        "date",
        "step",
        "is_holiday",
        "log_forecast",
        "arima",
        *arima.parameter_columns(),
        "mse"
    )
