"""Brute-force reference implementations of the computations that can't be expressed in SQL."""

import re
from datetime import datetime

import numpy as np
import pandas as pd
from pandas.tseries.holiday import USFederalHolidayCalendar

from flagfall import schema
from flagfall.plans.kpis_sql import KEYED_TRIPS, calendar_keys_sql
from flagfall.plans.quality_sql import clean_trips_sql
from flagfall.plans.scoring_sql import HOLD_OUT_ROWS
from tests.compare import run_sql

HOLIDAYS = USFederalHolidayCalendar().holidays("1970-01-01", "2100-12-31")
HOLD_OUT_TRIPS = calendar_keys_sql(clean_trips_sql("raw_trips", "2020-%"))
ARIMA_TERMS = ["beta", "ar1", "ar2", "ma1", "sar", "sma", "sigma2"]


def as_series(counts, start_date="2019-01-01") -> pd.Series:
    return pd.Series(
        counts, pd.date_range(start_date, periods=len(counts)), dtype=float
    )


def _daily_counts_by_zone(
    data_dir: str, rows_sql: str, zone_expr: str
) -> dict[int, pd.Series]:
    sql = f"SELECT {zone_expr} AS zone, date::TIMESTAMP AS day, count(*) AS n FROM ({rows_sql}) GROUP BY ALL"
    counts = run_sql(data_dir, sql)
    return {
        zone: rows.set_index("day").n.sort_index().asfreq("D")
        for zone, rows in counts.to_pandas().groupby("zone")
    }


def zone_trips(data_dir: str) -> dict[int, pd.Series]:
    """Return each pickup zone's daily clean trip counts for 2019, with NaN on days without trips."""
    return _daily_counts_by_zone(data_dir, KEYED_TRIPS, "pulocationid")


def city_trips(data_dir: str) -> pd.Series:
    return _daily_counts_by_zone(data_dir, KEYED_TRIPS, "0")[0]


def zone_actuals(data_dir: str) -> dict[int, pd.Series]:
    return _daily_counts_by_zone(data_dir, HOLD_OUT_ROWS, "pulocationid")


def city_actuals(data_dir: str, clean=False) -> pd.Series:
    return _daily_counts_by_zone(
        data_dir, HOLD_OUT_TRIPS if clean else HOLD_OUT_ROWS, "0"
    )[0]


def forecast_dates(series: pd.Series, horizon=60) -> pd.DatetimeIndex:
    return pd.date_range(series.index[-1], periods=horizon + 1)[1:]


def calendar_flags(dates: pd.DatetimeIndex) -> np.ndarray:
    return np.column_stack(
        [dates.isin(HOLIDAYS), np.eye(7)[dates.dayofweek], np.eye(12)[dates.month - 1]]
    )


def fit_linear_regression(*histories: pd.Series) -> np.ndarray:
    """Return the intercept and minimum-norm least-squares weights, using the full design matrix of all series."""
    features = np.vstack(
        [
            np.column_stack([calendar_flags(series.index), np.roll(series, 7)])
            for series in histories
        ]
    )
    target = np.concatenate(histories)
    weights = np.linalg.pinv(features - features.mean(axis=0), rcond=1e-11) @ (
        target - target.mean()
    )
    return np.concatenate([[target.mean() - features.mean(axis=0) @ weights], weights])


def linear_forecast(history: pd.Series, coefficients=None, horizon=60) -> pd.Series:
    future_dates = forecast_dates(history, horizon)
    if len(history) < 7:
        return pd.Series(np.nan, future_dates)
    coefficients = (
        fit_linear_regression(history) if coefficients is None else coefficients
    )
    values = list(history)
    for flags in calendar_flags(future_dates):
        values.append(coefficients @ [1, *flags, values[-7]])
    return pd.Series(values[-horizon:], future_dates)


def seasonal_naive_forecast(trips: pd.Series, horizon=60) -> pd.Series:
    return pd.Series(
        np.resize(trips.to_numpy()[-365:], horizon), forecast_dates(trips, horizon)
    )


def scores(actual: pd.Series, predicted: pd.Series) -> list:
    """Return the number of evaluated days, the number of missing predictions, RMSE, MAE and MAPE."""
    actual = actual.reindex(predicted.index).dropna()
    error = (actual - predicted[actual.index]).abs()
    if error.empty or error.isna().any():
        return [len(error), error.isna().sum(), np.nan, np.nan, np.nan]
    return [
        len(error),
        0,
        np.sqrt((error**2).mean()),
        error.mean(),
        100 * (error / actual).mean(),
    ]


def autocovariances(ar: np.ndarray, ma: np.ndarray, num_lags: int) -> np.ndarray:
    """Compute ARMA autocovariances for unit noise variance by solving the extended Yule-Walker equations."""
    size = max(len(ar), len(ma))
    ar, ma, psi = np.pad(ar, (0, size - len(ar))), np.pad(ma, (0, size - len(ma))), []
    for lag in range(size):
        psi.append(
            ma[lag]
            - sum(ar[ar_lag] * psi[lag - ar_lag] for ar_lag in range(1, lag + 1))
        )
    equations = np.zeros((size, size))
    for lag, ar_lag in np.ndindex(size, size):
        equations[lag, abs(lag - ar_lag)] += ar[ar_lag]
    gamma = list(
        np.linalg.solve(
            equations, [ma[lag:] @ psi[: size - lag] for lag in range(size)]
        )
    )
    while len(gamma) < num_lags:
        gamma.append(-ar[1:] @ gamma[:-size:-1])
    return np.array(gamma[:num_lags])


class DenseArimaModel:
    """The default ARIMA model at fixed parameters, computed from the full covariance matrix of the first differences."""

    def __init__(
        self, history: pd.Series, beta, ar1, ar2, ma1, sar, sma, sigma2, horizon=60
    ):
        self.admissible = (
            max(abs(ma1), abs(sar), abs(sma), abs(ar2), ar2 + abs(ar1)) < 1
        )
        if not self.admissible:
            return
        level = np.log(history.to_numpy()) - beta * history.index.isin(HOLIDAYS)
        diffs = np.diff(level)
        steps = np.arange(len(history) - 1 + horizon)
        ar = np.convolve([1, -ar1, -ar2], [1, 0, 0, 0, 0, 0, 0, -sar])
        ma = np.convolve([1, ma1], [1, 0, 0, 0, 0, 0, 0, sma])
        covariance = (
            sigma2
            * autocovariances(ar, ma, len(steps))[
                np.abs(steps[:, None] - steps[: len(diffs)])
            ]
        )
        cholesky = np.linalg.cholesky(covariance[: len(diffs)])
        std_residuals = np.linalg.solve(cholesky, diffs)
        self.log_likelihood = -np.sum(
            np.log(2 * np.pi) / 2 + np.log(cholesky.diagonal()) + std_residuals**2 / 2
        )
        self.mse = np.mean(
            np.square([level[0], *(std_residuals * cholesky.diagonal())])
        )
        forecast_diffs = covariance[len(diffs) :] @ np.linalg.solve(
            cholesky.T, std_residuals
        )
        self.log_forecast = (
            level[-1]
            + np.cumsum(forecast_diffs)
            + beta * forecast_dates(history, horizon).isin(HOLIDAYS)
        )
        whitened_cross_cov = np.linalg.solve(cholesky, covariance[len(diffs) :].T)
        conditional_cov = (
            covariance[np.abs(steps[:horizon, None] - steps[:horizon]), 0]
            - whitened_cross_cov.T @ whitened_cross_cov
        )
        self.log_se = np.sqrt(conditional_cov.cumsum(axis=0).cumsum(axis=1).diagonal())


def max_local_likelihood_gain(history: pd.Series, parameters: dict) -> float:
    """Return the largest log-likelihood gain from perturbing one coefficient by 0.01 or the variance by 1%."""
    perturbed_models = [
        DenseArimaModel(
            history,
            **parameters | {name: value + step * (value if name == "sigma2" else 1)},
        )
        for name, value in parameters.items()
        for step in (-0.01, 0.01)
    ]
    max_log_likelihood = max(
        model.log_likelihood for model in perturbed_models if model.admissible
    )
    return max_log_likelihood - DenseArimaModel(history, **parameters).log_likelihood


def parse_csv_field(text: str, dtype: str):
    """Parse one CSV field as ``dtype``, raising ``ValueError`` if it is malformed."""
    if not text or dtype == "string":
        return text or None
    if dtype == "timestamp_ntz":
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
            raise ValueError(text)
        return datetime(*map(int, re.split("[- :]", text)))
    if text.lower() in ("nan", "inf", "-inf"):
        return None
    if not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        raise ValueError(text)
    if dtype == "double":
        return float(text)
    integer_part, _, fractional_part = text.partition(".")
    limit = 2**31 if dtype == "int" else 2**63
    if fractional_part.strip("0") or not -limit <= int(integer_part) < limit:
        raise ValueError(text)
    return int(integer_part)


def parse_csv_exports(exports: list[dict]) -> tuple[list[dict], list[dict]]:
    """Parse CSV exports line by line and return the parsed trips and the rejected lines."""
    trips, rejects = [], []
    for export in exports:
        header, *lines = (export["body"] or "").replace("\r\n", "\n").split("\n")
        columns = [name.strip(" ").lower() for name in header.split(",")]
        for line_no, line in enumerate(lines, start=2):
            if line in ("", header):
                continue
            fields = line.split(",")
            row = {"export_id": export["export_id"], "line_no": line_no}
            errors = [
                ("missing_column", name)
                for name in schema.TRIP_SCHEMA
                if name not in [*columns, *schema.COLUMN_DEFAULTS]
            ]
            errors += [("field_count", None)] * (len(fields) != len(columns))
            for name, dtype in schema.TRIP_SCHEMA.items():
                try:
                    row[name] = (
                        parse_csv_field(fields[columns.index(name)].strip(" "), dtype)
                        if name in columns
                        else None
                    )
                except (ValueError, IndexError):
                    errors.append(("bad_value", name))
            if errors:
                rejects.append(
                    row
                    | {
                        "reason": errors[0][0],
                        "column_name": errors[0][1],
                        "line_text": line,
                    }
                )
            else:
                trips.append(row)
    return trips, rejects
