"""Forecast error metrics as aggregate expressions. Like other aggregates, they ignore nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide

from flagfall.functions.numeric import as_column


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the root mean squared error."""
    error = as_column(actual) - as_column(predicted)
    return sqrt(avg(F.pow(error, 2)))


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(as_column(actual) - as_column(predicted)))


def mape(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean absolute percentage error over non-zero actuals, or null if there are none."""
    return (
        avg(F.abs(try_divide(as_column(actual) - as_column(predicted), actual))) * 100
    )
