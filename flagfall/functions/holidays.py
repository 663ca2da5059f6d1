"""Observed US federal holidays as column expressions, avoiding a join to a holiday table."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

# Holidays on a fixed date: (month, day).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Juneteenth": (6, 19),
    "Independence Day": (7, 4),
    "Veterans Day": (11, 11),
    "Christmas Day": (12, 25),
}

# Holidays on a fixed weekday: (month, weekday, earliest possible day of the month).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 15),
    "Washington's Birthday": (2, MONDAY, 15),
    "Memorial Day": (5, MONDAY, 25),
    "Labor Day": (9, MONDAY, 1),
    "Columbus Day": (10, MONDAY, 8),
    "Thanksgiving Day": (11, THURSDAY, 22),
}

# First year of observance for holidays that were introduced later.
FIRST_OBSERVED = {"Martin Luther King Jr. Day": 1986, "Juneteenth": 2021}


def holiday_name(date_col: str) -> Column:
    """Return the name of the holiday observed on the date in ``date_col``, or null.

    A holiday on a Saturday is observed the Friday before, and one on a Sunday the Monday after.
    """
    day = f"`{date_col}`"
    weekend_day = f"date_add({day}, CASE weekday({day}) WHEN {FRIDAY} THEN 1 WHEN {MONDAY} THEN -1 END)"
    rules = {}
    for name, (month, day_of_month) in FIXED_HOLIDAYS.items():
        matches_date = " OR ".join(
            f"(month({d}) = {month} AND day({d}) = {day_of_month})"
            for d in (day, weekend_day)
        )
        rules[name] = f"weekday({day}) <= {FRIDAY} AND ({matches_date})"
    for name, (month, weekday, earliest_day) in FLOATING_HOLIDAYS.items():
        in_week = f"day({day}) >= {earliest_day} AND day({day}) < {earliest_day + 7}"
        rules[name] = (
            f"month({day}) = {month} AND weekday({day}) = {weekday} AND {in_week}"
        )
    for name, year in FIRST_OBSERVED.items():
        rules[name] += f" AND year({day}) >= {year}"
    return coalesce(*(when(expr(rule), name) for name, rule in rules.items()))


def is_holiday(date_col: str) -> Column:
    """Return 1 for an observed holiday and 0 otherwise."""
    return holiday_name(date_col).isNotNull().cast("int")
