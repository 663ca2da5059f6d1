"""Human-readable labels for weekday, month, hour and payment codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, map_from_arrays, try_element_at

# Code-to-label mappings used in reports.
WEEKDAYS = dict(enumerate(["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]))
MONTHS = dict(
    enumerate(
        [
            "Jan",
            "Feb",
            "Mar",
            "Apr",
            "May",
            "Jun",
            "Jul",
            "Aug",
            "Sep",
            "Oct",
            "Nov",
            "Dec",
        ],
        start=1,
    )
)
PAYMENT_TYPES = dict(
    enumerate(["Unknown", "Credit Card", "Cash", "No Charge", "Dispute"])
)


def decode_labels(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Look up the label for a code, returning null for unmapped codes."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code
    )


def hour_label(hour: Column | str) -> Column:
    """Format an hour of the day as HH:00."""
    return format_string("%02d:00", hour)
