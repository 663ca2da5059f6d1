"""Data quality rules, expressed as SQL conditions on prepared trips."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from flagfall.schema import CHARGE_COLUMNS, MAX_CITY_ZONE_ID, MAX_ZONE_ID, PICKUP

PICKED_UP_IN_SOURCE_MONTH = (
    f"trunc(to_date({PICKUP}), 'month') = try_cast(source_month AS date)"
)

_NO_NEGATIVE_CHARGE = " AND ".join(
    f"{charge} >= 0" for charge in CHARGE_COLUMNS if charge != "tip_amount"
)


@dataclass(frozen=True)
class RuleSet:
    """Named SQL conditions, in report order. A rule passes on true and fails on false or null.

    With ``signed_speed``, a trip that ends before it starts has a negative speed instead of 0.
    """

    conditions: Mapping[str, str]
    signed_speed: bool = False

    @property
    def names(self) -> list[str]:
        """The rule names, which are also the names of their flag columns."""
        return list(self.conditions)

    def amended(self, **conditions: str) -> "RuleSet":
        """Return a copy with the given rules replaced or added."""
        return replace(self, conditions={**self.conditions, **conditions})


# Rules for cleaning trips. Thresholds are in minutes, miles, miles per hour and dollars.
STANDARD_RULE_SET = RuleSet(
    {
        "qa_dropoff_after_pickup": "trip_duration > 0",
        "qa_timedate": PICKED_UP_IN_SOURCE_MONTH,
        "qa_duration": "trip_duration > 0 AND trip_duration < 600",
        "qa_distance": "trip_distance > 0 OR (trip_distance = 0 AND total_amount > 0)",
        "qa_speed": "avg_speed BETWEEN 0 AND 70",
        "qa_payment_type": "payment_type BETWEEN 0 AND 4",
        "qa_total_amount": "total_amount > 0 AND total_amount < 1000",
        "qa_tip_amount": "tip_amount BETWEEN 0 AND total_amount",
        "qa_non_neg_amount": _NO_NEGATIVE_CHARGE,
        "qa_locationid": f"pulocationid BETWEEN 1 AND {MAX_CITY_ZONE_ID} AND dolocationid BETWEEN 1 AND {MAX_ZONE_ID}",
        "qa_ratecodeid": "ratecodeid BETWEEN 1 AND 6",
        "qa_vendorid": "vendorid IN (1, 2, 6, 7)",
        "qa_passenger_count": "passenger_count BETWEEN 0 AND 9",
    }
)

# Rules for exploratory analysis of a month. They are stricter, but allow two more payment types.
STRICT_RULE_SET = replace(STANDARD_RULE_SET, signed_speed=True).amended(
    qa_duration="trip_duration > 0 AND trip_duration < 300",
    qa_distance="trip_distance > 0",
    qa_speed="avg_speed > 0 AND avg_speed <= 30",
    qa_payment_type="payment_type BETWEEN 0 AND 6",
    qa_total_amount="total_amount > 0 AND total_amount < 300",
    qa_tip_amount="tip_amount BETWEEN 0 AND fare_amount",
    qa_non_neg_amount=f"{_NO_NEGATIVE_CHARGE} AND fare_amount > 0 AND tip_amount >= 0",
    qa_passenger_count="passenger_count BETWEEN 1 AND 8",
)
