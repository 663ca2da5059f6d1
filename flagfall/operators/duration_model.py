"""Predict trip duration from features known at pickup: distance, pickup and dropoff zones, and hour of week.

Log duration is modeled as linear in log distance, plus one effect for each factor. The log scale
keeps predictions positive and near the median, so outliers such as a meter left running have
little influence. Training takes three aggregations and does not shuffle the trip rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    log1p,
    posexplode,
    regr_slope,
)

from flagfall.errors import MissingInputError
from flagfall.schema import MAX_ZONE_ID, PICKUP
from flagfall.session import checkpoint_df

INPUT_COLUMNS = (PICKUP, "pulocationid", "dolocationid", "trip_distance")

# Each factor has at most a few hundred levels, which bounds the size of the broadcast effect tables.
FACTORS = {
    "distance_band": "least(ceil(log1p(trip_distance) * 10), 100)",
    "hour_of_week": f"weekday({PICKUP}) * 24 + hour({PICKUP})",
    "pickup_zone": f"if(pulocationid BETWEEN 1 AND {MAX_ZONE_ID}, pulocationid, 0)",
    "dropoff_zone": f"if(dolocationid BETWEEN 1 AND {MAX_ZONE_ID}, dolocationid, 0)",
}

# Pseudo-count for shrinkage: each level is treated as having this many extra trips with zero effect.
PRIOR_TRIPS = 20


@dataclass(frozen=True)
class DurationModel:
    """A linear model in log distance, with a lookup table of ``level`` and ``effect`` for each fitted factor."""

    intercept: float
    slope: float
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Levels not seen in training have zero effect."""
        scored = trips.withColumn(
            "log_minutes", log1p("trip_distance") * self.slope + self.intercept
        )
        for factor, effects in self.effects.items():
            scored = (
                scored.join(
                    broadcast(effects), expr(f"level = {FACTORS[factor]}"), "left"
                )
                .withColumn("log_minutes", expr("log_minutes + coalesce(effect, 0D)"))
                .drop("level", "effect")
            )
        return scored.select(
            *trips.columns, exp("log_minutes").alias("predicted_minutes")
        )


def fit_duration_model(trips: DataFrame) -> DurationModel:
    """Fit the model to clean trips. Scans the input three times."""
    log_minutes = log("trip_duration")
    log_miles = log1p("trip_distance")
    mean_log_minutes, mean_log_miles, slope = trips.select(
        avg(log_minutes),
        avg(log_miles),
        coalesce(regr_slope(log_minutes, log_miles), lit(0.0)),
    ).first()
    if mean_log_minutes is None:
        raise MissingInputError("There are no clean trips to learn durations from.")
    # Fit distance first so that the effects of remote zones don't absorb variation explained by distance.
    distance_model = _with_effects(
        DurationModel(mean_log_minutes - slope * mean_log_miles, slope),
        trips,
        ["distance_band"],
    )
    return _with_effects(
        distance_model,
        trips,
        [factor for factor in FACTORS if factor not in distance_model.effects],
    )


def _with_effects(
    model: DurationModel, trips: DataFrame, factors: Sequence[str]
) -> DurationModel:
    """Extend a model with effects for ``factors``, estimated from the mean log residual at each level."""
    levels = array(*(expr(FACTORS[factor]) for factor in factors))
    level_effects = checkpoint_df(
        model.predict(trips)
        .withColumn("error", log(col("trip_duration") / col("predicted_minutes")))
        .select("error", posexplode(levels).alias("factor", "level"))
        .groupBy("factor", "level")
        .agg((F.sum("error") / (count("*") + PRIOR_TRIPS)).alias("effect"))
    )
    new_effects = {
        factor: level_effects.where(col("factor") == index).drop("factor")
        for index, factor in enumerate(factors)
    }
    return replace(model, effects={**model.effects, **new_effects})
