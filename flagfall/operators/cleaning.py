"""Clean raw trips: fill defaults, derive columns, validate and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, xxhash64

from flagfall import schema
from flagfall.functions.file_names import extract_month, matches_months, source_month
from flagfall.functions.reuse import pushdown_barrier
from flagfall.functions.trip import avg_speed, trip_duration
from flagfall.operators.lots import (
    LOT,
    repartition_by_day,
    repartition_if_large,
    count_rows_per_day,
)
from flagfall.operators.rules import (
    PICKED_UP_IN_SOURCE_MONTH,
    STANDARD_RULE_SET,
    RuleSet,
)

# Rows that match on these columns are duplicates. Duration and speed are derived from them.
# Joins, and aggregations that spill to disk, sort by the columns in this order.
TRIP_DEDUP_KEYS = (*schema.PICKUP_FIRST_COLUMNS, "source_month")


def with_source_month(
    trips: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Derive ``source_month`` from ``source_file``, filtering to ``months`` if given."""
    if months is None:
        return trips.withColumn("source_month", source_month())
    return trips.where(matches_months(months)).withColumn(
        "source_month", extract_month()
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""

    def build_select_expr(name: str, dtype: str) -> str:
        if dtype not in ("float", "double"):
            return f"`{name}`"
        # Spark orders NaN above infinity, so one comparison catches NaN and both infinities.
        return f"if(abs(`{name}`) < double('inf'), `{name}`, NULL) AS `{name}`"

    return df.selectExpr(*(build_select_expr(name, dtype) for name, dtype in df.dtypes))


def fill_defaults(trips: DataFrame) -> DataFrame:
    """Fill nulls in the columns that have a default value."""
    return trips.fillna(schema.COLUMN_DEFAULTS)


def with_duration_and_speed(
    trips: DataFrame, rules: RuleSet = STANDARD_RULE_SET
) -> DataFrame:
    """Add ``trip_duration`` in minutes and ``avg_speed`` in miles per hour."""
    with_duration = trips.select(
        "*", pushdown_barrier(trip_duration().alias("trip_duration"))
    )
    return with_duration.withColumn("avg_speed", avg_speed(signed=rules.signed_speed))


def prepare_trips(
    raw: DataFrame, rules: RuleSet = STANDARD_RULE_SET, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep``, ``source_month`` and trip columns, then fill defaults and add duration and speed."""
    trips = fill_defaults(
        nullify_non_finite(raw.select(*keep, "source_month", *schema.TRIP_SCHEMA))
    )
    return with_duration_and_speed(trips, rules)


def passes(rules: RuleSet = STANDARD_RULE_SET) -> Column:
    """Return a non-null boolean column that is true when a prepared trip passes all rules."""
    return expr(f"coalesce({_all_rules_predicate(rules)}, false)")


def failed_rules(rules: RuleSet = STANDARD_RULE_SET) -> Column:
    """Return the comma-separated names of the rules that a flagged trip fails."""
    return concat_ws(
        ",", *(expr(f"if({name}, NULL, '{name}')") for name in rules.names)
    )


def flag_trips(prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET) -> DataFrame:
    """Add one non-null flag per rule (true if it passes) and ``is_valid_trip``."""
    flags = (
        f"coalesce({condition}, false) AS {name}"
        for name, condition in rules.conditions.items()
    )
    return prepared.selectExpr("*", *flags).withColumn(
        "is_valid_trip", expr(" AND ".join(rules.names))
    )


def filter_valid_trips(
    prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET
) -> DataFrame:
    """Return the rows that pass all rules. Predicates on unmodified columns are pushed down to the file scan."""
    return prepared.where(_all_rules_predicate(rules))


def filter_to_source_month(raw: DataFrame) -> DataFrame:
    """Return the rows, valid or not, whose pickup falls in their source file's month."""
    return raw.where(PICKED_UP_IN_SOURCE_MONTH)


def dedupe_trips(
    prepared: DataFrame,
    rules: RuleSet = STANDARD_RULE_SET,
    within: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate trips within each group of the ``within`` columns.

    Large inputs are first repartitioned into buckets (``LOT``), unless already bucketed. If the ``source``
    they were prepared from is given, only its pickup times are read to size the buckets.
    """
    bucket_cols = [LOT] if LOT in prepared.columns and LOT not in within else []
    trips = prepared.select(*TRIP_DEDUP_KEYS, *bucket_cols, *within)
    trip_hash = xxhash64(*TRIP_DEDUP_KEYS, *within)
    deduped = repartition_if_large(
        trips, prepared if source is None else source, trip_hash, DataFrame.distinct
    ).distinct()
    return with_duration_and_speed(deduped, rules).select(
        *within, *schema.CLEAN_TRIPS_SCHEMA
    )


def count_copies(prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET) -> DataFrame:
    """Return one row per distinct trip, with its number of occurrences as ``copies``."""

    def sum_copies(trips: DataFrame) -> DataFrame:
        return trips.groupBy(*trips.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )

    rows = prepared.select(*TRIP_DEDUP_KEYS, lit(1).alias("copies"))
    return with_duration_and_speed(
        sum_copies(
            repartition_if_large(rows, prepared, xxhash64(*TRIP_DEDUP_KEYS), sum_copies)
        ),
        rules,
    )


def clean_trips(
    raw: DataFrame, rules: RuleSet = STANDARD_RULE_SET, by_day: bool = False
) -> DataFrame:
    """Return the deduplicated valid trips. Defaults are filled first, so a null matches its column's default.

    With ``by_day``, rows per day are counted eagerly, and the deduplication shuffle also clusters the trips by day.
    """
    valid = filter_valid_trips(prepare_trips(raw, rules), rules)
    if by_day:
        valid = repartition_by_day(
            valid.select(*TRIP_DEDUP_KEYS),
            raw,
            count_rows_per_day(filter_to_source_month(raw)),
            xxhash64(*TRIP_DEDUP_KEYS),
        )
    return dedupe_trips(valid, rules, source=raw)


def _all_rules_predicate(rules: RuleSet) -> str:
    return " AND ".join(f"({condition})" for condition in rules.conditions.values())
