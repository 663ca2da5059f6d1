"""Data quality audits: failures by rule, month and vendor, and the rows dropped during cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from flagfall import schema
from flagfall.functions.calendar import month_text
from flagfall.functions.numeric import percent, rounded_percent
from flagfall.functions.trip import avg_speed
from flagfall.operators.cleaning import (
    count_copies,
    dedupe_trips,
    failed_rules,
    flag_trips,
    passes,
    filter_valid_trips,
)
from flagfall.operators.joins import broadcast_if_small, prefilter_by_hash
from flagfall.operators.rules import (
    PICKED_UP_IN_SOURCE_MONTH,
    STANDARD_RULE_SET,
    STRICT_RULE_SET,
    RuleSet,
)
from flagfall.session import checkpoint_df

# A total reconciles if it is within half a cent of the sum of its charges.
FARE_TOLERANCE = 0.005

# Join keys that match a refund to its original trip.
RIDE_KEYS = ("vendorid", schema.PICKUP, schema.DROPOFF, "pulocationid", "dolocationid")


def failure_counts(
    rules: RuleSet = STANDARD_RULE_SET, weight: str = "1"
) -> list[Column]:
    """Return aggregates over flagged trips: ``total_rows`` and a ``<rule>_fail_count`` for each rule."""
    failures = (
        expr(f"sum(if({name}, 0, {weight})) AS {name}_fail_count")
        for name in rules.names
    )
    return [expr(f"sum({weight}) AS total_rows"), *failures]


def qa_counts(
    prepared: DataFrame, cleaned: DataFrame, rules: RuleSet = STANDARD_RULE_SET
) -> DataFrame:
    """Return the monthly ``failure_counts`` of ``prepared``, with the row count of ``cleaned`` as ``clean_rows``.

    When the clean rows are already stored, this avoids the shuffle that ``qa_summary`` needs.
    """
    failures = (
        flag_trips(prepared, rules).groupBy("source_month").agg(*failure_counts(rules))
    )
    clean_counts = cleaned.groupBy("source_month").agg(count("*").alias("clean_rows"))
    return failures.join(clean_counts, "source_month", "left").fillna(0, ["clean_rows"])


def qa_report(counts: DataFrame, rules: RuleSet = STANDARD_RULE_SET) -> DataFrame:
    """The monthly quality report from ``qa_counts``."""
    return counts.withColumn(
        "total_dropped_count", col("total_rows") - col("clean_rows")
    ).select(
        col("source_month").alias("month"),
        "total_rows",
        *(
            rounded_percent(f"{name}_fail_count", "total_rows").alias(
                f"{name}_fail_pct"
            )
            for name in rules.names
        ),
        "total_dropped_count",
        rounded_percent("total_dropped_count", "total_rows").alias("total_dropped_pct"),
    )


def qa_summary(prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET) -> DataFrame:
    """Report each rule's failure rate and the number of invalid or duplicate rows dropped per month.

    Every row, including duplicates, is counted under each rule it fails.
    """
    trips = flag_trips(count_copies(prepared, rules), rules)
    counts = trips.groupBy("source_month").agg(
        *failure_counts(rules, weight="copies"),
        count_if("is_valid_trip").alias("clean_rows"),
    )
    return qa_report(counts, rules)


def qa_summary_detailed(
    prepared: DataFrame, rules: RuleSet = STRICT_RULE_SET
) -> DataFrame:
    """Report monthly failure counts and percentages, per rule and overall. Duplication is not a failure."""
    counts = (
        flag_trips(prepared, rules)
        .groupBy(col("source_month").alias("month"))
        .agg(
            *failure_counts(rules),
            count_if(~col("is_valid_trip")).alias("total_invalid_count"),
        )
    )
    columns = ["month"]
    for prefix in [*(f"{name}_fail" for name in rules.names), "total_invalid"]:
        columns += [
            f"{prefix}_count",
            rounded_percent(f"{prefix}_count", "total_rows").alias(
                f"{prefix}_percentage"
            ),
        ]
    return counts.select(*columns)


def dropped_trips(prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET) -> DataFrame:
    """Return one row per invalid or duplicated trip, with the ``reason`` and its ``dropped_rows`` count."""
    is_valid = col("is_valid_trip")
    return (
        flag_trips(count_copies(prepared, rules), rules)
        .where(~is_valid | (col("copies") > 1))
        .select(
            *schema.CLEAN_TRIPS_SCHEMA,
            when(is_valid, "duplicate").otherwise(failed_rules(rules)).alias("reason"),
            (col("copies") - is_valid.cast("int")).alias("dropped_rows"),
        )
    )


def validity_counts(prepared: DataFrame) -> DataFrame:
    """Count the rows per month that pass the standard rules, the strict rules, both or neither."""
    return (
        prepared.withColumn("valid_standard", passes(STANDARD_RULE_SET))
        .withColumn("avg_speed", avg_speed(signed=STRICT_RULE_SET.signed_speed))
        .groupBy(
            "source_month",
            "valid_standard",
            passes(STRICT_RULE_SET).alias("valid_strict"),
        )
        .agg(count("*").alias("row_count"))
        .withColumn(
            "row_pct",
            percent(
                "row_count", F.sum("row_count").over(Window.partitionBy("source_month"))
            ),
        )
    )


def vendor_quality(
    prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET
) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per month and vendor."""
    group_keys = ["source_month", "vendorid"]
    # There are few distinct flag combinations, so aggregate them before unpivoting the rules.
    flag_counts = (
        flag_trips(prepared, rules)
        .groupBy(*group_keys, *rules.names)
        .agg(count("*").alias("rows"))
    )
    num_failed_rules = expr(" + ".join(f"int(NOT {name})" for name in rules.names))
    return (
        flag_counts.withColumn("failures", num_failed_rules)
        .unpivot([*group_keys, "rows", "failures"], rules.names, "rule_name", "passed")
        .groupBy(*group_keys, "rule_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr("sum(if(passed, 0, `rows`)) AS failed_rows"),
            expr("sum(if(passed OR failures > 1, 0, `rows`)) AS failed_alone"),
        )
        .withColumn("fail_pct", percent("failed_rows", "total_rows"))
    )


def fare_reconciliation(cleaned: DataFrame) -> DataFrame:
    """Report the trips billed above or below the sum of their charges, and by how much, per month and vendor."""
    discrepancy = col("gap")
    is_overbilled = discrepancy > FARE_TOLERANCE
    is_underbilled = discrepancy < -FARE_TOLERANCE
    return (
        cleaned.withColumn(
            "gap", expr(f"total_amount - ({' + '.join(schema.CHARGE_COLUMNS)})")
        )
        .groupBy(col("source_month").alias("month"), "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if(is_overbilled).alias("over_trips"),
            F.sum(when(is_overbilled, discrepancy).otherwise(0.0)).alias("over_money"),
            count_if(is_underbilled).alias("under_trips"),
            F.sum(when(is_underbilled, -discrepancy).otherwise(0.0)).alias(
                "under_money"
            ),
        )
    )


def refund_impact(prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET) -> DataFrame:
    """Report the monthly revenue of clean trips that were refunded in full.

    A refund is a second row for the same ride with the total negated. Cleaning drops that row but keeps
    the trip, so the KPI tables include refunded revenue. Each refund cancels at most one trip.
    """
    join_keys = ["source_month", *RIDE_KEYS, "total_amount"]
    refunds = dedupe_trips(prepared.where("total_amount < 0"), rules).withColumn(
        "total_amount", -col("total_amount")
    )
    refunds = checkpoint_df(
        refunds.groupBy(*join_keys).agg(count("*").alias("refunds"))
    )
    trips = dedupe_trips(filter_valid_trips(prepared, rules), rules, source=prepared)
    # Only trips with a refund are grouped by ride. The rest form one group per month and are aggregated map-side.
    rides = (
        trips.join(broadcast_if_small(refunds, refunds.count()), join_keys, "left")
        .groupBy(
            "source_month",
            "refunds",
            when(col("refunds").isNotNull(), struct(*join_keys)).alias("ride"),
        )
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("total_money"))
        .withColumn("refunded_trips", expr("least(trips, coalesce(refunds, 0))"))
        .withColumn("refunded_money", expr("ride.total_amount * refunded_trips"))
        .drop("refunds", "ride")
    )
    sums = (
        F.sum(name).alias(name)
        for name in (
            "trips",
            "refunds",
            "refunded_trips",
            "total_money",
            "refunded_money",
        )
    )
    combined = rides.unionByName(
        refunds.select("source_month", "refunds"), allowMissingColumns=True
    )
    monthly_totals = (
        combined.groupBy(col("source_month").alias("month")).agg(*sums).fillna(0)
    )
    return monthly_totals.withColumn(
        "refunded_pct", percent("refunded_money", "total_money")
    )


def misfiled_trips(
    prepared: DataFrame, rules: RuleSet = STANDARD_RULE_SET
) -> DataFrame:
    """Count distinct, otherwise valid trips found in the wrong month's file, per source month and pickup month.

    ``lost_trips`` and ``lost_money`` cover those that are also missing from their pickup month's file. A trip
    that appears in several wrong files is counted as lost once, under the earliest source month.
    """
    misfiled_rules = rules.amended(qa_timedate=f"NOT ({PICKED_UP_IN_SOURCE_MONTH})")
    misfiled = checkpoint_df(
        dedupe_trips(
            filter_valid_trips(prepared, misfiled_rules), rules, source=prepared
        )
    )
    join_keys = list(schema.PICKUP_FIRST_COLUMNS)
    correctly_filed = prefilter_by_hash(
        filter_valid_trips(prepared, rules).select(*join_keys),
        misfiled,
        join_keys,
        misfiled.count(),
    ).distinct()
    return (
        misfiled.join(correctly_filed.withColumn("held", lit(True)), join_keys, "left")
        .withColumn(
            "earliest", F.min("source_month").over(Window.partitionBy(*join_keys))
        )
        .withColumn("lost", expr("held IS NULL AND source_month = earliest"))
        .groupBy("source_month", month_text(schema.PICKUP).alias("pickup_month"))
        .agg(
            count("*").alias("trips"),
            count_if("lost").alias("lost_trips"),
            expr("sum(if(lost, total_amount, 0)) AS lost_money"),
        )
    )
