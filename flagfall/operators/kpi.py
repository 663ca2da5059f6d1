"""Trip volume, revenue, duration, speed and distance KPIs at any grain, computed from cleaned trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from flagfall.functions.calendar import CALENDAR_KEYS, month_start, month_text
from flagfall.functions.labels import WEEKDAYS, decode_labels
from flagfall.functions.numeric import percent
from flagfall.operators.grains import Grains
from flagfall.operators.percentiles import (
    MAX_SORTED_VALUES,
    PercentileSearch,
    bands_for,
    exact_percentiles,
)
from flagfall.schema import PICKUP
from flagfall.session import checkpoint_df

TOTALS = {
    "trips": "count(*)",
    "total_money": "sum(total_amount)",
    "passenger_sum": "sum(passenger_count)",
    "distance_sum": "sum(trip_distance)",
}
MEANS = {
    "duration_mean": "trip_duration",
    "speed_mean": "avg_speed",
    "passenger_mean": "passenger_count",
    "distance_mean": "trip_distance",
}
PERCENTILES = {
    "duration_p50": ("trip_duration", 0.5),
    "duration_p95": ("trip_duration", 0.95),
    "speed_p50": ("avg_speed", 0.5),
    "distance_p50": ("trip_distance", 0.5),
}

# Measure columns of a KPI table, in output order.
MEASURES = (
    "trips",
    "duration_p50",
    "duration_p95",
    "duration_mean",
    "speed_p50",
    "speed_mean",
    "total_money",
    "passenger_mean",
    "passenger_sum",
    "distance_sum",
    "distance_p50",
    "distance_mean",
)
# Measure columns, in output order, of tables rolled up from monthly KPIs and of the hourly time series.
MERGED_MEASURES = (
    *TOTALS,
    "duration_p50",
    "duration_p95",
    "duration_mean",
    "speed_p50",
    "speed_mean",
    "distance_p50",
)
SERIES_MEASURES = ("trips", "speed_mean", "total_money", "distance_sum")

# Output tables and the grouping keys used to compute their measures.
GRAINS = {
    "kpi_daily": ("date",),
    "kpi_weekly": ("month", "week_start"),
    "kpi_monthly": ("month",),
    "kpi_hourly": ("month", "dow", "hour"),
    "kpi_monthly_pickup": ("month", "pulocationid"),
    "kpi_monthly_dropoff": ("month", "dolocationid"),
    "kpi_monthly_payment_type": ("month", "payment_type"),
}
TABLES = (*GRAINS, "kpi_hourly_timeseries")
HOURLY_KEYS = ("date", "hour")

# Pre-aggregation keys for totals and bucket counts. Every grain derivable from these keys is rolled up from them.
TOTAL_GROUP_KEYS = ("date", "hour", "payment_type")
BUCKET_GROUP_KEYS = ("date", "payment_type")

# All trip columns required by the measures and calendar keys.
MEASURED_COLUMNS = (
    PICKUP,
    "trip_duration",
    "avg_speed",
    "trip_distance",
    "total_amount",
    "passenger_count",
)


def add_calendar_keys(
    trips: DataFrame,
    names: Sequence[str] = tuple(CALENDAR_KEYS),
    timestamp_col: str = PICKUP,
) -> DataFrame:
    """Add the calendar keys in ``names``, derived from ``timestamp_col``. Other names are ignored."""
    return trips.withColumns(
        {
            name: CALENDAR_KEYS[name](timestamp_col)
            for name in names
            if name in CALENDAR_KEYS
        }
    )


def aggregate_kpis(
    trips: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, each of which is a column of ``trips`` or a calendar key.

    Without percentiles this is a single lazy aggregation. With them, ``trips`` is read several times
    and the result is computed eagerly; see ``exact_percentiles``.
    """
    return _with_month_text(
        _aggregate_measures(_with_keys(trips, keys), keys, measures)
    )


def aggregate_kpis_by_grain(
    trips: DataFrame,
    grains: Sequence[Sequence[str]],
    non_percentile_grains: Sequence[Sequence[str]] = (),
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> list[DataFrame]:
    """Return the ``aggregate_kpis`` result for each of ``grains``, then totals and means for ``non_percentile_grains``.

    All grains share three passes over the trips: totals, bucket counts, and the values near each percentile. A skewed
    group triggers extra passes for its own grain only. Keys must be dates, months or integers.
    """
    keyed_df = _with_keys(
        trips,
        [
            key
            for keys in [*grains, *non_percentile_grains, TOTAL_GROUP_KEYS]
            for key in keys
        ],
    )
    types = dict(keyed_df.dtypes)
    percentile_grains = Grains(grains, types)
    all_grains = Grains([*grains, *non_percentile_grains], types)

    base_grains = all_grains.with_cells(TOTAL_GROUP_KEYS)
    sum_exprs = TOTALS | {name: f"sum({column})" for name, column in MEANS.items()}
    partial_totals = (
        base_grains.stack(keyed_df)
        .groupBy(*base_grains.group)
        .agg(*_aliased_exprs(sum_exprs))
    )
    rollup_exprs = {
        name: f"sum({name}) / sum(trips)" if name in MEANS else f"sum({name})"
        for name in sum_exprs
    }
    totals = checkpoint_df(
        all_grains.roll_up(partial_totals, base_grains)
        .groupBy(*all_grains.group)
        .agg(*_aliased_exprs(rollup_exprs))
    )

    bucket_grains = percentile_grains.with_cells(BUCKET_GROUP_KEYS)
    group_sizes = dict(totals.groupBy("grain").avg("trips").collect())
    min_group_sizes = (
        min((group_sizes.get(grain_id, 0) for grain_id in grain_ids), default=0)
        for grain_ids in percentile_grains.fed_by(bucket_grains)
    )
    search, partial_search = (
        PercentileSearch(grain_set.group, list(PERCENTILES.values()))
        for grain_set in (percentile_grains, bucket_grains)
    )
    buckets = partial_search.count_bands(
        bucket_grains.stack(keyed_df),
        lit(list(map(bands_for, min_group_sizes)))[col("grain")],
    )
    buckets = search.merge_bands(percentile_grains.roll_up(buckets, bucket_grains))
    percentiles = search.finish(
        buckets,
        lambda grain_ids: percentile_grains.stack(keyed_df, grain_ids),
        max_sorted_values,
    )

    stacked_kpis = _combine_totals_and_percentiles(
        totals,
        percentiles.toDF(*percentile_grains.group, *PERCENTILES),
        percentile_grains.group,
        MEASURES,
    )
    tables = [
        percentile_grains.unstack(stacked_kpis, grain_id, MEASURES)
        for grain_id in range(len(grains))
    ]
    tables += [
        all_grains.unstack(totals, grain_id, list(sum_exprs))
        for grain_id in range(len(grains), len(all_grains.keys))
    ]
    return list(map(_with_month_text, tables))


def merge_months(monthly: DataFrame) -> DataFrame:
    """Roll up a KPI table across months, summing totals and taking the unweighted mean of other measures."""
    keys = [name for name in monthly.columns if name not in ("month", *MEASURES)]
    measures = [name for name in MERGED_MEASURES if name in monthly.columns]
    return monthly.groupBy(*keys).agg(
        *((F.sum if name in TOTALS else avg)(name).alias(name) for name in measures)
    )


def add_pct_of_total(kpi: DataFrame) -> DataFrame:
    """Add ``trip_pct`` and ``money_pct``, each row's percentage of the table's total trips and revenue."""
    pct_columns = {"trip_pct": "trips", "money_pct": "total_money"}
    return kpi.withColumns(
        {
            pct_col: percent(name, kpi.select(F.sum(name)).scalar())
            for pct_col, name in pct_columns.items()
        }
    )


def kpi_daily(trips: DataFrame) -> DataFrame:
    """Compute KPIs per pickup date."""
    return add_pct_of_total(aggregate_kpis(trips, ["date"]))


def kpi_weekly(trips: DataFrame, pooled: bool = False) -> DataFrame:
    """Compute KPIs per week, starting Monday. Unless ``pooled``, a week spanning two months averages its two parts."""
    return add_pct_of_total(
        aggregate_kpis(trips, ["week_start"])
        if pooled
        else merge_months(aggregate_kpis(trips, GRAINS["kpi_weekly"]))
    )


def kpi_hourly(trips: DataFrame, pooled: bool = False) -> DataFrame:
    """Compute KPIs per weekday and hour, averaged across months with a ``day`` label, or ``pooled`` over the year."""
    return add_pct_of_total(
        aggregate_kpis(trips, ["dow", "hour"])
        if pooled
        else _rollup_by_weekday_hour(aggregate_kpis(trips, GRAINS["kpi_hourly"]))
    )


def kpi_monthly(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute KPIs per pickup month and any ``by`` columns, such as zone or payment type."""
    return add_pct_of_total(aggregate_kpis(trips, ["month", *by]))


def kpi_routes(trips: DataFrame) -> DataFrame:
    """Compute KPIs per pickup and drop-off zone pair."""
    return add_pct_of_total(aggregate_kpis(trips, ["pulocationid", "dolocationid"]))


def kpi_hourly_timeseries(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate trips, speed, revenue and distance by ``keys``, date and hour. Hours with no trips are omitted."""
    return aggregate_kpis(trips, [*keys, "date", "hour"], SERIES_MEASURES)


def build_kpi_tables(
    trips: DataFrame, table_names: Sequence[str] = TABLES
) -> dict[str, DataFrame]:
    """Build the requested KPI tables (all eight by default), keyed by name, using shared passes over the trips."""
    percentile_table_names = [name for name in table_names if name in GRAINS]
    if not percentile_table_names:
        return dict.fromkeys(table_names, kpi_hourly_timeseries(trips))
    *tables, hourly_series = aggregate_kpis_by_grain(
        trips, [GRAINS[name] for name in percentile_table_names], [HOURLY_KEYS]
    )
    rollups = {"kpi_weekly": merge_months, "kpi_hourly": _rollup_by_weekday_hour}
    tables_by_name = {
        "kpi_hourly_timeseries": hourly_series.select(*HOURLY_KEYS, *SERIES_MEASURES)
    }
    for name, table in zip(percentile_table_names, tables):
        tables_by_name[name] = add_pct_of_total(
            rollups[name](table) if name in rollups else table
        )
    return {name: tables_by_name[name] for name in table_names}


def _with_keys(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add calendar keys, keeping ``month`` as a date so it is formatted once per group rather than per trip."""
    keyed_df = add_calendar_keys(trips, keys)
    return (
        keyed_df.withColumn("month", month_start(PICKUP))
        if "month" in keys
        else keyed_df
    )


def _with_month_text(kpi: DataFrame) -> DataFrame:
    return (
        kpi.withColumn("month", month_text("month")) if "month" in kpi.columns else kpi
    )


def _aliased_exprs(sql_exprs: Mapping[str, str]) -> list[Column]:
    return [expr(f"{sql_expr} AS {name}") for name, sql_expr in sql_exprs.items()]


def _aggregate_measures(
    keyed_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    agg_exprs = TOTALS | {name: f"avg({column})" for name, column in MEANS.items()}
    kpi = keyed_df.groupBy(*keys).agg(
        *_aliased_exprs(
            {
                name: agg_exprs[name]
                for name in agg_exprs
                if name in ("trips", *measures)
            }
        )
    )
    percentile_specs = {
        name: PERCENTILES[name] for name in measures if name in PERCENTILES
    }
    if not percentile_specs:
        return kpi.select(*keys, *measures)
    if set(keys) <= CALENDAR_KEYS.keys():
        return _combine_totals_and_percentiles(
            kpi, exact_percentiles(keyed_df, keys, percentile_specs), keys, measures
        )
    # Non-calendar keys can have such high cardinality that narrow buckets would barely reduce the row count.
    kpi = checkpoint_df(kpi)
    buckets_per_unit = bands_for(kpi.select(avg("trips")).first()[0] or 0)
    return _combine_totals_and_percentiles(
        kpi,
        exact_percentiles(
            keyed_df, keys, percentile_specs, bands_per_unit=buckets_per_unit
        ),
        keys,
        measures,
    )


def _combine_totals_and_percentiles(
    totals: DataFrame,
    percentiles: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    # Each group has one row in each table. A union followed by an aggregation also works when there are no keys.
    combined_df = totals.unionByName(percentiles, allowMissingColumns=True)
    return checkpoint_df(
        combined_df.groupBy(*keys).agg(
            *_aliased_exprs({name: f"max({name})" for name in measures})
        )
    )


def _rollup_by_weekday_hour(monthly: DataFrame) -> DataFrame:
    return merge_months(monthly).withColumn("day", decode_labels("dow", WEEKDAYS))
