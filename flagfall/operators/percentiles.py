"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task, which can run out of memory on a month of trips
or a busy zone. Here no task ever holds a large group. Values are counted into histogram buckets (``band``), and
cumulative counts locate the bucket containing the target rank. That bucket is the candidate range (``span``), and all
other values are pruned. An oversized range is split into sub-buckets and recounted separately. The final pass
sorts the values in each range. Two passes are enough until groups reach hundreds of millions of rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    least,
    lit,
    signum,
    sqrt,
    width_bucket,
)

from flagfall.operators.joins import broadcast_if_small, null_safe_join
from flagfall.session import checkpoint_df

# Buckets have equal width on a fourth-root scale; this many per unit makes them about 5% wide for
# trip measures. Bucket width affects only performance.
BUCKETS_PER_UNIT = 48
MAX_BUCKETS_PER_UNIT = 256
MAX_BUCKET_INDEX = 4096
SPLITS_PER_RANGE = 1024

# A range is oversized (``crowded``) if it is too large to sort in one task, or if it holds over a quarter of
# a large group, because recounting it is then cheaper than shuffling its values.
MAX_SORTED_VALUES = 1_000_000
SKEWED_BUCKET_CONDITION = "size > 100000 AND size * 4 > total"

# A range holds ``size`` values from ``low`` to ``high``, preceded by ``below`` of the group's ``total`` values.
# It is unresolved (``open``) unless these statistics determine all of its values.
_NEEDS_REFINEMENT = "low < high AND size > 2"


def bands_for(rows_per_group: float) -> int:
    """Choose the buckets per unit that balance first-pass histogram size against values collected in the final pass."""
    return max(1, min(round(rows_per_group**0.5 / 2), MAX_BUCKETS_PER_UNIT))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentile_specs: Mapping[str, tuple[str, float]],
    max_sorted_values: int = MAX_SORTED_VALUES,
    bands_per_unit: int = BUCKETS_PER_UNIT,
) -> DataFrame:
    """Return one row per group, with a linearly interpolated percentile for each entry in ``percentile_specs``.

    ``percentile_specs`` maps an output name to a column and a quantile from 0 to 1. Null and non-finite values
    are ignored, and groups with no other values are omitted. No task sorts more than
    ``max_sorted_values`` values of one range. ``df`` is read once per pass, and all passes but
    the last run eagerly, so it should be materialized or cached.
    """
    # Use positional aliases so that input names cannot collide with internal columns.
    key_aliases = [f"key_{position}" for position in range(len(keys))]
    value_aliases = {
        column: f"value_{position}"
        for position, (column, _) in enumerate(percentile_specs.values())
    }
    alias_exprs = (
        f"`{column}` AS {alias}"
        for column, alias in [*zip(keys, key_aliases), *value_aliases.items()]
    )
    aliased_df = df.selectExpr("0 AS grain", *alias_exprs)
    search = PercentileSearch(
        ["grain", *key_aliases],
        [
            (value_aliases[column], quantile)
            for column, quantile in percentile_specs.values()
        ],
    )
    percentiles = search.finish(
        search.count_bands(aliased_df, lit(bands_per_unit)),
        lambda _: aliased_df,
        max_sorted_values,
    )
    return percentiles.drop("grain").toDF(*keys, *percentile_specs)


@dataclass(frozen=True)
class PercentileSearch:
    """The steps of ``exact_percentiles``, for rows at multiple grains. ``group`` starts with the ``grain`` ID column."""

    group: Sequence[str]
    targets: Sequence[tuple[str, float]]

    @property
    def _columns(self) -> list[str]:
        return list(dict.fromkeys(column for column, _ in self.targets))

    def count_bands(self, df: DataFrame, bands_per_unit: Column) -> DataFrame:
        """First pass: compute ``size``, ``low`` and ``high`` of the finite values per group, column and bucket."""
        values_sql = ", ".join(f"double({column})" for column in self._columns)
        values = df.selectExpr(
            *self.group, f"posexplode(array({values_sql})) AS (measure, value)"
        )
        bucket = signum("value") * least(
            sqrt(sqrt(F.abs("value"))) * bands_per_unit, lit(MAX_BUCKET_INDEX)
        )
        finite_values = values.where("abs(value) < double('inf')")
        return finite_values.groupBy(
            *self.group, "measure", bucket.cast("int").alias("band")
        ).agg(*_range_aggregates())

    def merge_bands(self, buckets: DataFrame) -> DataFrame:
        """Merge partial bucket counts and bounds rolled up from finer groups."""
        merge_exprs = (
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        return buckets.groupBy(*self.group, "measure", "band").agg(*merge_exprs)

    def finish(
        self,
        buckets: DataFrame,
        get_grain_rows: Callable[[list[int]], DataFrame],
        max_sorted_values: int = MAX_SORTED_VALUES,
    ) -> DataFrame:
        """Return the group keys and one column per target. Each pass calls ``get_grain_rows`` for only the grains it needs."""
        is_oversized = f"{_NEEDS_REFINEMENT} AND (size > {max_sorted_values} OR ({SKEWED_BUCKET_CONDITION}))"
        ranges = self._first_spans(buckets)
        while True:
            ranges_by_target = expr(
                "sort_array(collect_list(struct(target, rank, total, below, size, low, high)))"
            )
            flags = (
                expr(f"any({is_oversized}) AS crowded"),
                expr(f"any({_NEEDS_REFINEMENT}) AS open"),
            )
            groups = checkpoint_df(
                ranges.groupBy(*self.group).agg(ranges_by_target.alias("spans"), *flags)
            )
            grain_id_exprs = (
                f"collect_set(if({flag}, grain, NULL))" for flag in ("crowded", "open")
            )
            range_count, oversized_grains, unresolved_grains = groups.selectExpr(
                f"count(*) * {len(self.targets)}", *grain_id_exprs
            ).first()
            if not oversized_grains:
                return self._sort_spans(
                    groups, get_grain_rows(unresolved_grains), range_count
                )
            ranges = groups.select(*self.group, inline("spans"))
            refined_ranges = self._narrow(
                broadcast_if_small(ranges.where(is_oversized), range_count),
                get_grain_rows(oversized_grains),
            )
            ranges = ranges.where(f"NOT ({is_oversized})").unionByName(refined_ranges)

    def _first_spans(self, buckets: DataFrame) -> DataFrame:
        measure_window = Window.partitionBy(*self.group, "measure")
        preceding_count = F.sum("size").over(measure_window.orderBy("band")) - col(
            "size"
        )
        cumulative_buckets = buckets.repartition(*self.group).withColumns(
            {"below": preceding_count, "total": F.sum("size").over(measure_window)}
        )
        target_structs = (
            f"struct({target} AS target, {self._columns.index(name)} AS source, {quantile}D * (total - 1) AS rank)"
            for target, (name, quantile) in enumerate(self.targets)
        )
        buckets_with_targets = cumulative_buckets.selectExpr(
            "*", f"inline(array({', '.join(target_structs)}))"
        )
        return self._holding_rank(buckets_with_targets.where("source = measure"))

    def _narrow(self, ranges: DataFrame, df: DataFrame) -> DataFrame:
        """Split each range into sub-buckets, count their values, and keep the one containing the target rank."""
        value = expr(
            f"array({', '.join(f'double({column})' for column, _ in self.targets)})[target]"
        )
        candidates = (
            null_safe_join(df, ranges, self.group)
            .withColumn("value", value)
            .where("value BETWEEN low AND high")
        )
        range_keys = [*self.group, "target", "rank", "total", "below"]
        sub_buckets = candidates.groupBy(
            *range_keys, width_bucket("value", "low", "high", SPLITS_PER_RANGE)
        ).agg(*_range_aggregates())
        preceding_count = F.sum("size").over(
            Window.partitionBy(*self.group, "target").orderBy("low")
        ) - col("size")
        return self._holding_rank(
            sub_buckets.withColumn("below", col("below") + preceding_count)
        )

    def _holding_rank(self, buckets: DataFrame) -> DataFrame:
        """Return each target's range. A rank between two buckets needs only the lower one's max and the upper one's min."""
        matching_buckets = buckets.where(
            "below <= ceil(rank) AND below + size > floor(rank)"
        )
        return matching_buckets.groupBy(*self.group, "target").agg(
            expr("min(rank) AS rank"),
            expr("min(total) AS total"),
            expr("if(count(*) = 1, min(below), max(below) - 1) AS below"),
            expr("if(count(*) = 1, min(size), 2) AS size"),
            expr("if(count(*) = 1, min(low), min(high)) AS low"),
            expr("if(count(*) = 1, max(high), max(low)) AS high"),
        )

    def _sort_spans(
        self, groups: DataFrame, df: DataFrame, range_count: int
    ) -> DataFrame:
        """Final pass: sort the values in unresolved ranges and interpolate. Each task shuffles one record per group."""
        target_ids = range(len(self.targets))
        range_exprs = (
            f"get(filter(spans, span -> span.target = {n}), 0) AS span_{n}"
            for n in target_ids
        )
        groups = groups.selectExpr(*self.group, "open", *range_exprs)
        bound_exprs = []
        range_conditions = []
        candidate_exprs = []
        for n, (column, _) in enumerate(self.targets):
            is_unresolved = f"span_{n}.low < span_{n}.high AND span_{n}.size > 2"
            bound_exprs += [
                f"if({is_unresolved}, span_{n}.low, NULL) AS low_{n}",
                f"span_{n}.high AS high_{n}",
            ]
            range_conditions.append(f"double({column}) BETWEEN low_{n} AND high_{n}")
            candidate_exprs.append(
                f"if({range_conditions[n]}, double({column}), NULL) AS picked_{n}"
            )
        bounds = groups.where("open").selectExpr(*self.group, *bound_exprs)
        candidates = null_safe_join(
            df, broadcast_if_small(bounds, range_count), self.group
        ).where(" OR ".join(range_conditions))
        sorted_value_aggs = (
            expr(f"sort_array(collect_list(picked_{n})) AS sorted_{n}")
            for n in target_ids
        )
        passthrough_aggs = (
            expr(f"any_value(span_{n}, true) AS span_{n}") for n in target_ids
        )
        combined_df = candidates.selectExpr(*self.group, *candidate_exprs).unionByName(
            groups.drop("open"), allowMissingColumns=True
        )
        return (
            combined_df.groupBy(*self.group)
            .agg(*sorted_value_aggs, *passthrough_aggs)
            .selectExpr(*self.group, *map(_interpolation_sql, target_ids))
        )


def _range_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _interpolation_sql(target: int) -> str:
    range_col = f"span_{target}"

    def build_value_sql(rounding_func: str) -> str:
        offset = f"int({rounding_func}({range_col}.rank) - {range_col}.below)"
        return f"coalesce(get(sorted_{target}, {offset}), if({offset} = 0, {range_col}.low, {range_col}.high))"

    lower = build_value_sql("floor")
    upper = build_value_sql("ceil")
    return f"{lower} + ({upper} - {lower}) * ({range_col}.rank - floor({range_col}.rank)) AS percentile_{target}"
