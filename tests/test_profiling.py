from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, floor, lit, sequence

from flagfall.operators import profiling as operators
from flagfall.operators.sampling import exact_stratified_sample
from flagfall.plans import profiling, profiling_sql, quality_sql
from flagfall.schema import PICKUP
from tests.builders import make_df, make_raw_trips_df, make_trip, values
from tests.compare import assert_same_rows, run_sql


def test_column_profile_is_exact_except_for_distinct_counts(spark, any_dir):
    sort_keys = [("source_month", "ascending"), ("column_name", "ascending")]
    actual = (
        profiling.approx_column_profile(spark, any_dir).toArrow().sort_by(sort_keys)
    )
    expected = run_sql(any_dir, profiling_sql.EXACT_COLUMN_PROFILE).sort_by(sort_keys)
    assert_same_rows(
        actual.drop_columns("distinct_values"), expected.drop_columns("distinct_values")
    )
    approx_counts = actual["distinct_values"].to_numpy()
    exact_counts = expected["distinct_values"].to_numpy()
    assert np.all(np.abs(approx_counts - exact_counts) <= 0.05 * exact_counts)


def test_high_cardinality_distinct_count_is_within_tolerance(spark):
    df = make_raw_trips_df(spark, [make_trip()]).withColumn(
        "extra", explode(sequence(lit(1), lit(300_000)))
    )
    profile = operators.column_profile(
        df.withColumn("extra", col("extra") / 100)
    ).where("column_name = 'extra'")
    assert profile.first().distinct_values == pytest.approx(300_000, rel=0.05)


def test_sample_has_exact_sizes_and_preserves_monthly_distributions(spark, data_dir):
    sql = f"SELECT source_month, {PICKUP}, total_amount FROM ({quality_sql.FLAG_TRIPS_STRICT}) WHERE is_valid_trip"
    population = run_sql(data_dir, sql).to_pandas()
    sample = profiling.sample_valid_trips(spark, data_dir).toPandas()
    assert Counter(sample.itertuples(index=False)) <= Counter(
        population.itertuples(index=False)
    )
    for month, rows in population.groupby("source_month"):
        sampled = sample[sample.source_month == month]
        assert len(sampled) == round(len(rows) / 100)
        for column in (PICKUP, "total_amount"):
            population_ranks, sample_ranks = (
                np.searchsorted(np.sort(pdf[column]), rows[column], "right")
                for pdf in (rows, sampled)
            )
            assert np.abs(
                population_ranks / len(rows) - sample_ranks / len(sampled)
            ).max() <= 3 / np.sqrt(len(sampled))


def test_sample_sizes_round_half_to_even_and_duplicates_are_sampled_individually(spark):
    sizes = {"a": 50, "b": 51, "c": 150, "d": 250, None: 350}
    df = make_df(
        spark,
        [(name,) for name, size in sizes.items() for _ in range(size)],
        name="string",
    )
    assert Counter(values(exact_stratified_sample(df, ["name"], 0.01))) == {
        "b": 1,
        "c": 2,
        "d": 2,
        None: 4,
    }


def test_narrow_margin_does_not_change_sample(spark):
    df = spark.range(40_000).withColumn("stratum", floor(col("id") / 5000))
    wide_ids, narrow_ids = (
        values(exact_stratified_sample(df, ["stratum"], 0.25, margin=margin), "id")
        for margin in (8.0, 0.25)
    )
    assert wide_ids == narrow_ids
    assert len(set(wide_ids)) == 10_000
    assert wide_ids != values(
        exact_stratified_sample(df, ["stratum"], 0.25, seed=99), "id"
    )
