import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.operators import joins
from flagfall.operators.percentiles import exact_percentiles
from tests.builders import INF, NAN, make_df, values

QUANTILES = {"p0": 0.0, "p33": 0.33, "p50": 0.5, "p95": 0.95, "p100": 1.0}
PERCENTILE_SPECS = {name: ("value", quantile) for name, quantile in QUANTILES.items()}


def assert_matches_numpy(spark, groups, **options):
    rows = [(name, float(value)) for name, sample in groups.items() for value in sample]
    df = make_df(spark, rows, band="string", value="double")
    actual = {
        row.band: row[1:]
        for row in exact_percentiles(
            df, ["band"], PERCENTILE_SPECS, **options
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, sample in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(sample, list(QUANTILES.values())), rel=1e-12, abs=1e-9
        ), name


def make_edge_case_groups():
    rng = np.random.default_rng(1)
    return {
        "few": [1, 2, 4, 10],
        "one": [7],
        None: [3, 5],
        "tied": [2.5] * 3000 + [1, 9],
        "signed": rng.normal(0, 50, 2000),
        "one band": 100 + rng.random(5000) * 1e-6,
        "nested clusters": 10
        + np.concatenate([rng.random(600) * 10.0**-power for power in (1, 5, 9)]),
        "far apart": [1e-300, 1e300],
    }


def test_percentiles_match_numpy(spark):
    assert_matches_numpy(spark, make_edge_case_groups())


def test_value_ranges_are_narrowed_to_fit_sort_limit(spark):
    assert_matches_numpy(spark, make_edge_case_groups(), max_sorted_values=3)


def test_value_ranges_use_shuffle_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    assert_matches_numpy(spark, make_edge_case_groups())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e4, 1e4), min_size=1, max_size=30),
        min_size=10,
        max_size=30,
    )
)
def test_percentiles_of_arbitrary_groups(spark, samples):
    assert_matches_numpy(
        spark, {str(index): sample for index, sample in enumerate(samples)}
    )


def test_null_and_non_finite_values_are_ignored_per_column(spark):
    df = make_df(
        spark,
        [(1.0, None), (2.0, NAN), (4.0, INF), (10.0, None), (None, None)],
        a="double",
        b="double",
    )
    result_df = exact_percentiles(
        df, [], {"a50": ("a", 0.5), "a95": ("a", 0.95), "b50": ("b", 0.5)}
    )
    assert values(result_df) == [(3.0, pytest.approx(9.1), None)]
