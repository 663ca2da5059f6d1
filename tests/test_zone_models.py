import numpy as np
import pandas as pd
import pytest

from flagfall.errors import MissingInputError
from flagfall.operators import duration_model, zone_patterns
from flagfall.plans import ingest_sql, kpis_sql, zone_models
from tests.brute_force import HOLD_OUT_TRIPS
from tests.builders import make_clean_trips_df, make_trip, values
from tests.compare import assert_matches_sql, run_sql


def test_flow_shares_match_pagerank_stationary_distribution(spark, any_dir):
    trips = run_sql(any_dir, kpis_sql.KEYED_TRIPS).to_pandas()
    zones = np.union1d(trips.pulocationid, trips.dolocationid)
    flows = pd.crosstab(trips.pulocationid, trips.dolocationid).reindex(
        index=zones, columns=zones, fill_value=0
    )
    transition_matrix = (
        0.85 * flows.div(flows.sum(axis=1), axis=0) + 0.15 / len(zones)
    ).fillna(1 / len(zones))
    names = {
        row["locationid"]: row["zone_name"]
        for row in run_sql(any_dir, ingest_sql.ZONE_DIMENSION).to_pylist()
    }

    result = (
        zone_models.zone_flow_rank(spark, any_dir).toPandas().sort_values("locationid")
    )
    assert list(result.locationid) == list(zones)
    assert list(result.zone_name) == [names.get(zone) for zone in zones]
    assert (list(result.trips_out), list(result.trips_in)) == (
        list(flows.sum(axis=1)),
        list(flows.sum(axis=0)),
    )
    np.testing.assert_allclose(
        result.flow_share,
        np.linalg.matrix_power(transition_matrix.to_numpy(), 256)[0],
        rtol=1e-9,
    )


def test_clusters_converge_and_match_or_beat_peak_period_baseline(spark, data_dir):
    trips = run_sql(data_dir, kpis_sql.KEYED_TRIPS).to_pandas()
    counts = pd.crosstab(trips.pulocationid, trips.hour).to_numpy()
    weights = counts.sum(axis=1)
    profiles = counts / weights[:, None]

    def compute_centroid_distances(labels):
        centroids = [
            np.average(profiles[labels == label], 0, weights[labels == label])
            for label in range(4)
        ]
        distances = np.linalg.norm(profiles[:, None] - np.array(centroids), axis=2)
        return distances[np.arange(len(labels)), labels], distances.min(axis=1)

    result = (
        zone_models.zone_profile_clusters(spark, data_dir)
        .toPandas()
        .sort_values("pulocationid")
    )
    assigned_dist, nearest_dist = compute_centroid_distances(
        result.cluster.to_numpy() - 1
    )
    baseline_dist, _ = compute_centroid_distances(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert list(result.trips) == list(weights)
    assert list(result.cluster.unique()) == [1, 2, 3, 4]
    np.testing.assert_allclose(
        [result.distance, nearest_dist], [assigned_dist, assigned_dist], atol=1e-9
    )
    assert weights @ assigned_dist**2 <= weights @ baseline_dist**2


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([1, 2, 3, 4, 4], [1, 2, 3, 4, 4]), ([5, 5, 1, 5], [1, 1, 2, 1])],
)
def test_cluster_count_matches_distinct_profile_count(spark, hours, clusters):
    rows = [
        make_trip(f"2019-01-15 {hour:02d}:00:00", pulocationid=zone)
        for zone, hour in enumerate(hours, start=1)
    ]
    result_df = zone_patterns.zone_profile_clusters(make_clean_trips_df(spark, rows))
    assert values(result_df, "pulocationid", "cluster") == list(
        enumerate(clusters, start=1)
    )
    assert set(values(result_df, "distance")) == {0}


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_hourly_demand_forecast_beats_hour_of_week_mean_on_holdout(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train, holdout = (
        run_sql(data_dir, sql).to_pandas()
        for sql in (kpis_sql.KEYED_TRIPS, HOLD_OUT_TRIPS)
    )
    forecast = (
        zone_models.zone_hourly_demand_forecast(spark, data_dir).toArrow().to_pandas()
    )
    forecast_key = ["pulocationid", "date", "hour"]
    baseline_key = ["pulocationid", "dow", "hour"]
    assert (
        len(forecast)
        == len(forecast.drop_duplicates(forecast_key))
        == train.pulocationid.nunique() * 60 * 24
    )
    assert set(forecast.date) == set(pd.date_range("2020-01-01", "2020-02-29").date)
    assert forecast.predicted_trips.between(0, len(train)).all()

    scored = forecast[forecast.date.isin(holdout.date)].assign(
        dow=lambda df: pd.to_datetime(df.date).dt.dayofweek
    )
    scored = scored.join(
        holdout.groupby(forecast_key).size().rename("truth"), forecast_key
    )
    scored = scored.join(
        train.groupby(baseline_key).size().rename("seen"), baseline_key
    ).fillna(0)
    baseline = scored.seen / scored.dow.map(
        pd.date_range("2019-01-01", "2019-12-31").dayofweek.value_counts()
    )
    assert np.mean((scored.predicted_trips - scored.truth) ** 2) < np.mean(
        (baseline - scored.truth) ** 2
    )


def test_hourly_demand_forecast_is_finite_with_sparse_history(spark, awkward_dir):
    predicted = (
        zone_models.zone_hourly_demand_forecast(spark, awkward_dir)
        .toArrow()["predicted_trips"]
        .to_numpy()
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_duration_model_beats_linear_baseline_on_holdout(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions_df = zone_models.trip_duration_model(spark, data_dir)
    observed_df = predictions_df.drop("predicted_minutes")
    assert_matches_sql(
        observed_df,
        data_dir,
        f"SELECT {', '.join(observed_df.columns)} FROM ({HOLD_OUT_TRIPS})",
    )

    train = run_sql(data_dir, kpis_sql.KEYED_TRIPS).to_pandas()
    result = predictions_df.toPandas()
    baseline = np.polyval(
        np.polyfit(train.trip_distance, train.trip_duration, 1), result.trip_distance
    )
    assert result.predicted_minutes.between(0, 600, inclusive="neither").all()
    assert (result.predicted_minutes - result.trip_duration).abs().mean() < (
        baseline - result.trip_duration
    ).abs().mean()


def test_duration_model_fits_single_trip_and_handles_unseen_zones(spark):
    model = duration_model.fit_duration_model(
        make_clean_trips_df(spark, [make_trip(minutes=12)])
    )
    unseen = [
        make_trip("2020-01-05 03:00:00", minutes, pulocationid=77, trip_distance=0.0)
        for minutes in (5, 50)
    ]
    assert values(
        model.predict(make_clean_trips_df(spark, unseen)), "predicted_minutes"
    ) == pytest.approx([12, 12])
    with pytest.raises(MissingInputError):
        duration_model.fit_duration_model(make_clean_trips_df(spark, []))
