"""PageRank of zones by trip flow, and clustering of zones by hourly demand profile.

Spark aggregates the trips to at most 265 by 265 flows or 263 by 24 hourly counts; the quality
rules allow no other zones. This small matrix is then solved in a single task, since iterating
with Spark jobs would cost seconds per step with no benefit at any scale.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from flagfall.operators.kpi import aggregate_kpis
from flagfall.schema import Schema, to_ddl
from flagfall.session import register_pickle_by_value

HOURS_PER_DAY = 24
FLOW_SHARE_SCHEMA: Schema = {
    "locationid": "bigint",
    "trips_out": "bigint",
    "trips_in": "bigint",
    "flow_share": "double",
}
CLUSTER_SCHEMA: Schema = {
    "pulocationid": "bigint",
    "trips": "bigint",
    "cluster": "int",
    "distance": "double",
}


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, its long-run share of a cab's stops, as ``flow_share``.

    With probability ``damping`` the cab follows one of its zone's outgoing trips. Otherwise, or if
    the zone has no pickups, it jumps to a uniformly random zone.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"The probability of following a trip must be at least 0 and below 1, not {damping}."
        )

    def compute_pagerank(routes: pd.DataFrame) -> pd.DataFrame:
        zones = np.union1d(routes["pulocationid"], routes["dolocationid"])
        pivot_table = routes.pivot(
            index="pulocationid", columns="dolocationid", values="trips"
        )
        flows = (
            pivot_table.reindex(index=zones, columns=zones).fillna(0).to_numpy("int64")
        )
        trips_out = flows.sum(axis=1)
        # Random jumps contribute equally to every zone, so they only affect the scale of the solution.
        transition_matrix = flows / np.maximum(trips_out, 1)[:, None]
        scores = np.linalg.solve(
            np.eye(len(zones)) - damping * transition_matrix.T, np.ones(len(zones))
        )
        return pd.DataFrame(
            dict(
                zip(
                    FLOW_SHARE_SCHEMA,
                    [zones, trips_out, flows.sum(axis=0), scores / scores.sum()],
                )
            )
        )

    routes = aggregate_kpis(trips, ["pulocationid", "dolocationid"], ["trips"])
    return routes.groupBy().applyInPandas(compute_pagerank, to_ddl(FLOW_SHARE_SCHEMA))


def zone_profile_clusters(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster pickup zones by their hourly trip distribution, using k-means weighted by trip count.

    Labels are initialized from each zone's peak period of the day, so no seed is needed and the result is
    never worse than that grouping. Clusters are numbered from 1 in order of their lowest zone id.
    """
    register_pickle_by_value(__name__)

    def cluster_zones(hourly_trips: pd.DataFrame) -> pd.DataFrame:
        pivot_table = hourly_trips.pivot(
            index="pulocationid", columns="hour", values="trips"
        ).sort_index()
        counts = (
            pivot_table.reindex(columns=range(HOURS_PER_DAY))
            .fillna(0)
            .to_numpy("int64")
        )
        totals = counts.sum(axis=1)
        peak_periods = np.argmax(
            [
                period.sum(axis=1)
                for period in np.array_split(counts, num_clusters, axis=1)
            ],
            axis=0,
        )
        labels, distances = _weighted_k_means(
            counts / totals[:, None], totals, peak_periods, num_clusters
        )
        return pd.DataFrame(
            dict(
                zip(
                    CLUSTER_SCHEMA,
                    [pivot_table.index, totals, pd.factorize(labels)[0] + 1, distances],
                )
            )
        )

    return (
        aggregate_kpis(trips, ["pulocationid", "hour"], ["trips"])
        .groupBy()
        .applyInPandas(cluster_zones, to_ddl(CLUSTER_SCHEMA))
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster and distance to its centroid. Every iteration lowers the cost, so it converges."""
    tolerance = 1e-12
    while True:
        unique_labels, labels = np.unique(labels, return_inverse=True)
        member_weights = (labels == np.arange(len(unique_labels))[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(points)), labels]
        needs_reassignment = distances.min(axis=1) < assigned_distances - tolerance
        if needs_reassignment.any():
            labels = np.where(needs_reassignment, distances.argmin(axis=1), labels)
        elif len(unique_labels) < num_clusters and assigned_distances.max() > tolerance:
            labels[
                np.argmax(
                    weights * assigned_distances**2 * (assigned_distances > tolerance)
                )
            ] = len(unique_labels)
        else:
            return labels, assigned_distances
