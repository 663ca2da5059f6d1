"""A kd-tree over projected vectors, and the nearest-neighbour search each task runs on its partition."""

import math
from typing import NamedTuple

import numpy as np

from flagfall.llm.arrays import concat_ranges, run_offsets

LEAF_SIZE = 64
# Floating-point tolerance for scores and squared distances scaled to about 1.
TOLERANCE = 1e-9
NO_ID = np.iinfo(np.int64).max


class KdTree(NamedTuple):
    """A complete binary tree rooted at 1. Node ``i`` has children ``2i`` and ``2i + 1``; leaves have bounding boxes."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, min_leaves: float) -> "KdTree":
        """Split at the median of the highest-variance axis until there are at least ``min_leaves`` leaves."""
        n_leaves = 1 << max(math.ceil(min_leaves) - 1, 0).bit_length()
        axes = np.zeros(n_leaves, np.int64)
        splits = np.zeros(n_leaves)
        points_by_node = {1: points}
        lows, highs = (
            np.full((2 * n_leaves, points.shape[1]), bound)
            for bound in (-math.inf, math.inf)
        )
        for node in range(1, n_leaves):
            node_points = points_by_node.pop(node)
            children = slice(2 * node, 2 * node + 2)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                splits[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, axes[node]] = lows[2 * node + 1, axes[node]] = splits[node]
        return cls(axes, splits, lows[n_leaves:], highs[n_leaves:])

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        dimensions = zip(points.T[:, :, None], self.lows.T, self.highs.T)
        return sum(
            (np.clip(values, low, high) - values) ** 2
            for values, low, high in dimensions
        )


class SearchSpace(NamedTuple):
    """Reduces maximum inner product search to nearest-neighbour search in a low-dimensional space.

    Indexed vectors are divided by the maximum norm and augmented with one component to give them unit length.
    Maximizing the inner product is then equivalent to minimizing the distance to the normalized query. A Gaussian
    projection scales each squared distance by a chi-square variable; ``stretch`` is its chosen quantile.
    """

    matrix: np.ndarray
    max_norm: float
    stretch: float

    def project_indexed(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, augment and project indexed vectors."""
        scaled = vectors / self.max_norm
        extra_component = np.sqrt(
            np.maximum(1 - (scaled * scaled).sum(axis=1, keepdims=True), 0)
        )
        return scaled @ self.matrix[:-1] + extra_component * self.matrix[-1]

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return vectors / norms(vectors)[:, None] @ self.matrix[:-1]

    def reach(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space, beyond which vectors are unlikely to score as high."""
        return self.stretch * (2 - 2 * scores / query_norms / self.max_norm + TOLERANCE)


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute each vector's L2 norm, avoiding overflow and underflow."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection on the CDF's power series."""
    low, high = 0.0, 4.0 * dof + 200
    for _ in range(60):
        mid = (low + high) / 2
        powers = (dof / 2 + term for term in range(int(high) + 100))
        cdf = sum(
            math.exp(power * math.log(mid / 2) - mid / 2 - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


def top_k_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that can appear in a query's top ``k``.

    Duplicate vectors have equal scores, and ties are broken by smallest id. Only the first ``k`` copies can
    qualify, plus one more in case a query excludes its self-match.
    """
    row_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    return order[concat_ranges(0, np.diff(run_offsets(group_ids[order]))) <= k]


def search(
    space: SearchSpace,
    ids: np.ndarray,
    vectors: np.ndarray,
    self_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` ids and scores that meet its minimum score. Unfilled slots score ``-inf``.

    Each query visits leaves in order of projected distance, doubling the batch size at each step, and scores their
    vectors until the next leaf is outside the search radius. Queries that visit the same leaf in a step share one
    matrix multiplication.
    """
    candidates = top_k_candidates(ids, vectors, k)
    ids, vectors = ids[candidates], vectors[candidates]
    points = space.project_indexed(vectors)
    tree = KdTree.build(points, len(points) / LEAF_SIZE)
    leaf_ids = tree.leaves_of(points)
    leaves = np.split(
        np.argsort(leaf_ids),
        np.cumsum(np.bincount(leaf_ids, minlength=len(tree.axes)))[:-1],
    )
    sq_distances = tree.gaps(space.project_queries(queries))
    query_norms = norms(queries)
    visit_order = np.argsort(sq_distances, axis=1, kind="stable")
    top_ids = np.full((len(queries), k), NO_ID)
    top_scores = np.full((len(queries), k), -math.inf)

    def update_top_k(active: np.ndarray, members: np.ndarray) -> None:
        cutoffs = (
            np.maximum(top_scores[active, -1], min_scores[active])
            - TOLERANCE * query_norms[active] * space.max_norm
        )
        passes = (queries[active] @ vectors[members].T >= cutoffs[:, None]) & (
            ids[members] != self_ids[active, None]
        )
        active = active[passes.any(axis=1)]
        passes = passes[passes.any(axis=1)]
        rows, columns = np.nonzero(passes)
        # Sum in component order so identical vectors get identical scores, which matmul does not guarantee.
        exact_scores = np.full(passes.shape, -math.inf)
        exact_scores[passes] = np.cumsum(
            queries[active[rows]] * vectors[members[columns]], axis=1
        )[:, -1]
        scores = np.hstack([top_scores[active], exact_scores])
        merged_ids = np.hstack(
            [top_ids[active], np.broadcast_to(ids[members], passes.shape)]
        )
        top = np.lexsort((merged_ids, -scores))[:, :k]
        top_scores[active], top_ids[active] = np.take_along_axis(
            scores, top, 1
        ), np.take_along_axis(merged_ids, top, 1)

    offset = 0
    while offset < len(leaves):
        batch = visit_order[:, offset : 2 * offset + 1]
        sq_radii = space.reach(np.maximum(top_scores[:, -1], min_scores), query_norms)
        active, positions = np.nonzero(
            np.take_along_axis(sq_distances, batch, 1) <= sq_radii[:, None]
        )
        by_leaf = np.argsort(
            batch[active, positions].astype(np.min_scalar_type(len(leaves))),
            kind="stable",
        )
        active, target_leaves = active[by_leaf], batch[active, positions][by_leaf]
        group_offsets = run_offsets(target_leaves)
        for start, end in zip(group_offsets, group_offsets[1:]):
            members = leaves[target_leaves[start]]
            for chunk_start in range(0, len(members), LEAF_SIZE):
                update_top_k(
                    active[start:end], members[chunk_start : chunk_start + LEAF_SIZE]
                )
        offset += batch.shape[1]
    return top_ids, top_scores
