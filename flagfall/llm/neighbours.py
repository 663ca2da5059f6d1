"""Approximate maximum inner product search, based on SRS (Sun, Wang, Qin, Zhang and Lin, 2014).

Vectors are projected to a few dimensions and indexed by a single kd-tree. Its top levels are fitted on a sample and
partition the rows into cells; the lower levels are built by the task that searches a cell. Each query searches its own
cell first, then probes only the cells that the early termination test cannot prune given those initial results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from flagfall.llm import arrays
from flagfall.llm.kd_search import (
    NO_ID,
    KdTree,
    SearchSpace,
    chi_square_quantile,
    norms,
    search,
)
from flagfall.llm.parcels import Batches
from flagfall.llm.tables import deduplicate_by_id, settled, shuffle_partitions
from flagfall.llm.texts import apply_kernel

# Approximate per-task limits on the number of vector components and queries.
SHARD_COMPONENTS = 1 << 21
QUERIES_PER_BLOCK = 1024
MIN_CELL_ROWS = 256
SAMPLE_ROWS_PER_CELL = 16
GAPS_AT_ONCE = 1 << 21

FOUND = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.95,
    num_projections: int = 8,
    exclude_own_id: bool = True,
    sample_rows: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; the result has ``query_id``, ``rank``, ``vec_id`` and ``score``. Each
    true neighbour is found with a probability of at least ``confidence``. Scores are exact, in double precision, and
    ties go to the smaller id. Every vector is indexed; only the cell boundaries are fitted on ``sample_rows`` rows.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite component.
    For duplicate ids, the greatest vector is kept. Shorter vectors are zero-padded. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1 or num_projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and the number of projections must be positive, and the confidence between 0 and 1."
        )
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = settled(_filter_valid_vectors(queries))
    norm = apply_kernel(
        lambda column: pa.array(norms(_to_matrix(column))), "embedding", "double"
    )
    stats_df = vectors.select(size("embedding").alias("size"), norm.alias("norm"))
    num_rows, vector_dim, max_norm = stats_df.agg(
        F.count("*"), F.max("size"), F.max("norm")
    ).first()
    query_dim = queries.agg(F.max(size("embedding"))).first()[0]
    if not num_rows or not query_dim:
        return _select_top_k(spark.createDataFrame([], FOUND), k)

    projection = np.random.default_rng(seed).normal(
        size=(max(vector_dim, query_dim) + 1, num_projections)
    )
    index = _ShardedIndex(
        vectors,
        num_rows,
        SearchSpace(
            projection, max_norm, chi_square_quantile(confidence, num_projections)
        ),
        sample_rows,
    )
    home_results_df = settled(
        index.search(
            queries.withColumn("floor", lit(-math.inf)), k, exclude_own_id, home=True
        )
    )
    kth_score = when(F.count("*") == k, F.min("score")).alias("floor")
    thresholds_df = home_results_df.groupBy(col("query_id").alias("vec_id")).agg(
        kth_score
    )
    thresholds_df = queries.join(thresholds_df, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    return _select_top_k(
        home_results_df.union(
            index.search(thresholds_df, k, exclude_own_id, home=False)
        ),
        k,
    )


class _ShardedIndex:
    """Vector index with one shard per cell, or several for a skewed cell (e.g. one with many identical vectors)."""

    def __init__(
        self, vectors: DataFrame, num_rows: int, space: SearchSpace, sample_rows: int
    ):
        width = len(space.matrix) - 1
        rows_per_shard = max(SHARD_COMPONENTS // width, MIN_CELL_ROWS)

        def project(column: pa.Array) -> pa.Array:
            points = space.project_indexed(_to_matrix(column, width))
            return arrays.to_list_array(points.ravel(), np.full(*points.shape))

        sampled_df = vectors.filter(pmod(xxhash64("vec_id"), num_rows) < sample_rows)
        points_df = sampled_df.select(
            "vec_id", apply_kernel(project, "embedding", "array<double>").alias("point")
        )
        sample = _to_matrix(
            points_df.orderBy("vec_id").limit(sample_rows).toArrow()["point"],
            space.matrix.shape[1],
        )
        parallelism = min(
            shuffle_partitions(vectors.sparkSession), num_rows / MIN_CELL_ROWS
        )
        tree = KdTree.build(
            sample,
            min(
                max(num_rows / rows_per_shard, parallelism),
                len(sample) / SAMPLE_ROWS_PER_CELL,
            ),
        )

        def assign_cells(column: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(space.project_indexed(_to_matrix(column, width))),
                pa.int32(),
            )

        assigned_df = settled(
            vectors.withColumn("cell", apply_kernel(assign_cells, "embedding", "int"))
        )
        self.space = space
        self.tree = tree
        self.shards = np.zeros(len(tree.axes), np.int64)
        for cell, count in assigned_df.groupBy("cell").count().collect():
            self.shards[cell] = math.ceil(
                count / min(rows_per_shard, 2 * num_rows / len(self.shards))
            )
        first_shard, count = (
            get(lit(lookup), "cell")
            for lookup in (arrays.lengths_to_offsets(self.shards), self.shards)
        )
        self.vectors = assigned_df.withColumn(
            "shard", first_shard + pmod(xxhash64("vec_id", "cell"), count)
        ).drop("cell")

    def search(
        self, queries: DataFrame, k: int, exclude_own_id: bool, home: bool
    ) -> DataFrame:
        """Return each query's top ``k`` matches per probed shard, with the ``FOUND`` schema.

        If ``home`` is set, a query probes only its home shard, chosen from its own cell. Otherwise it probes every
        other shard within its search radius.
        """
        space = self.space
        width = len(self.space.matrix) - 1

        def search_shard(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            query_ids = query_table["vec_id"].to_numpy()
            vector_ids = index_table["vec_id"].to_numpy()
            excluded_ids = (
                query_ids if exclude_own_id else np.full(len(query_ids), NO_ID)
            )
            index_matrix = _to_matrix(index_table["embedding"], width)
            query_matrix = _to_matrix(query_table["embedding"], width)
            neighbour_ids, scores = search(
                space,
                vector_ids,
                index_matrix,
                excluded_ids,
                query_matrix,
                query_table["floor"].to_numpy(),
                k,
            )
            results = pa.table(
                {
                    "query_id": np.repeat(query_ids, k),
                    "vec_id": neighbour_ids.ravel(),
                    "score": scores.ravel(),
                }
            )
            return results.filter(scores.ravel() > -math.inf)

        probes_df = (
            settled(self._routes(queries, home))
            .withColumn("shard", explode("shards"))
            .drop("shards")
        )
        block_counts_df = probes_df.groupBy("shard").agg(
            ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks")
        )
        # Safe to broadcast: the table has only one row per shard.
        blocks_df = broadcast(settled(block_counts_df))
        query_df = probes_df.join(blocks_df, "shard").withColumn(
            "block", pmod(xxhash64("vec_id"), "blocks")
        )
        index_df = self.vectors.join(blocks_df, "shard").withColumn(
            "block", expr("explode(sequence(0, blocks - 1))")
        )
        cogrouped = query_df.groupBy("shard", "block").cogroup(
            index_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(search_shard, FOUND)

    def _routes(self, queries: DataFrame, home: bool) -> DataFrame:
        """Add a ``shards`` column listing the shards to probe for each query."""
        space = self.space
        tree = self.tree
        shard_counts = self.shards

        def route_queries(batches: Batches) -> Iterator[pa.RecordBatch]:
            shard_to_cell = arrays.parent_indices(shard_counts)
            shard_offsets = arrays.lengths_to_offsets(shard_counts)
            for batch in batches:
                for row_slice in arrays.slice_by_weight(
                    np.full(len(batch), max(len(shard_to_cell), len(shard_counts))),
                    GAPS_AT_ONCE,
                ):
                    chunk = batch[row_slice]
                    query_matrix = _to_matrix(chunk["embedding"], len(space.matrix) - 1)
                    points = space.project_queries(query_matrix)
                    home_cells = tree.leaves_of(points)
                    salt = (arrays.mix64(chunk["vec_id"].to_numpy()) >> 1).view(
                        np.int64
                    ) % np.maximum(shard_counts[home_cells], 1)
                    probe_mask = (
                        np.arange(len(shard_to_cell))
                        == (shard_offsets[home_cells] + salt)[:, None]
                    )
                    if not home:
                        distance_bounds = space.reach(
                            chunk["floor"].to_numpy(), norms(query_matrix)
                        )
                        probe_mask = (
                            ~probe_mask
                            & (tree.gaps(points) <= distance_bounds[:, None])[
                                :, shard_to_cell
                            ]
                        )
                    yield chunk.append_column(
                        "shards",
                        arrays.to_list_array(
                            np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)
                        ),
                    )

        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, shards array<long>"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return deduplicate_by_id(vectors, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )


def _to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert an Arrow list column to a zero-padded matrix with one row per vector."""
    values, lengths = arrays.from_list_array(column)
    value_mask = np.arange(width or lengths.max()) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = values
    return matrix


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
