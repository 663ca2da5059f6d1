"""Partitioning for the Jaccard join: each leader's sets are hashed into blocks, and a pair of blocks forms a tile.

The first ``open_blocks`` of a leader's ``blocks`` are paired with every block. The rest are paired only with those.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from flagfall.llm.tables import (
    lookup_join,
    settled,
    shuffle_partitions,
    with_group_totals,
)

# Target number of shingles per block. Each set counts as at least SET_LOAD shingles.
BLOCK_LOAD = 1 << 20
SET_LOAD = 1 << 11
MIN_BLOCK_SETS = 96
# A leader is a hot key above this many blocks. Up to this limit, processing all tiles is cheaper than a second pass.
HOT_LEADER_BLOCKS = 8


@dataclass(frozen=True)
class Tiling:
    """Expands entries with ``leader``, ``doc_id`` and ``n_shingles`` columns into one row per entry and tile."""

    block_load: int = BLOCK_LOAD

    def all_tiles(self, entries: DataFrame) -> DataFrame:
        """Build tiles that cover every pair of a leader's sets exactly once."""
        return _assign_tiles(
            self._blocked(entries).withColumn("open_blocks", col("blocks")),
            entries.columns,
        )

    def has_crowds(self, entries: DataFrame) -> bool:
        """Return whether any leader is a hot key."""
        loads = entries.groupBy("leader").agg(F.sum(self._set_load()).alias("load"))
        return not loads.filter(self._is_crowded()).isEmpty()

    def opening_tiles(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the first-pass tiles and the entries deferred to the second pass.

        Like ``all_tiles``, but a hot leader gets only the tiles of its first block. Its other blocks are deferred.
        """
        open_blocks = when(self._is_crowded(), 1).otherwise(col("blocks"))
        blocked = self._blocked(entries).withColumn("open_blocks", open_blocks)
        return _assign_tiles(blocked, entries.columns), blocked.filter(
            "block >= open_blocks"
        ).select(entries.columns)

    def closing_tiles(self, entries: DataFrame) -> DataFrame:
        """Build second-pass tiles that cover each pair of a leader's sets once.

        Pairs within the leader's largest component (the ``root`` with the highest load) are skipped.
        """
        loads = entries.groupBy("leader", "root").agg(
            F.sum(self._set_load()).alias("load")
        )
        layouts = loads.groupBy("leader").agg(
            F.max(struct("load", "root")).root.alias("main_root"),
            ceil(F.max("load") / self.block_load).alias("main_blocks"),
            ceil((F.sum("load") - F.max("load")) / self.block_load).alias(
                "open_blocks"
            ),
        )
        with_layout = lookup_join(
            entries, settled(layouts.filter("open_blocks > 0")), ["leader"], ["doc_id"]
        )
        doc_hash = xxhash64("doc_id", "main_root")
        main_block = col("open_blocks") + pmod(doc_hash, "main_blocks")
        block = when(col("root") == col("main_root"), main_block).otherwise(
            pmod(doc_hash, "open_blocks")
        )
        blocked = with_layout.withColumns(
            {"block": block, "blocks": expr("open_blocks + main_blocks")}
        )
        return _assign_tiles(blocked, entries.drop("root").columns)

    def _set_load(self) -> Column:
        return least(greatest("n_shingles", lit(SET_LOAD)), lit(self.block_load))

    def _is_crowded(self) -> Column:
        return col("load") > HOT_LEADER_BLOCKS * self.block_load

    def _blocked(self, entries: DataFrame) -> DataFrame:
        aggs = {"load": (F.sum, self._set_load()), "sets": (F.sum, lit(1))}
        with_load = with_group_totals(entries, ["leader"], ["doc_id"], **aggs)
        # Split groups with few tiles into smaller blocks, aiming for about one tile per shuffle partition.
        target_blocks = math.isqrt(2 * shuffle_partitions(entries.sparkSession))
        min_blocks = least(ceil(col("sets") / MIN_BLOCK_SETS), lit(target_blocks))
        n_blocks = greatest(ceil(col("load") / self.block_load), min_blocks)
        return with_load.withColumns(
            {"blocks": n_blocks, "block": pmod(xxhash64("doc_id", "leader"), n_blocks)}
        )


def group_by_tile(tiled: DataFrame) -> GroupedData:
    """Repartition rows by their assigned task and group them by tile."""
    partitioned = tiled.repartitionById(shuffle_partitions(tiled.sparkSession), "task")
    return partitioned.groupBy("task", "leader", "low_block", "high_block")


def _assign_tiles(blocked: DataFrame, columns: list[str]) -> DataFrame:
    """Number each leader's tiles and assign them to tasks round-robin, avoiding the skew of hash partitioning."""
    other_block = "explode(sequence(0, if(block < open_blocks, blocks, open_blocks) - 1)) AS other"
    tile_cols = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    triangle_side = "least(high_block, open_blocks)"
    tile_id = f"{triangle_side} * ({triangle_side} + 1) DIV 2 + (high_block - {triangle_side}) * open_blocks + low_block"
    task = f"int(pmod(hash(leader) + {tile_id}, {shuffle_partitions(blocked.sparkSession)})) AS task"
    return (
        blocked.selectExpr("*", other_block)
        .withColumns(tile_cols)
        .selectExpr(task, *tile_cols, "block", *columns)
    )
