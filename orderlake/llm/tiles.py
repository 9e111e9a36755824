"""Tiled pairwise comparison within groups, so that no task has to hold a large group or enumerate its pairs.

Each group is split into blocks, and a tile compares a block with itself or with another block. A group's core
members are already known to be connected, so they are only compared with the outer (non-core) members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.llm.frames import iter_sorted_groups

TILE_KEYS = ("group", "low_block", "high_block")
_RESULTS_PER_BATCH = 256


def assign_tiles(members: DataFrame, id_column: str, in_core: Column) -> DataFrame:
    """Hash the members of each `group` into its `outer_blocks` and `core_blocks`, and replicate them to their tiles."""
    id_hash = F.xxhash64(id_column)
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    block = F.when(in_core, n_outer + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    target_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    paired = members.filter(n_outer > 0).select(
        "*", block.alias("block"), F.explode(target_blocks).alias("to")
    )
    return paired.withColumns(
        {"low_block": F.least("block", "to"), "high_block": F.greatest("block", "to")}
    ).drop("to")


def tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a symmetric boolean mask of the pairs to compare in this tile."""
    if tile["low_block"][0] == tile["high_block"][0]:
        return ~np.eye(len(tile), dtype=bool)
    block = tile["block"].to_numpy()
    return block[:, None] != block


def map_tiles(
    members: DataFrame,
    id_column: str,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply `compare` to each tile's members, sorted by `id_column` so that task retries are deterministic."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for tile_batches in iter_sorted_groups(batches, TILE_KEYS):
            results.append(compare(pa.concat_batches(list(tile_batches))))
            if len(results) == _RESULTS_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    return (
        members.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, id_column)
        .mapInArrow(process_partition, schema)
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
