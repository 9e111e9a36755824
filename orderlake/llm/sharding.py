"""Partition documents into shards of nearly equal size using a fixed set of virtual slots.

Documents are hashed to slots by text, so identical texts are co-located. Only the small slot-to-shard map ever
changes: rebalancing moves the documents in reassigned slots and leaves the rest in place.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import wrap_rows, unwrap_rows
from orderlake.sources import filesystem
from orderlake.sources.journal import Journal

VIRTUAL_SLOTS = 4096
# Shards count as balanced when their sizes differ by at most this fraction of the mean.
TOLERANCE = 0.01


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. Documents in `split_slots` are rehashed by id across all slots."""

    version: int
    shard_of_slot: tuple[int, ...]
    split_slots: frozenset[int] = frozenset()

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per slot: `virtual_slot`, `shard` and `is_split`."""
        slots = range(len(self.shard_of_slot))
        columns = {
            "virtual_slot": pa.array(slots, pa.int32()),
            "shard": pa.array(self.shard_of_slot, pa.int32()),
            "is_split": [slot in self.split_slots for slot in slots],
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class ShardMapStore:
    """Versioned shard map storage. Each version is an immutable Parquet table in `<folder>/version=<n>`."""

    spark: SparkSession
    folder: str

    def read(self, version: int | None = None) -> ShardMap | None:
        """Read a committed version, defaulting to the latest. Return None if there is no such version."""
        committed_versions = self._finished.numbers()
        version = max(committed_versions, default=None) if version is None else version
        if version not in committed_versions:
            return None
        rows = sorted(
            self.spark.read.parquet(f"{self.folder}/version={version}").collect()
        )
        split_slots = frozenset(row.virtual_slot for row in rows if row.is_split)
        return ShardMap(version, tuple(row.shard for row in rows), split_slots)

    def rebalance(
        self, documents: DataFrame, n_shards: int, n_slots: int = VIRTUAL_SLOTS
    ) -> ShardMap:
        """Rebalance the latest map using the slot sizes of `documents` (`doc_id`, `text`) and commit a new version.

        The first version fixes `n_slots`, which should be at least 100 times `n_shards`.
        A slot larger than half a shard, e.g. due to a large group of duplicates, is split permanently.
        """
        previous = self.read() or ShardMap(0, (-1,) * n_slots)
        n_slots = len(previous.shard_of_slot)
        split_slots = previous.split_slots
        if not 0 < n_shards <= n_slots:
            raise ValueError(f"{n_slots} slots cannot fill {n_shards} shards.")
        sizes = _compute_slot_bytes(documents, n_slots, split_slots)
        if (
            skewed_slots := frozenset(
                np.flatnonzero(sizes > sizes.sum() / n_shards / 2).tolist()
            )
            - split_slots
        ):
            split_slots |= skewed_slots
            sizes = _compute_slot_bytes(documents, n_slots, split_slots)
        updated = ShardMap(
            max(self._begun(), default=0) + 1,
            _rebalance_slots(previous.shard_of_slot, sizes, n_shards),
            split_slots,
        )
        updated.as_frame(self.spark).write.parquet(
            f"{self.folder}/version={updated.version}"
        )
        self._finished.record(updated.version)
        return updated

    @property
    def _finished(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_finished")

    def _begun(self) -> list[int]:
        names = filesystem.list_child_names(self.spark, self.folder)
        return [
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ]


def record_size() -> Column:
    """Return a document's size in bytes: the UTF-8 length of its text (0 if null) plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def assign_shards(documents: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and a contiguous, zero-based `position` within the shard to each document.

    Positions are ordered by slot and id, and computed per slot so that no task sorts a whole shard. Null texts are
    treated as empty. Duplicate rows and rows with a null id each get their own position. Existing columns with
    these three names are replaced.
    """
    slot = _slot(len(shard_map.shard_of_slot), shard_map.split_slots)
    rows = wrap_rows(
        documents, virtual_slot=slot, id=F.col("doc_id"), tie=F.xxhash64("text")
    )
    # Both tables have one row per slot, so they are small enough to broadcast.
    slot_to_shard = F.broadcast(shard_map.as_frame(documents.sparkSession))
    slot_counts = (
        rows.groupBy("virtual_slot").count().join(slot_to_shard, "virtual_slot")
    )
    slot_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    ) - F.col("count")

    ranked = rows.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "tie")),
    )
    assigned = ranked.join(
        F.broadcast(slot_counts.withColumn("before", slot_offset)), "virtual_slot"
    )
    return unwrap_rows(
        assigned.withColumn("position", F.expr("before + rank - 1")),
        "virtual_slot",
        "shard",
        "position",
    )


def write_shards(documents: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write documents as Parquet under `<path>/shard=<n>`, each file sorted by `position`. `path` must not exist."""
    assigned = assign_shards(documents, shard_map)
    assigned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _slot(n_slots: int, split_slots: frozenset[int]) -> Column:
    text_slot = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(n_slots))
    return (
        F.when(
            text_slot.isin(sorted(split_slots)),
            F.pmod(F.xxhash64("doc_id"), F.lit(n_slots)),
        )
        .otherwise(text_slot)
        .cast("int")
    )


def _compute_slot_bytes(
    documents: DataFrame, n_slots: int, split_slots: frozenset[int]
) -> np.ndarray:
    sizes = np.zeros(n_slots, np.int64)
    for slot, size in (
        documents.groupBy(_slot(n_slots, split_slots))
        .agg(F.sum(record_size()))
        .collect()
    ):
        sizes[slot] = size
    return sizes


def _rebalance_slots(
    shard_of_slot: tuple[int, ...], sizes: np.ndarray, n_shards: int
) -> tuple[int, ...]:
    """Place unassigned slots, largest first, on the least-loaded shard, then move slots to balance the load."""
    assignment = np.array(shard_of_slot)
    unassigned = (assignment < 0) | (assignment >= n_shards)
    loads = np.bincount(assignment[~unassigned], sizes[~unassigned], n_shards).astype(
        np.int64
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -sizes[slot]):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
        loads[shard] += sizes[slot]
        # Assign empty slots round-robin so that future documents are also spread across shards.
        assignment[slot] = shard if sizes[slot] else slot % n_shards

    mean = loads.mean()
    while (imbalance := loads.max() - loads.min()) > TOLERANCE * mean:
        source, target = loads.argmax(), loads.argmin()
        candidates = np.flatnonzero(
            (assignment == source) & (sizes > 0) & (sizes < imbalance)
        )
        if not len(candidates):
            break
        # Prefer moves that take neither shard past the mean, since overshooting would require a move back.
        preferred = candidates[
            sizes[candidates] <= min(loads[source] - mean, mean - loads[target])
        ]
        slot = (
            preferred[sizes[preferred].argmax()]
            if len(preferred)
            else candidates[sizes[candidates].argmin()]
        )
        assignment[slot] = target
        loads[[source, target]] += -sizes[slot], sizes[slot]
    return tuple(assignment.tolist())
