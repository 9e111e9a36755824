"""Near-duplicate document detection by Jaccard similarity of word shingle sets.

Identical sets are deduplicated first. Sets that share an LSH band of SetSketch registers are candidates. A likelihood
estimate prunes unlikely pairs before any text is fetched, and the rest are verified against the full sets.

Candidates are checked in two passes, so that the cost of a large near-duplicate cluster is linear in its size.
The first compares each set with its most frequent bucket representative. The second compares the pairs in a bucket
that are still in different components. Neither materializes the pairs: a tile emits at most one edge per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import setsketch
from orderlake.llm.arrays import (
    sizes_to_offsets,
    unflatten_strings,
    flatten_strings,
    offsets_to_row_indices,
    concat_ranges,
)
from orderlake.llm.frames import wrap_rows, unwrap_rows
from orderlake.llm.tiles import TILE_KEYS, map_tiles, tile_pair_mask, assign_tiles
from orderlake.llm.words import text_chunk_slices
from orderlake.operators.components import connected_components
from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize, short_lived_results, temporary_folder

# Target number of sets per block. Blocks hold fewer sets if they would exceed the shingle limit.
_BLOCK_SETS, _BLOCK_SHINGLES = 256, 500_000
# Pairs estimated up to this many standard errors below the threshold are still verified against the full sets.
_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of `shingle_words`-word shingles reach a Jaccard similarity of `threshold`.

    `miss_rate` is the false negative rate for pairs exactly at the threshold; it is far lower for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_rate: float = 1e-5

    @property
    def banding(self) -> setsketch.Banding:
        """The LSH banding that satisfies `miss_rate`."""
        return setsketch.Banding.for_threshold(self.threshold, self.miss_rate)

    def is_reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether `intersection / union` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents` (`doc_id`, `text`).

    Each connected component is identified by its smallest id, and that document is kept. Text is split on ASCII
    whitespace, with A to Z lowercased. A text with too few words forms one shingle, and long texts are not truncated.
    Rows with no words or a null id match nothing and are kept. Rows that share an id are treated as one
    document, which can match through any of its texts. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    schema = "id bigint, n_shingles bigint, registers binary, checksum bigint"
    sketches = texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    fingerprint = F.when(
        F.isnotnull("id") & (F.col("n_shingles") > 0),
        F.struct("checksum", F.xxhash64("registers")),
    )
    sketches = materialize(
        sketches.withColumn("fingerprint", fingerprint).drop("checksum")
    )

    eligible = sketches.filter(F.isnotnull("fingerprint"))
    groups = materialize(
        eligible.groupBy("fingerprint").agg(
            F.min("id").alias("first"), F.count("*").alias("count")
        )
    )
    duplicate_groups = materialize(groups.filter("count > 1"))
    exact_duplicates = skew_safe_join(
        eligible,
        duplicate_groups,
        ["fingerprint"],
        "inner",
        ["id"],
        key_counts=duplicate_groups,
    )
    unique_sketches = eligible.join(
        groups.withColumnRenamed("first", "id"), ["id", "fingerprint"], "left_semi"
    )

    edges = _find_similar_pairs(
        unique_sketches.select("id", "n_shingles", "registers").distinct(),
        texts,
        similarity,
    )
    components = connected_components(
        edges.union(exact_duplicates.select("id", "first"))
    ).withColumnRenamed("node", "id")
    return skew_safe_join(
        sketches.select("id", "n_shingles"), components, ["id"], "left", ["n_shingles"]
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged. For duplicate ids, keep the first by text order."""
    folder = temporary_folder(documents.sparkSession, "dropped")
    with short_lived_results():
        drop_ids = materialize(
            find_near_duplicates(documents, similarity)
            .filter("NOT kept")
            .select("doc_id"),
            folder,
        )
    df = wrap_rows(
        documents.filter(F.isnotnull("doc_id")), doc_id=F.col("doc_id").cast("bigint")
    )
    deduped = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ).filter("n = 1")
    return unwrap_rows(deduped.join(drop_ids, "doc_id", "left_anti")).union(
        documents.filter(F.isnull("doc_id"))
    )


def _find_similar_pairs(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) between the deduplicated `sketches` to connect all similar sets."""
    sketches = materialize(sketches)
    band_bytes = similarity.banding.size * setsketch.REGISTER_DTYPE.itemsize
    bands = sketches.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(similarity.banding.bands - 1))).alias(
            "band"
        ),
    )
    postings = bands.select(
        "id",
        F.xxhash64(
            "band",
            F.substring("registers", F.col("band") * band_bytes + 1, F.lit(band_bytes)),
        ).alias("bucket"),
        F.least(
            F.greatest(F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_SETS)),
            F.lit(1.0),
        ).alias("load"),
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("count")
    )
    buckets = materialize(buckets.filter("count > 1"))
    members = materialize(
        skew_safe_join(
            postings,
            buckets.drop("count"),
            ["bucket"],
            "inner",
            ["id"],
            key_counts=buckets,
        )
    )

    # One row per set that has a candidate. Only this small subset is needed downstream.
    representatives = members.groupBy("id").agg(
        F.mode("leader", True).alias("group"), F.max("load").alias("load")
    )
    representatives = materialize(representatives)
    sketches = materialize(
        skew_safe_join(
            sketches, representatives.select("id"), ["id"], "left_semi", ["id"]
        )
    )
    texts = materialize(
        skew_safe_join(
            texts, representatives.select("id"), ["id"], "left_semi", ["text"]
        ).distinct()
    )

    def find_verified_edges(tiles: DataFrame) -> DataFrame:
        candidates = tiles.select(*TILE_KEYS, "block", "id", "component").join(
            sketches, "id"
        )
        filtered = map_tiles(
            candidates, "id", partial(_filter_candidates, similarity), candidates.schema
        )
        return map_tiles(
            filtered.join(texts, "id"),
            "id",
            partial(_verify_candidates, similarity),
            "a bigint, b bigint",
        )

    components = connected_components(
        find_verified_edges(_build_representative_tiles(representatives))
    ).withColumnRenamed("node", "id")
    members = skew_safe_join(members, components, ["id"], "left", ["bucket"])
    members = members.withColumn(
        "component", F.coalesce("component", "id")
    ).withColumnRenamed("bucket", "group")
    return find_verified_edges(
        _build_cross_component_tiles(members, texts, similarity)
    ).union(components)


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    """Split sets that share a representative into blocks, replicating it into each block to connect them."""
    members = members.filter("id != group")
    sizes = materialize(
        members.groupBy("group").agg(
            F.ceil(F.sum("load")).alias("n"), F.count("*").alias("count")
        )
    )
    joined = skew_safe_join(
        members, sizes, ["group"], "inner", ["id"], key_counts=sizes
    )
    blocks = joined.select(
        "group", "id", F.pmod(F.xxhash64("id"), F.col("n")).alias("block")
    ).union(sizes.select("group", "group", F.expr("explode(sequence(0, n - 1))")))
    return blocks.withColumns(
        {
            "low_block": F.col("block"),
            "high_block": F.col("block"),
            "component": F.col("id"),
        }
    )


def _build_cross_component_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every pair in a bucket except those within its largest component (`core`)."""
    component_stats = members.groupBy("group", "component").agg(
        F.sum("load").alias("load"),
        F.count("*").alias("count"),
        F.bit_xor(F.xxhash64("id")).alias("roster"),
    )
    buckets = component_stats.groupBy("group").agg(
        F.max(F.struct("load", "component"))["component"].alias("core"),
        F.ceil(F.max("load")).alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        F.sum("count").alias("count"),
        F.bit_xor("roster").alias("roster"),
    )
    # Deduplicate buckets, since different bands often produce identical membership.
    buckets = buckets.filter("outer_blocks > 0").withColumn(
        "first", F.min("group").over(Window.partitionBy("roster"))
    )
    buckets = materialize(buckets.filter("group = first").drop("first", "roster"))
    members = materialize(
        skew_safe_join(
            members,
            buckets.drop("count"),
            ["group"],
            "inner",
            ["id"],
            key_counts=buckets,
        )
    )

    large_bucket_members = members.filter("outer_blocks > 1")
    isolated_ids = _find_isolated_ids(
        texts.join(large_bucket_members, "id", "left_semi"), similarity
    )
    members = members.filter("outer_blocks = 1").unionByName(
        large_bucket_members.join(isolated_ids, "id", "left_anti")
    )
    return assign_tiles(members, "id", F.col("component") == F.col("core"))


def _find_isolated_ids(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids whose sets share too few shingles with all other sets combined to match any one of them.

    Shared boilerplate fills buckets with such sets. Counting shingles prunes them without pairwise comparisons.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                hashes, offsets = setsketch.shingle_sets(
                    batch["text"][chunk], similarity.shingle_words
                )
                sets = (
                    batch[chunk]
                    .select(["id", "version"])
                    .append_column("size", pa.array(np.diff(offsets)))
                )
                yield sets.take(offsets_to_row_indices(offsets)).append_column(
                    "shingle", pa.array(hashes.view(np.int64))
                )

    texts = texts.withColumn("version", F.hash("text"))
    by_shingle = texts.mapInArrow(
        explode_shingles, "id bigint, version int, size bigint, shingle bigint"
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        *[F.min(name).alias(name) for name in ("id", "version", "size")],
        F.count("*").alias("holders"),
    )
    unique_counts = (
        shingle_stats.filter("holders = 1").groupBy("id", "version", "size").count()
    )
    isolated = unique_counts.filter(
        ~similarity.is_reached(F.col("size") - F.col("count"), F.col("size"))
    )
    return (
        isolated.groupBy("id")
        .count()
        .join(texts.groupBy("id").count(), ["id", "count"])
        .select("id")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], 2**18):
            hashes, offsets = setsketch.shingle_sets(
                batch["text"][chunk], similarity.shingle_words
            )
            registers = setsketch.sketch(
                hashes, offsets, similarity.banding.n_registers
            )
            serialized = unflatten_strings(
                registers.tobytes(), np.arange(len(offsets)) * registers[0].nbytes
            ).cast(pa.binary())
            checksums = np.diff(sizes_to_offsets(hashes.view(np.int64))[offsets])
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "n_shingles": np.diff(offsets),
                    "registers": serialized,
                    "checksum": checksums,
                }
            )


def _candidate_pair_mask(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> np.ndarray:
    sizes = tile["n_shingles"].to_numpy()
    component = tile["component"].to_numpy()
    registers = (
        flatten_strings(tile["registers"])[0]
        .view(setsketch.REGISTER_DTYPE)
        .reshape(len(tile), -1)
    )
    std_error = math.sqrt(
        similarity.threshold * (1 - similarity.threshold) / registers.shape[1]
    )
    estimate_mask = (
        setsketch.estimate_similarities(registers, sizes)
        >= similarity.threshold - _MARGIN * std_error
    )
    size_mask = similarity.is_reached(sizes[:, None], sizes)
    return (
        tile_pair_mask(tile)
        & (component[:, None] != component)
        & estimate_mask
        & size_mask
        & size_mask.T
    )


def _filter_candidates(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep the tile members that are in a candidate pair, so that only their text is fetched."""
    return tile.filter(_candidate_pair_mask(similarity, tile).any(axis=1))


def _verify_candidates(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs that are already connected."""
    pair_mask = np.triu(_candidate_pair_mask(similarity, tile))
    hashes, offsets = setsketch.shingle_sets(tile["text"], similarity.shingle_words)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    ids = tile["id"].to_numpy()
    component = tile["component"].to_numpy().copy()
    in_row_set, edges = np.zeros(len(codes), bool), []
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(
            pair_mask[row] & (component != component[row]) & (sizes > 0)
        )
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_row_set[row_codes] = True
        is_shared = in_row_set[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row_set[row_codes] = False
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for neighbor in candidates[
            similarity.is_reached(
                intersection, sizes[row] + sizes[candidates] - intersection
            )
        ]:
            if component[neighbor] != component[row]:
                component[component == component[neighbor]] = component[row]
                edges.append((row, neighbor))
    a, b = ids[np.array(edges, int).reshape(-1, 2).T]
    return pa.record_batch({"a": a, "b": b})
