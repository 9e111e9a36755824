"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is decoded to the spherical-cap filters it passes,
and only ids are joined on those filters. Vectors are then shuffled to the few filters they share, where candidates
are verified by exact cosine similarity. A pair is counted only in its first shared filter, so a tile emits one
count and one edge per member instead of every pair.

Dense clusters of near-duplicates skip pairwise comparison. Vectors within half the threshold angle of the centroid
form a ball, in which every pair is linked by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.arrays import sizes_to_offsets, offsets_to_row_indices, concat_ranges
from orderlake.llm.cap_filters import ProductCode, design_codes, normalize_rows
from orderlake.llm.tiles import (
    find_component_roots,
    map_tiles,
    tile_pair_mask,
    assign_tiles,
)
from orderlake.operators.components import connected_components
from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize

_DECODE_BATCH_SIZE = 1024


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-4,
    block_size: int = 256,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`, `label`).

    Vectors with the same label and dimension are linked when their double-precision cosine similarity is at least
    `min_cosine`. A pair exactly at the threshold is missed with probability `miss_rate`. `n_links` counts the other
    directly linked rows. Each connected component is identified by its smallest id, which is marked as `kept`.

    Rows with a null id or label are never linked, nor are vectors that are null, empty, all zero, or contain a null
    or non-finite element. Duplicate rows are linked to each other. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    hashes = [
        F.xxhash64(F.lit(seed), "label", "embedding").alias(f"hash_{seed}")
        for seed in (0, 1)
    ]
    fingerprinted = embeddings.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("scope"),
        F.when(is_valid, F.struct(*hashes)).alias("fingerprint"),
    )
    unique_vectors = fingerprinted.filter(F.isnotnull("fingerprint")).groupBy(
        "fingerprint", "scope", "embedding"
    )
    unique_vectors = unique_vectors.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("count")
    )
    unique_vectors = materialize(
        unique_vectors.withColumn("class", F.monotonically_increasing_id())
    )

    postings = _find_shared_filters(unique_vectors, min_cosine, miss_rate)
    balls = _assign_balls(
        unique_vectors, postings.filter(F.col("size") > block_size), min_cosine
    )
    tiles = _build_tiles(
        unique_vectors, postings, balls.select("class", "ball"), block_size
    )
    ball_edges = balls.drop("ball")
    schema = "class bigint, n_links bigint, a bigint, b bigint"
    edges = materialize(
        map_tiles(
            tiles, "class", partial(_verify_tile, min_cosine), schema
        ).unionByName(ball_edges)
    )
    link_counts = edges.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(edges).withColumnRenamed("node", "first")
    results = unique_vectors.join(link_counts, "class", "left").join(
        components, "first", "left"
    )
    results = materialize(
        results.select("fingerprint", "first", "count", "n_links", "component")
    )

    component_id = F.coalesce("component", "first", "vec_id")
    return skew_safe_join(
        fingerprinted, results, ["fingerprint"], "left", ["vec_id"], key_counts=results
    ).select(
        "vec_id",
        F.expr("coalesce(n_links, 0) + coalesce(count - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_shared_filters(
    vectors: DataFrame, min_cosine: float, miss_rate: float
) -> DataFrame:
    """Return one posting per distinct vector (`class`) and shared filter (`group`), with the filter's bucket `size`."""
    scopes = vectors.groupBy("scope").agg(
        F.max(F.size("embedding")).alias("size"), F.count("*").alias("vectors")
    )
    dimensions, n_vectors = scopes.agg(F.max("size"), F.max("vectors")).first()
    codes = design_codes(dimensions or 1, n_vectors or 1, min_cosine, miss_rate)
    decoded = vectors.select("class", "scope", "embedding").mapInArrow(
        partial(_decode, codes), "class bigint, scope bigint, filter bigint"
    )
    postings = materialize(
        decoded.select("class", F.xxhash64("scope", "filter").alias("group"))
    )

    buckets = postings.groupBy("group").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("class")).alias("roster")
    )
    # Deduplicate filters whose buckets contain exactly the same vectors.
    buckets = buckets.filter("count > 1").withColumn(
        "first", F.min("group").over(Window.partitionBy("roster"))
    )
    buckets = materialize(buckets.filter("group = first").select("group", "count"))
    shared_postings = skew_safe_join(
        postings, buckets, ["group"], "inner", ["class"], key_counts=buckets
    )
    return materialize(shared_postings.withColumnRenamed("count", "size"))


def _assign_balls(
    vectors: DataFrame, hot_postings: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the vectors near the centroid of their largest filter bucket, with their `ball` and links within it."""

    def dot(left: Column | str, right: Column | str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda a, b: a + b,
        )

    assigned = hot_postings.groupBy("class").agg(
        F.max(F.struct("size", "group"))["group"].alias("ball")
    )
    members = vectors.join(assigned, "class").withColumn(
        "scale", F.expr("array_max(transform(embedding, x -> abs(x)))")
    )
    scaled = F.transform("embedding", lambda x: x / F.col("scale")).alias("vector")
    members = materialize(members.select("class", "first", "count", "ball", scaled))

    sums = (
        members.select("ball", F.posexplode("vector"))
        .groupBy("ball", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("ball").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    # Cosine of half the threshold angle, plus a margin for rounding error.
    threshold = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_in_ball = dot("vector", "centre") > threshold * F.sqrt(
        dot("vector", "vector") * dot("centre", "centre")
    )
    ball_members = skew_safe_join(
        members, materialize(centroids), ["ball"], "inner", ["class"]
    ).filter(is_in_ball)

    totals = materialize(
        ball_members.groupBy("ball").agg(
            F.sum("count").alias("total"), F.min("first").alias("b")
        )
    )
    edges = skew_safe_join(ball_members, totals, ["ball"], "inner", ["class"])
    return materialize(
        edges.selectExpr("class", "ball", "total - count AS n_links", "first AS a", "b")
    )


def _build_tiles(
    vectors: DataFrame, postings: DataFrame, balls: DataFrame, block_size: int
) -> DataFrame:
    """Assign each vector to the tiles of its filters, listed in `filters`. A filter's `core` is its largest ball."""
    postings = postings.join(balls, "class", "left")
    ball_sizes = postings.groupBy("group", "size", "ball").agg(
        F.count("ball").alias("inside")
    )
    layouts = ball_sizes.groupBy("group", F.col("size").alias("count")).agg(
        F.max(F.struct("inside", "ball"))["ball"].alias("core"),
        F.ceil(F.max("inside") / block_size).alias("core_blocks"),
        F.ceil((F.max("size") - F.max("inside")) / block_size).alias("outer_blocks"),
    )
    layouts = materialize(layouts)
    layout = F.struct("group", "core", "core_blocks", "outer_blocks")
    grouped = skew_safe_join(
        postings, layouts, ["group"], "inner", ["class"], key_counts=layouts
    ).groupBy("class", "ball")
    members = vectors.join(
        grouped.agg(F.collect_list(layout).alias("places")), "class"
    ).select(
        "class",
        "first",
        "count",
        "embedding",
        "ball",
        F.col("places.group").alias("filters"),
        F.inline("places"),
    )
    return assign_tiles(members, "class", F.col("ball") == F.col("core"))


def _to_normalized_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), dimensions))
    matrix.ravel()[
        concat_ranges(np.arange(len(sizes)) * dimensions, sizes)
    ] = embeddings.flatten().to_numpy()
    return normalize_rows(matrix)


def _decode(
    codes: list[ProductCode], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch.slice(start, _DECODE_BATCH_SIZE)
            vectors = _to_normalized_matrix(chunk["embedding"], len(codes[0].books[0]))
            rows, filters = zip(*[code.decode(vectors) for code in codes])
            ids = np.concatenate(
                [
                    local_ids * len(codes) + code_index
                    for code_index, local_ids in enumerate(filters)
                ]
            )
            yield chunk.select(["class", "scope"]).take(
                np.concatenate(rows)
            ).append_column("filter", pa.array(ids))


def _verify_tile(min_cosine: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    vectors = _to_normalized_matrix(tile["embedding"], len(tile["embedding"][0]))
    ball = tile["ball"].dictionary_encode().indices.fill_null(-1).to_numpy()
    adjacency = (
        np.triu(vectors @ vectors.T >= min_cosine)
        & tile_pair_mask(tile)
        & ((ball[:, None] != ball) | (ball < 0))
    )
    adjacency |= adjacency.T

    filters = tile["filters"].flatten().to_numpy()
    is_prior = filters < tile["group"][0].as_py()
    prior_filters, cols = np.unique(filters[is_prior], return_inverse=True)
    membership = np.zeros((len(tile), len(prior_filters)), np.float32)
    membership[
        offsets_to_row_indices(
            sizes_to_offsets(tile["filters"].value_lengths().to_numpy())
        )[is_prior],
        cols,
    ] = 1
    adjacency &= membership @ membership.T == 0

    n_links = adjacency @ tile["count"].to_numpy()
    ids = tile["first"].to_numpy()
    result = pa.record_batch(
        {
            "class": tile["class"],
            "n_links": n_links,
            "a": ids,
            "b": ids[find_component_roots(adjacency)],
        }
    )
    return result.filter(n_links > 0)
