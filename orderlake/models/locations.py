"""Cluster locations by name similarity and by delivery service metrics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.measures import total_orders
from orderlake.operators.cleaning import is_late
from orderlake.operators.components import connected_components
from orderlake.operators.joins import skew_safe_join
from orderlake.operators.keys import with_surrogate_key
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.scratch import materialize


def cluster_city_spellings(orders: DataFrame) -> DataFrame:
    """Cluster each country's city names into connected components at edit distance 1.

    The name with the most orders becomes the cluster's canonical spelling.
    """
    city_counts = orders.groupBy("country", "city").agg(total_orders())
    cities = materialize(with_surrogate_key(city_counts, ["country", "city"], "node"))
    members = cities.join(
        connected_components(_build_one_edit_edges(cities)), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    clusters = materialize(
        members.groupBy("component").agg(
            F.min(F.struct(-F.col("total_orders"), "city"))["city"].alias("usual_city"),
            F.count("*").alias("cluster_size"),
            F.sum("total_orders").alias("cluster_orders"),
        )
    )
    sizes = clusters.withColumnRenamed("cluster_size", "count")
    return skew_safe_join(
        members, clusters, ["component"], "inner", ["node"], sizes
    ).drop("component", "node")


def _build_one_edit_edges(cities: DataFrame) -> DataFrame:
    """Build edges that connect exactly the city names at edit distance 1, without pairwise comparisons.

    Each name gets one blocking key per wildcard position, either replacing a character or inserted between two.
    Names in the same block differ only at the wildcard, so an edge from each to the block's smallest node is enough
    to connect them all. A block holds at most one name per character of the alphabet, plus one.
    """
    length = F.length("city")
    blocking_keys = (
        cities.withColumn("gap", F.explode(F.sequence(F.lit(0), length)))
        .withColumn(
            "skipped",
            F.explode(F.sequence(F.lit(0), F.least(length - F.col("gap"), F.lit(1)))),
        )
        .withColumn(
            "rest", F.overlay("city", F.lit(""), F.col("gap") + 1, F.col("skipped"))
        )
    )
    min_node_in_block = F.min("node").over(Window.partitionBy("country", "gap", "rest"))
    return blocking_keys.select(F.col("node").alias("a"), min_node_in_block.alias("b"))


def cluster_locations_by_service(
    orders: DataFrame, n_segments: int = 4, min_orders: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster locations with k-means on their standardised late delivery rate, mean duration and mean rating."""
    duration = F.col("delivery_duration_days")
    metrics = materialize(
        orders.filter(
            F.isnotnull("delay_days") & F.isnotnull("rating") & (duration >= 0)
        )
        .groupBy("country", "city")
        .agg(
            total_orders(),
            (F.avg(is_late(F.col("delay_days")).cast("int")) * 100).alias("late_pct"),
            F.avg(duration).alias("avg_duration_days"),
            F.avg("rating").alias("avg_rating"),
        )
        .filter(F.col("total_orders") >= min_orders)
    )
    features = F.array("late_pct", "avg_duration_days", "avg_rating")
    if not metrics.agg(F.min(features) < F.max(features)).first()[0]:
        return metrics.withColumn("segment", F.lit(0))
    assembled = metrics.withColumn("figures", array_to_vector(features))
    scaled = (
        StandardScaler(inputCol="figures", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(k=n_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        scaled
    )
    return model.transform(scaled).select(*metrics.columns, "segment")


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt city names to a canonical spelling so that locations can be deduplicated.

    Returns one row per country and city with its cluster's canonical name (`usual_city`), size and order count.
    """
    return cluster_city_spellings(CAR_ORDERS.read(spark, data_dir))


def location_service_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four segments by delivery service metrics.

    Returns one row per location that has at least five orders with a valid delay, duration and rating. Each row holds
    the location's late delivery rate, mean duration, mean rating and `segment`.
    """
    return cluster_locations_by_service(CAR_ORDERS.read(spark, data_dir))
