"""Five-stage pipeline that turns raw documents into balanced training shards using `orderlake.llm`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the labels and the
benchmark. Every stage except the last returns rows of `docs` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.datasets import BENCHMARK, DOCUMENTS, LABELS
from orderlake.llm.decontamination import remove_contamination
from orderlake.llm.mixing import sample_mix, classify_topic
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.sharding import ShardMapStore, assign_shards
from orderlake.llm.toxicity import drop_toxic, fit_toxicity
from orderlake.sources.scratch import materialize, temporary_folder

SHARDS = 16


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those scored as toxic. No-op if there are no labels."""
    return drop_toxic(docs, fit_toxicity(docs, LABELS.read(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Documents with no words or no id are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that quotes a benchmark item, since the answer is often nearby. Null texts are kept."""
    return remove_contamination(docs, BENCHMARK.read(spark, sf_dir), max_hit_share=0)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources and languages. A null source or language is its own group."""
    nested_docs = docs.select(
        F.struct("*").alias("doc"), "doc_id", "text", "source", "lang"
    )
    return sample_mix(
        nested_docs.withColumn("topic", classify_topic(F.col("text")))
    ).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `virtual_slot`, a `shard` and a `position` within that shard."""
    shard_map = ShardMapStore(spark, temporary_folder(spark, "shard-map")).rebalance(
        docs, SHARDS
    )
    return assign_shards(docs, shard_map)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
