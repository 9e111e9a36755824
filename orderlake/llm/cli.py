"""Run one corpus query and write its result: `python -m orderlake.llm QUERY CORPUS_FOLDER OUTPUT_FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlake.llm import queries
from orderlake.session import build_session, tune_shuffle_partitions
from orderlake.sources import filesystem

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_overlap,
        queries.embedding_components,
        queries.toxicity_scores,
        queries.katz_scores,
        queries.chat_examples,
        queries.token_store_index,
        queries.near_duplicate_components,
        queries.shard_manifest,
        queries.pages_without_boilerplate,
        queries.mixture_rates,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line and run the query, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="python -m orderlake.llm", description="Run one query on a corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("corpus", help="folder of Parquet datasets")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    tune_shuffle_partitions(spark, filesystem.total_bytes(spark, args.corpus))
    QUERIES[args.query](spark, args.corpus).write.parquet(args.output)
