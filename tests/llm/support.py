"""Helpers for building small test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm import datasets

TEXT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "x",
    "Ünï çödé İ 漢字 🙂",
    "a\x00b \x0b c\r\nd",
]
# Names that collide with the operators' temporary columns, plus two that require quoting.
CLASHING_NAMES = (
    "row",
    "id",
    "count",
    "draw",
    "rank",
    "tokens",
    "page",
    "lines",
    "found",
    "_salt",
    "a.b",
    "c`d",
)


def table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    return spark.createDataFrame(table(schema, rows), schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_NAMES])


def has_clashing_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def write_corpus(output_dir: Path, **rows_by_dataset: Iterable[tuple]) -> str:
    """Write all corpus datasets as Parquet and return the directory. Omitted datasets are written empty."""
    for dataset in datasets.ALL:
        pq.write_table(
            table(dataset.schema, rows_by_dataset.get(dataset.name, [])),
            dataset.path(str(output_dir)),
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for dataset in datasets.ALL:
            conn.execute(
                f"CREATE VIEW {dataset.name} AS FROM '{dataset.path(data_dir)}'"
            )
        return pa.table(conn.sql(statement))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
