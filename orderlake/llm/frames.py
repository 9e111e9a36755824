"""Shared Spark helpers for preserving input columns and supplying data to Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.arrays import find_run_offsets

Value = TypeVar("Value")


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the working `columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append `result_cols`, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast `factory` and return a getter that caches its result across all tasks of a Python worker."""
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        if "made" not in broadcast.value:
            broadcast.value["made"] = cloudpickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_or_create


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split batches sorted by integer `keys` into groups, yielding an iterator of batch slices per group.

    Unlike `applyInArrow`, this has no per-group transfer overhead, which matters when most groups have two rows.
    """

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(find_run_offsets(key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:stop]

    for _, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield (batch_slice for _, batch_slice in group)
