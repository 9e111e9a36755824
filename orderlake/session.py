"""Helpers for creating and configuring a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column costs more than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or streaming micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Compressed input expands to several times its size in a shuffle.
_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They are optional and do not affect results."""
    builder = SparkSession.builder.appName("orderlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit the input size, unless `PARTITIONS_SETTING` is already set.

    AQE coalesces small shuffle partitions, but never increases an aggregation's initial partition count.
    """
    num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if not spark.conf.get(PARTITIONS_SETTING, None) and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(PARTITIONS_SETTING, num_partitions)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Call `job` on every item concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Threads inherit job groups, tags and context variables. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
