"""Staging of intermediate results in shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CLEANUPS: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()


def create_removable_folder(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a shared directory that is deleted on application exit. Return its path and an early cleanup callback."""
    return filesystem.create_temporary_folder(
        spark, f"{shared_folder(spark)}/orderlake", prefix
    )


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared directory that is deleted when the application or enclosing `short_lived_results` exits."""
    folder, cleanup = create_removable_folder(spark, prefix)
    if cleanup_stack := _CLEANUPS.get():
        cleanup_stack.callback(cleanup)
    return folder


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to a temporary directory and read them back, to avoid recomputing a reused result.

    Unlike a checkpoint, the Parquet copy has size statistics and supports column pruning. Pass an empty `folder`
    created beforehand to keep the result after a `short_lived_results` block exits.
    """
    spark = rows.sparkSession
    folder = folder or temporary_folder(spark, "stage")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete results materialized inside the block when it exits. Intended for long-running applications."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUPS.reset, _CLEANUPS.set(cleanup_stack))
        yield
