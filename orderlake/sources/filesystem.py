"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and configuration. Cached because a JVM class lookup is much slower than a call."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve(spark: SparkSession, path: str):
    path_class, hadoop_conf = _hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every node and the catalog resolve it the same way."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a directory's direct children. Yields nothing if the directory is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> Callable[[], object] | None:
    """Create a directory and return a callback that deletes it, or None if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        return None
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def create_temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named directory that is deleted when the application exits.

    Returns its path and a cleanup callback that deletes it earlier.
    """
    fs, hadoop_path = _resolve(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return fs.makeQualified(hadoop_path).toString(), cleanup
