"""Readers for the landing directory, which holds plain text files of any size without line numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderlake.session import shuffle_partitions

# An uploader can embed the file ID in the file name, as in `file_id=17.txt`.
_ID_IN_NAME = r"^file_id=(-?[0-9]+)"
# By default a stream skips files a week older than its latest, but moved files keep their old modification time.
_MAX_FILE_AGE = f"{2**62}ms"


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the non-empty lines of all files under the directory, with file metadata and ordering columns.

    A leading byte-order mark is stripped, as it only identifies the file's encoding. Any others are preserved.
    """
    text_df = spark.read.text(landing_dir, recursiveFileLookup=True)
    return with_reading_order(_with_file_metadata(text_df))


def read_file_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the `file_id` and `file_path` of all files under the directory without opening them."""
    files_df = spark.read.load(landing_dir, "binaryFile", recursiveFileLookup=True)
    # Spark plans input partitions by file size, which creates far too many tasks for one row per file.
    return files_df.select(_file_id().alias("file_id"), "_metadata.file_path").coalesce(
        shuffle_partitions(spark)
    )


def read_lines_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-empty lines of newly landed files, with file metadata."""
    return _with_file_metadata(file_stream(spark, files_per_batch).text(landing_dir))


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers new files recursively, regardless of modification time."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def with_reading_order(lines_df: DataFrame) -> DataFrame:
    """Add `section` and `line_no`, which together sort each file's lines into their original order.

    `section` is the byte offset of the input split, and `line_no` increases by one with each line of that
    split. Tasks read their splits sequentially, even on retry, so no shuffle is needed. This must be
    applied before any shuffle.
    """
    return lines_df.withColumns(
        {
            "section": F.col("file_block_start"),
            "line_no": F.monotonically_increasing_id(),
        }
    )


def list_files(lines_df: DataFrame) -> DataFrame:
    """Aggregate the output of `read_lines` to one row per file, with its metadata and non-empty line count."""
    metadata_columns = (
        "file_id",
        "file_path",
        "file_name",
        "file_size",
        "file_modification_time",
    )
    return lines_df.groupBy(*metadata_columns).agg(F.count("*").alias("kept_lines"))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    non_empty_df = text_df.filter(F.col("value") != "")
    return non_empty_df.select(_file_id().alias("file_id"), "value", "_metadata.*")


def _file_id() -> Column:
    """Parse the ID from the file name, falling back to a hash of the file path."""
    id_from_name = F.nullif(
        F.regexp_extract("_metadata.file_name", _ID_IN_NAME, 1), F.lit("")
    )
    return F.coalesce(
        id_from_name.try_cast("bigint"), F.xxhash64("_metadata.file_path")
    )
