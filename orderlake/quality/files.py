"""Data quality checks for landed files: reconciliation and detection of missing, merged or duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import digest, null_to_empty
from orderlake.operators.cleaning import CRITICAL_FIELDS, is_rejected
from orderlake.operators.columns import with_columns_once
from orderlake.operators.copies import find_redundant_rows, find_duplicate_rows
from orderlake.operators.extraction import extract_fields, get_order_fields
from orderlake.operators.joins import skew_safe_join
from orderlake.operators.ordered import with_previous_value, with_row_number
from orderlake.operators.segmentation import (
    is_terminated,
    filter_lines_by_files,
    segment,
    trace_lines,
)
from orderlake.sources.datasets import FEED_FILES, FEED_LINES
from orderlake.sources.scratch import materialize

_ORDINAL = r"^([0-9]{1,9})\."
_RECORD_START = r"On [A-Za-z]+ [0-9]{1,2}, [0-9]{4}"
DIGEST_FAN_IN = 8192


def reconcile_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count lines, records and clean orders for each file in `files` or `lines`, and flag truncated files."""
    line_counts = lines.groupBy("file_id").agg(
        F.count("*").alias("total_lines"),
        F.count_if(null_to_empty("value") == "").alias("empty_lines"),
    )
    record_counts = (
        extract_fields(segment(lines), get_order_fields(*CRITICAL_FIELDS))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_rejected()).alias("clean_orders"),
            F.count_if(is_rejected()).alias("rejected_records"),
            F.bool_or(~is_terminated("piece")).alias("cut_off"),
        )
    )
    count_columns = [
        "total_lines",
        "empty_lines",
        "records",
        "clean_orders",
        "rejected_records",
    ]
    return (
        files.select("file_id", "file_path")
        .join(line_counts.join(record_counts, "file_id", "left"), "file_id", "full")
        .fillna({**dict.fromkeys(count_columns, 0), "cut_off": False})
    )


def find_numbering_breaks(records: DataFrame) -> DataFrame:
    """Return records whose sequence number is not one more than that of the file's previous numbered record."""
    ordinal = F.nullif(F.regexp_extract("piece", _ORDINAL, 1), F.lit("")).cast("int")
    numbered = (
        with_columns_once(records, {"ordinal": ordinal})
        .select("file_id", "record_no", "ordinal")
        .dropna()
    )
    ordinal_diff = F.col("ordinal") - F.col("previous_ordinal")
    return (
        with_previous_value(
            materialize(numbered), "file_id", "record_no", "ordinal", "previous_ordinal"
        )
        .filter(ordinal_diff != 1)
        .withColumn(
            "kind",
            F.when(ordinal_diff == 0, "repeat")
            .when(ordinal_diff < 0, "restart")
            .otherwise("gap"),
        )
    )


def split_at_record_starts(records: DataFrame) -> DataFrame:
    """Split records that contain multiple start markers before each marker except the first."""
    # Prepend a space so that the text before the first marker is always a separate element, even when empty.
    parts = F.split(F.concat(F.lit(" "), "record"), f"(?={_RECORD_START})", -1)
    first_piece = F.concat(F.substr(F.col("parts")[0], F.lit(2)), F.col("parts")[1])
    pieces = F.concat(F.array(first_piece), F.slice("parts", 3, F.size("parts")))
    return (
        with_columns_once(
            records, {"openings": F.regexp_count("record", F.lit(_RECORD_START))}
        )
        .filter(F.col("openings") > 1)
        .withColumn("parts", parts)
        .select("file_id", "record_no", F.posexplode(pieces).alias("index", "piece"))
        .select("file_id", "record_no", (F.col("index") + 1).alias("piece_no"), "piece")
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return records that duplicate an earlier record's text, with the original and the number of copies."""
    content_hash = F.when(F.col("record") != "", digest("record"))
    digests = (
        with_columns_once(records, {"content": content_hash})
        .select("file_id", "record_no", "content")
        .dropna()
    )
    return find_redundant_rows(
        materialize(digests), "content", ["file_id", "record_no"]
    ).select(
        "file_id",
        "record_no",
        F.col("original.file_id").alias("original_file_id"),
        F.col("original.record_no").alias("original_record_no"),
        "copies",
    )


def find_duplicate_files(lines: DataFrame, fan_in: int = DIGEST_FAN_IN) -> DataFrame:
    """Return files whose non-empty lines, in order, equal those of a file with a smaller id.

    The first pass computes an order-independent fingerprint per file without shuffling the lines. Only
    files that share a fingerprint can be duplicates, so only those get an order-sensitive digest.
    """
    non_empty_lines = lines.filter(F.col("value") != "")
    unordered_hash = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("value")))
    fingerprints = materialize(
        non_empty_lines.groupBy("file_id").agg(unordered_hash.alias("outline"))
    )
    candidates = materialize(
        find_duplicate_rows(fingerprints, "outline", ["file_id"]).select("file_id")
    )
    digests = materialize(
        _file_digests(filter_lines_by_files(candidates, non_empty_lines), fan_in)
    )
    duplicates = find_redundant_rows(digests, "content", ["file_id"])
    return duplicates.select(
        "file_id", F.col("original").alias("original_file_id"), "kept_lines"
    )


def _file_digests(lines: DataFrame, fan_in: int) -> DataFrame:
    """Compute the SHA-256 Merkle root of each file's lines. The tree's shape depends only on the line count."""

    def build_parent_aggregates() -> list[Column]:
        ordered_hashes = F.sort_array(F.collect_list(F.struct("position", "content")))[
            "content"
        ]
        return [
            F.sha2(F.array_join(ordered_hashes, ""), 256).alias("content"),
            F.sum("kept_lines").alias("kept_lines"),
        ]

    leaves = lines.select(
        "file_id",
        "line_no",
        F.sha2("value", 256).alias("content"),
        F.lit(1).alias("kept_lines"),
    )
    level = with_row_number(leaves, "file_id", "line_no", "position")
    for _ in range(2):
        level = level.groupBy(
            "file_id", F.expr(f"position div {fan_in:d}").alias("parent")
        ).agg(*build_parent_aggregates())
        level = level.withColumnRenamed("parent", "position")
    return level.groupBy("file_id").agg(*build_parent_aggregates())


def diff_uploads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count unchanged, added and removed records between the first and newest upload of each re-uploaded path.

    Records are compared by text, ignoring line wrapping, record order and sequence numbers.
    """
    upload_order = F.struct("modified_at", "file_id")
    reuploaded_paths = (
        files.groupBy("file_path")
        .agg(
            F.count("*").alias("uploads"),
            F.min(upload_order)["file_id"].alias("first_file_id"),
            F.max(upload_order)["file_id"].alias("newest_file_id"),
        )
        .filter(F.col("uploads") > 1)
    )
    file_ids = F.explode(F.array("first_file_id", "newest_file_id")).alias("file_id")
    files_to_compare = materialize(reuploaded_paths.select("newest_file_id", file_ids))
    digests = materialize(
        segment(filter_lines_by_files(files_to_compare, lines)).select(
            "file_id", digest("record").alias("content")
        )
    )

    is_newest = F.col("file_id") == F.col("newest_file_id")
    unchanged_count = F.least("before", "after")
    changes = (
        skew_safe_join(
            digests.groupBy("file_id", "content").count(),
            files_to_compare,
            ["file_id"],
            "inner",
            ["content"],
        )
        .groupBy("newest_file_id", "content")
        .agg(
            F.sum(F.when(is_newest, 0).otherwise(F.col("count"))).alias("before"),
            F.sum(F.when(is_newest, F.col("count")).otherwise(0)).alias("after"),
        )
        .groupBy("newest_file_id")
        .agg(
            F.sum(unchanged_count).alias("unchanged_records"),
            F.sum(F.col("after") - unchanged_count).alias("added_records"),
            F.sum(F.col("before") - unchanged_count).alias("removed_records"),
        )
    )
    return (
        reuploaded_paths.join(changes, "newest_file_id", "left")
        .select(*reuploaded_paths.columns, *changes.columns[1:])
        .fillna(0)
    )


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every landed file to detect truncated or empty uploads.

    Returns one row per `file_id` with its line, record, clean order and reject counts. `cut_off` flags a file
    whose last record has no terminator.
    """
    return reconcile_files(
        FEED_FILES.read(spark, data_dir), FEED_LINES.read(spark, data_dir)
    )


def record_numbering_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, merged or duplicate orders from the sequence numbers in the files.

    Returns one row per record whose `ordinal` does not follow the `previous_ordinal` in its file. `kind` is
    `gap`, `repeat` or `restart`.
    """
    return find_numbering_breaks(segment(FEED_LINES.read(spark, data_dir)))


def split_merged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders that were merged because of a malformed or missing record terminator.

    Returns one row per `piece` of each record with multiple start markers. Concatenating the pieces in
    `piece_no` order reconstructs the record.
    """
    return split_at_record_starts(segment(FEED_LINES.read(spark, data_dir)))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that would be double-counted, within a file or across files.

    Returns one row per duplicate, with the file and record number of the first occurrence and the count of `copies`.
    """
    return find_duplicate_records(segment(FEED_LINES.read(spark, data_dir)))


def record_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every record back to its source lines.

    Returns one row per record with its first and last line and the number of lines that contribute text, so
    that a suspect order can be looked up in the source file.
    """
    return trace_lines(FEED_LINES.read(spark, data_dir))


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate another file's content, regardless of path.

    Returns one row per duplicate with its `original_file_id`. Empty lines are ignored; the rest must match exactly.
    """
    return find_duplicate_files(FEED_LINES.read(spark, data_dir))


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each re-uploaded file, to catch a truncated upload before it replaces orders.

    Returns one row per path with multiple uploads: its first and newest `file_id`, and the counts of unchanged,
    added and removed records.
    """
    return diff_uploads(
        FEED_FILES.read(spark, data_dir), FEED_LINES.read(spark, data_dir)
    )
