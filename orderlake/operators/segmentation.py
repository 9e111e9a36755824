"""Split the lines of text files into one record per order.

A record ends with the terminator followed by whitespace, regardless of line wrapping, and never
spans files. No task has to process a whole file:

1. Lines are grouped into blocks, and each block is split independently. This is the only full-text shuffle.
2. Terminator counts per block are aggregated hierarchically (block, section, file). This determines which
   record each block starts in, and whether its first word completes a terminator from the previous block.
3. Records inside a block are then complete. Only the two fragments at its boundaries are regrouped.

Input has the columns `file_id`, `line_no` and `value`. A file's lines are ordered by (section, line_no) if
there is a `section` column, and by line_no otherwise. Numbering may have gaps.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import collapse_whitespace
from orderlake.operators.joins import skew_safe_join, filter_by_key_range

# The phrase that terminates every record, and the optional sequence number that prefixes it.
RECORD_TERMINATOR = "final release."
LEADING_NUMBER = r"^[0-9]+\. ?"

BLOCK_LINES = 1024
SECTION_BLOCKS = 4096
KEY_SHARDS = 4096

_FIRST_WORD, _LAST_WORD = RECORD_TERMINATOR.split()
_RECORD_END = rf"{re.escape(_FIRST_WORD)}\s+{re.escape(_LAST_WORD)}\s"
_STARTS_MID_TERMINATOR = rf"^\s*{re.escape(_LAST_WORD)}\s"
_ENDS_MID_TERMINATOR = rf"{re.escape(_FIRST_WORD)}\s+\z"
_BLOCK_KEY = ["file_id", "section", "block"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def segment(
    lines: DataFrame,
    block_lines: int = BLOCK_LINES,
    section_blocks: int = SECTION_BLOCKS,
) -> DataFrame:
    """Return one row per record, with `file_id`, `record_no`, `record_key`, `piece` and `record`.

    `record_no` starts at 1 in each file. `record_key` is positive, unique across files and deterministic
    for the same input, however it is split. `piece` is the whitespace-normalized text, and `record` is that
    text without its leading number. Unterminated text at the end of a file also counts as a record.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    blocks = (
        _assign_lines_to_blocks(lines, block_lines, section_blocks)
        .groupBy(_BLOCK_KEY)
        .agg(_split_on_terminator(F.array_join(sorted_lines, " ")).alias("parts"))
    )
    block_summaries = _locate_blocks(blocks)
    records = _extract_inner_records(blocks, block_summaries).unionByName(
        _assemble_boundary_records(block_summaries)
    )
    record_key = (F.col("key_base") + F.col("record_no")) * KEY_SHARDS + _key_shard()
    return records.select(
        "file_id",
        "record_no",
        record_key.alias("record_key"),
        F.trim(collapse_whitespace("text")).alias("piece"),
    ).withColumn("record", strip_leading_number("piece"))


def filter_lines_by_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines whose `file_id` is in `files`."""
    file_ids = files.select("file_id")
    return skew_safe_join(
        filter_by_key_range(lines, file_ids),
        file_ids,
        ["file_id"],
        "left_semi",
        ["line_no"],
    )


def strip_leading_number(column: Column | str) -> Column:
    """Remove one leading sequence number, such as `12.`, and the optional space after it."""
    return F.regexp_replace(column, LEADING_NUMBER, "")


def is_terminated(column: str) -> Column:
    """Return whether the text ends with the terminator. Only a file's last record can be unterminated."""
    return F.col(column).endswith(RECORD_TERMINATOR)


def trace_lines(
    lines: DataFrame,
    block_lines: int = BLOCK_LINES,
    section_blocks: int = SECTION_BLOCKS,
) -> DataFrame:
    """Return the first source line, last source line and source line count for each record of `segment`.

    Each line is reduced to a count and a few flags first, so no text is shuffled.
    """
    text = F.concat("value", F.lit(" "))
    flag_patterns = {
        "starts_mid_closing": _STARTS_MID_TERMINATOR,
        "stops_mid_closing": _ENDS_MID_TERMINATOR,
        "stops_at_end": rf"{_RECORD_END}\s*\z",
        "is_last_word": rf"{_STARTS_MID_TERMINATOR}\s*\z",
    }
    # Pack the flags into one column so that all consumers need the same columns and Spark reuses the exchange.
    line_summaries = (
        _assign_lines_to_blocks(lines, block_lines, section_blocks)
        .select(
            *_BLOCK_KEY,
            "line_no",
            F.regexp_count(text, F.lit(_RECORD_END)).alias("ends"),
            F.array(*map(text.rlike, flag_patterns.values())).alias("flags"),
        )
        .repartition(*_BLOCK_KEY)
        .withColumns(
            {name: F.col("flags")[index] for index, name in enumerate(flag_patterns)}
        )
    )
    has_open_record = ~F.col("stops_at_end") & ~(
        F.col("completes") & F.col("is_last_word")
    )
    first_record = F.col("earlier_ends") + 1 - F.col("completes").cast("int")
    last_record = F.col("earlier_ends") + F.col("ends") + has_open_record.cast("int")
    return (
        _count_preceding_terminators(line_summaries, ["section", "block", "line_no"])
        .select(
            "file_id",
            "line_no",
            F.explode(F.sequence(first_record, last_record)).alias("record_no"),
        )
        .groupBy("file_id", "record_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("line_count"),
        )
    )


def _assign_lines_to_blocks(
    lines: DataFrame, block_lines: int, section_blocks: int
) -> DataFrame:
    """Drop blank lines and assign each remaining line to a section and block."""
    block = F.expr(f"line_no div {block_lines:d}")
    derived_section = F.expr(f"line_no div {block_lines * section_blocks:d}")
    section = F.col("section") if "section" in lines.columns else derived_section
    # Filter nulls up front. Downstream joins would infer these checks for only some consumers of the text
    # shuffle, and Spark reuses an exchange only between identical plans.
    has_block_key = F.isnotnull("file_id") & F.isnotnull(section) & F.isnotnull(block)
    return lines.filter(has_block_key & F.col("value").rlike(r"\S")).select(
        "file_id", section.alias("section"), block.alias("block"), "line_no", "value"
    )


def _split_on_terminator(text: Column) -> Column:
    """Split the text on the terminator, which is dropped. N terminators always produce N + 1 parts."""
    return F.split(F.concat(text, F.lit(" ")), _RECORD_END, -1)


def _key_shard() -> Column:
    return F.pmod(F.xxhash64("file_id"), F.lit(KEY_SHARDS))


def _locate_blocks(blocks: DataFrame) -> DataFrame:
    """Return each block's boundary fragments and its record offset within the file."""
    terminator_count = F.size("parts") - 1
    boundaries = blocks.select(
        *_BLOCK_KEY,
        terminator_count.alias("ends"),
        F.element_at("parts", 1).alias("head"),
        F.when(terminator_count > 0, F.element_at("parts", -1)).alias("tail"),
    )
    # Derive the flags after the shuffle so that all consumers need the same columns and Spark reuses the exchange.
    block_summaries = boundaries.repartition("file_id", "section").withColumns(
        {
            "starts_mid_closing": F.col("head").rlike(_STARTS_MID_TERMINATOR),
            "stops_mid_closing": F.coalesce("tail", "head").rlike(_ENDS_MID_TERMINATOR),
        }
    )
    return _count_preceding_terminators(block_summaries, ["section", "block"])


def _count_preceding_terminators(spans: DataFrame, order_cols: list[str]) -> DataFrame:
    """Compute each text span's record offset in its file, with one prefix sum per level of `order_cols`.

    A span contains `ends` complete terminators and may start or end between a terminator's two words. Adds
    `completes`: whether its first word completes a terminator that began in the previous span;
    `earlier_ends`: the number of terminators in the file before its own, including the one it completes; and
    `key_base`: the number of keys reserved for earlier files in the same key shard.
    """
    *parent_cols, position_col = order_cols
    if not parent_cols:
        return _locate_spans_in_files(spans, position_col)

    parent_key = ["file_id", *parent_cols]
    located = _locate_spans_in_parent(spans, parent_key, position_col)
    parent_spans = located.groupBy(parent_key).agg(
        F.sum("all_ends").alias("ends"),
        F.min_by("starts_mid_closing", position_col).alias("starts_mid_closing"),
        F.max_by("stops_mid_closing", position_col).alias("stops_mid_closing"),
    )
    offsets = _count_preceding_terminators(parent_spans, parent_cols).select(
        *parent_key,
        "key_base",
        F.col("completes").alias("parent_completes"),
        F.col("earlier_ends").alias("offset"),
    )
    updates = {
        "completes": F.coalesce("completes", "parent_completes"),
        "earlier_ends": F.col("earlier_ends") + F.col("offset"),
    }
    return (
        located.join(offsets.hint("shuffle_hash"), parent_key)
        .withColumns(updates)
        .drop("parent_completes", "offset")
    )


def _locate_spans_in_parent(
    spans: DataFrame, parent_key: list[str], position_col: str
) -> DataFrame:
    """Add `completes` and `earlier_ends` within each parent. `completes` is null if it depends on the parent."""
    window = Window.partitionBy(parent_key).orderBy(position_col)
    return (
        spans.withColumn(
            "completes",
            F.lag("stops_mid_closing").over(window) & F.col("starts_mid_closing"),
        )
        .withColumn(
            "all_ends", F.col("ends") + F.when(F.col("completes"), 1).otherwise(0)
        )
        .withColumn(
            "earlier_ends",
            F.sum("all_ends").over(window.rowsBetween(*_CUMULATIVE_FRAME))
            - F.col("ends"),
        )
    )


def _locate_spans_in_files(spans: DataFrame, position_col: str) -> DataFrame:
    """Compute file-level offsets. A file reserves one key per terminator, plus one for an unterminated last record."""
    sharded = spans.withColumn("shard", _key_shard()).repartition("shard")
    window = Window.partitionBy("shard")
    running_count = F.sum("all_ends").over(
        window.orderBy("file_id", position_col).rowsBetween(*_CUMULATIVE_FRAME)
    )
    preceding_file_count = F.dense_rank().over(window.orderBy("file_id")) - 1
    return _locate_spans_in_parent(
        sharded, ["shard", "file_id"], position_col
    ).withColumns(
        {
            "key_base": running_count
            - F.col("earlier_ends")
            - F.col("ends")
            + preceding_file_count,
            "completes": F.coalesce("completes", F.lit(False)),
        }
    )


def _extract_inner_records(blocks: DataFrame, block_summaries: DataFrame) -> DataFrame:
    """Extract the records fully contained in one block. The join does not reshuffle the blocks."""
    offsets = block_summaries.select(*_BLOCK_KEY, "key_base", "earlier_ends").hint(
        "shuffle_hash"
    )
    inner_parts = F.slice("parts", 2, F.greatest(F.size("parts") - 2, F.lit(0)))
    return (
        blocks.join(offsets, _BLOCK_KEY)
        .select(
            "file_id",
            "key_base",
            "earlier_ends",
            F.posexplode(inner_parts).alias("index", "part"),
        )
        .select(
            "file_id",
            "key_base",
            (F.col("earlier_ends") + F.col("index") + 2).alias("record_no"),
            F.concat("part", F.lit(RECORD_TERMINATOR)).alias("text"),
        )
    )


def _assemble_boundary_records(block_summaries: DataFrame) -> DataFrame:
    """Reassemble the records at block boundaries from their fragments."""

    def build_fragment(record_offset: Column | int, text: Column) -> Column:
        return F.struct(
            (F.col("earlier_ends") + record_offset).alias("record_no"),
            text.alias("text"),
        )

    completes = F.col("completes")
    head = F.when(
        completes, F.regexp_replace("head", _STARTS_MID_TERMINATOR, "")
    ).otherwise(F.col("head"))
    fragments = F.array(
        build_fragment(0, F.when(completes, _LAST_WORD)),
        build_fragment(
            1,
            F.concat(head, F.when(F.col("ends") > 0, RECORD_TERMINATOR).otherwise("")),
        ),
        build_fragment(F.col("ends") + 1, F.col("tail")),
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("section", "block", "text"))
    )["text"]
    return (
        block_summaries.select(*_BLOCK_KEY, "key_base", F.inline(fragments))
        .filter(F.col("text").rlike(r"\S"))
        .groupBy("file_id", "key_base", "record_no")
        .agg(F.array_join(sorted_fragments, " ").alias("text"))
    )
