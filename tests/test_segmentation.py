"""Test that record segmentation is independent of line wrapping, storage, block size and input splits."""

import random
import re

import pytest
from pyspark.sql import functions as F

from orderlake.operators.segmentation import segment, trace_lines
from orderlake.plans.silver import RECORD_COLUMNS, records_from_files
from orderlake.session import with_settings
from orderlake.sources.datasets import FEED_LINES
from orderlake.sources.landing import read_lines
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    collect_sorted_rows,
    sample_dir,
    split_size_settings,
)
from tests.texts import (
    expected_records,
    generate_edge_case_files,
    land_files,
    line_rows,
)

BLOCK_CONFIGS = [(1, 1), (1, 3), (2, 2), (5, 4), (1024, 4096)]


@pytest.fixture(scope="module")
def files():
    return generate_edge_case_files(seed=1)


@pytest.fixture(scope="module")
def lines(spark, files):
    rows = line_rows(files)
    random.Random(2).shuffle(rows)
    return make_df(spark, FEED_LINES, rows)


def test_splits_at_expected_record_boundaries(spark):
    cases = {
        1: (
            ["1. a final release. 2. b final release.  "],
            ["a final release.", "b final release."],
        ),
        2: (["a final", None, " \t", "release.", "b"], ["a final release.", "b"]),
        3: (
            ["a final release.b Final Release. c"],
            ["a final release.b Final Release. c"],
        ),
        4: (
            ["a final release. b final release. c"],
            ["a final release. b final release. c"],
        ),
        5: (
            ["3.5 litres final release. 1. 2. x final release. 12."],
            ["5 litres final release.", "2. x final release.", ""],
        ),
        6: (["release. a", "half final"], ["release. a half final"]),
        7: (["release.", ""], ["release."]),
        8: (["", None, "  "], []),
        9: (["a final ", "release. b"], ["a final  release. b"]),
    }
    result = segment(
        make_df(
            spark,
            FEED_LINES,
            line_rows({file_id: case[0] for file_id, case in cases.items()}),
        ),
        1,
        2,
    )
    expected = [
        (file_id, number, record)
        for file_id, case in cases.items()
        for number, record in enumerate(case[1], 1)
    ]
    assert_same_rows(result.select(*RECORD_COLUMNS), expected)


@pytest.mark.parametrize("blocking", BLOCK_CONFIGS)
def test_records_match_full_text_reference_for_any_block_size(files, lines, blocking):
    assert_same_rows(
        segment(lines, *blocking).select(*RECORD_COLUMNS), expected_records(files)
    )


def test_record_keys_are_unique_and_independent_of_block_size(spark):
    texts = F.lit(["a final release. b final", "release.", "c", "d final release."])
    # Use far more files than key shards to force multiple files into the same shard.
    lines = spark.range(30_000).select(
        F.expr("id div 3").alias("file_id"),
        F.col("id").alias("line_no"),
        texts[F.pmod(F.hash("id"), 4)].alias("value"),
    )
    large_block_rows, small_block_rows = (
        collect_sorted_rows(
            segment(lines, *blocking).select("file_id", "record_no", "record_key")
        )
        for blocking in [(1024, 4096), (1, 1)]
    )
    assert large_block_rows == small_block_rows
    assert len({key for _, _, key in large_block_rows}) == len(large_block_rows)
    assert min(key for _, _, key in large_block_rows) > 0


@pytest.mark.parametrize("blocking", BLOCK_CONFIGS)
def test_lineage_matches_word_level_reference(files, lines, blocking):
    expected = []
    for file_id, values in files.items():
        spans, record_no, previous_word = {}, 1, ""
        for line_no, value in enumerate(values, 1):
            for word in re.findall(r"\S+", value or "", re.ASCII):
                spans.setdefault(record_no, set()).add(line_no)
                record_no += word == "release." and previous_word.endswith("final")
                previous_word = word
        expected += [
            (file_id, number, min(span), max(span), len(span))
            for number, span in spans.items()
        ]
    assert_same_rows(trace_lines(lines, *blocking), expected)


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\n", 10**8), ("\n", 61), ("\r\n", 97), ("\r", 400)]
)
def test_records_are_independent_of_split_size_and_line_ending(
    spark, tmp_path, files, line_end, split_bytes
):
    landing_dir = land_files(tmp_path, files, line_end)
    with with_settings(spark, split_size_settings(split_bytes)):
        assert_same_rows(
            records_from_files(spark, landing_dir), expected_records(files)
        )


def test_handles_multiple_splits_of_a_file_in_one_partition(spark, tmp_path, files):
    with with_settings(
        spark, {**split_size_settings(61), "spark.sql.files.maxPartitionNum": "3"}
    ):
        assert_same_rows(
            records_from_files(spark, land_files(tmp_path, files)),
            expected_records(files),
        )


@pytest.mark.parametrize("operator", [segment, trace_lines])
def test_plan_has_one_scan_and_no_single_partition_exchange(
    spark, tmp_path, files, operator
):
    for lines in (
        FEED_LINES.read(spark, sample_dir("sf0.001")),
        read_lines(spark, land_files(tmp_path, files)),
    ):
        plan = executed_plan(operator(lines))
        assert plan.count("FileScan") == 1
        assert "SinglePartition" not in plan
