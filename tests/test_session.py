"""Test shuffle partition tuning and concurrent job execution."""

import pytest

from orderlake.session import (
    PARTITIONS_SETTING,
    run_concurrently,
    tune_shuffle_partitions,
)
from orderlake.sources.filesystem import total_bytes


@pytest.mark.parametrize(
    ("stated", "input_bytes", "expected"),
    [
        (None, 2**20, None),
        (None, 2**40, "16384"),
        (None, 100 * 2**40, "100000"),
        ("50", 2**40, "50"),
    ],
)
def test_shuffle_partitions_scale_with_input_unless_explicitly_set(
    spark, stated, input_bytes, expected
):
    session = spark.newSession()
    if stated:
        session.conf.set(PARTITIONS_SETTING, stated)
    tune_shuffle_partitions(session, input_bytes)
    assert session.conf.get(PARTITIONS_SETTING, None) == expected


def test_total_bytes_includes_nested_files(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "a.txt").write_text("abc")
    (tmp_path / "b.txt").write_text("de")
    assert [
        total_bytes(spark, f"{tmp_path}{suffix}")
        for suffix in ("", "/*.txt", "/missing")
    ] == [5, 2, 0]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: results.append(6 // divisor), [0, 1, 2], at_once=1
        )
    assert results == [6, 3]
