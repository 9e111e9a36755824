"""Test the full refresh: end-to-end runs, reruns, resuming after failure and parity with incremental updates."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.errors import IntegrityError, LayoutError
from orderlake.plans import bronze, gold, star
from orderlake.plans.file_loads import LOADED_FILES
from orderlake.plans.refresh import TABLES, refresh_warehouse, count_table_rows
from orderlake.session import shuffle_partitions, with_settings
from orderlake.sources.landing import read_file_ids
from orderlake.sources.tables import BRAND_PERFORMANCE, FACT_ORDERS, RAW_LINES
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import update
from tests.support import (
    assert_same_rows,
    with_read_counter,
    failing,
    make_df,
    collect_sorted_rows,
    split_size_settings,
)
from tests.texts import land_files, order_file

FILES = {
    1: order_file("Vexa", "Orla", "VEXA"),
    2: [*order_file("Orla"), "2. On May 3, 2023, a cust"],
    3: [""],
}
GENERATED_COLUMNS = (
    "order_key",
    "location_key",
    "vehicle_key",
    "transport_key",
    "source_file",
    "load_no",
    "batch_id",
)


def snapshot_tables(warehouse, *ignored_columns):
    """Collect all nine tables, excluding audit timestamps, split-dependent positions and `ignored_columns`."""
    excluded_columns = (
        "ingestion_ts",
        "record_created_at",
        "section",
        "line_no",
        *ignored_columns,
    )
    return {
        table.name: collect_sorted_rows(warehouse.read(table).drop(*excluded_columns))
        for table in TABLES
    }


def stored_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root).glob("*/*/*.parquet")
    }


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    return land_files(tmp_path_factory.mktemp("refresh"), FILES)


@pytest.fixture(scope="module")
def uninterrupted(spark, landing_dir):
    warehouse = Warehouse.scratch(spark)
    assert refresh_warehouse(warehouse, landing_dir) == [table.name for table in TABLES]
    return warehouse


def test_refresh_builds_all_nine_tables(uninterrupted):
    line_count = sum(1 for values in FILES.values() for value in values if value)
    assert_same_rows(
        count_table_rows(uninterrupted),
        zip([table.name for table in TABLES], [line_count, 4, 2, 1, 2, 1, 4, 1, 2]),
    )
    expected = [("Orla", 2, 4.0, 3.0), ("Vexa", 2, 4.0, 3.0)]
    assert (
        collect_sorted_rows(uninterrupted.read(BRAND_PERFORMANCE))
        == collect_sorted_rows(gold.summarize_brands_from_star(uninterrupted))
        == expected
    )


def test_rerun_with_different_split_size_and_format_produces_same_tables(
    spark, tmp_path, landing_dir, uninterrupted
):
    warehouse = Warehouse(spark, str(tmp_path), "orc")
    refresh_warehouse(warehouse, landing_dir)
    with with_settings(spark, split_size_settings(90)):
        assert len(refresh_warehouse(warehouse, landing_dir)) == 9
    assert snapshot_tables(warehouse) == snapshot_tables(uninterrupted)


def test_file_id_check_does_not_rescan_lines(
    warehouse, landing_dir, uninterrupted, monkeypatch
):
    lines, read_counter = with_read_counter(uninterrupted.read(RAW_LINES))
    monkeypatch.setattr(bronze, "ingest", lambda *_: lines)
    assert refresh_warehouse(warehouse, landing_dir, stop_after="bronze") == [
        RAW_LINES.name
    ]
    assert read_counter.value == 0


def test_listing_file_ids_avoids_one_task_per_file(spark, tmp_path):
    input_dir = land_files(tmp_path, {file_id: ["no order"] for file_id in range(20)})
    with with_settings(spark, split_size_settings(5)):
        ids = read_file_ids(spark, input_dir).select("file_id")
        assert collect_sorted_rows(ids) == list(zip(range(20)))
        assert ids.rdd.getNumPartitions() <= shuffle_partitions(spark) < 20


def test_duplicate_file_id_fails_refresh_only_if_both_files_have_lines(
    warehouse, tmp_path
):
    input_dir = tmp_path / "uploads"
    (input_dir / "sent again").mkdir(parents=True)
    assert refresh_warehouse(warehouse, str(input_dir), stop_after="bronze") == [
        RAW_LINES.name
    ]
    for name, text in {
        "file_id=1.txt": "a\n",
        "file_id=1-b.txt": "\n\n",
        "file_id=1-c.txt": "",
        "no id": "b",
    }.items():
        (input_dir / name).write_text(text)
    assert refresh_warehouse(warehouse, str(input_dir), stop_after="bronze") == [
        RAW_LINES.name
    ]

    (input_dir / "sent again" / "file_id=01.txt").write_text("c\n")
    for resume in (False, True):
        with pytest.raises(IntegrityError, match="2 landed files have the file_id 1"):
            refresh_warehouse(warehouse, str(input_dir), resume, stop_after="bronze")


def test_resume_builds_only_missing_tables(warehouse, landing_dir, uninterrupted):
    assert len(refresh_warehouse(warehouse, landing_dir, stop_after="dimensions")) == 6
    mtimes_before = stored_file_mtimes(warehouse)
    assert refresh_warehouse(warehouse, landing_dir, resume=True) == [
        table.name for table in TABLES[6:]
    ]
    assert refresh_warehouse(warehouse, landing_dir, resume=True) == []
    assert mtimes_before
    assert mtimes_before.items() < stored_file_mtimes(warehouse).items()
    assert snapshot_tables(warehouse) == snapshot_tables(uninterrupted)


def test_resume_rebuilds_partially_written_table(
    warehouse, landing_dir, uninterrupted, monkeypatch
):
    def fail_after_partial_write(target, _orders):
        target.overwrite(FACT_ORDERS, uninterrupted.read(FACT_ORDERS).limit(1))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(star, "store_fact", fail_after_partial_write)
        refresh_warehouse(warehouse, landing_dir)
    assert refresh_warehouse(warehouse, landing_dir, resume=True) == [FACT_ORDERS.name]
    assert snapshot_tables(warehouse) == snapshot_tables(uninterrupted)


def test_resume_rebuilds_stale_tables_from_previous_refresh(warehouse, landing_dir):
    refresh_warehouse(warehouse, landing_dir, stop_after="silver")
    refresh_warehouse(warehouse, landing_dir, stop_after="bronze")
    assert refresh_warehouse(
        warehouse, landing_dir, resume=True, stop_after="silver"
    ) == ["silver.car_orders_clean"]


@pytest.mark.parametrize("failing_step", ["load_new_files", "load_orders"])
def test_incremental_updates_match_full_refresh_after_retry(
    warehouse, tmp_path, uninterrupted, monkeypatch, failing_step
):
    original_step = getattr(update, failing_step)

    def run_step_then_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        raise OSError("storage went away")

    update.update_warehouse(
        warehouse, land_files(tmp_path, {2: FILES[2]})
    ).awaitTermination()
    landing_dir = land_files(tmp_path, {1: FILES[1], 3: FILES[3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(update, failing_step, run_step_then_fail)
        update.update_warehouse(warehouse, landing_dir).awaitTermination()
    update.update_warehouse(warehouse, landing_dir).awaitTermination()

    assert snapshot_tables(warehouse, *GENERATED_COLUMNS) == snapshot_tables(
        uninterrupted, *GENERATED_COLUMNS
    )
    assert_same_rows(
        *[
            star.read_star(target).drop(*GENERATED_COLUMNS)
            for target in (warehouse, uninterrupted)
        ]
    )


def test_updates_continue_from_refresh_and_ingest_files_regardless_of_mtime(
    warehouse, tmp_path, uninterrupted
):
    landing_dir = land_files(tmp_path, {2: FILES[2]})
    refresh_warehouse(warehouse, landing_dir)
    with failing(
        Warehouse, "overwrite", when=lambda _, table, __: table.layer == "bronze"
    ):
        update.update_warehouse(warehouse, landing_dir)
    update.update_warehouse(warehouse, landing_dir).awaitTermination()
    land_files(tmp_path, {1: FILES[1], 3: FILES[3]})
    os.utime(f"{landing_dir}/file_id=1.txt", (1, 1))
    update.update_warehouse(warehouse, landing_dir).awaitTermination()

    assert snapshot_tables(warehouse, *GENERATED_COLUMNS) == snapshot_tables(
        uninterrupted, *GENERATED_COLUMNS
    )
    assert warehouse.read(FACT_ORDERS).select("order_key").distinct().count() == 4


def test_incomplete_refresh_can_only_resume_with_same_input_and_format(
    spark, warehouse, landing_dir, tmp_path
):
    refresh_warehouse(warehouse, landing_dir, stop_after="bronze")
    orc_warehouse = Warehouse(spark, warehouse.root, "orc")
    for target, input_dir in (
        (warehouse, land_files(tmp_path, FILES)),
        (orc_warehouse, landing_dir),
    ):
        with pytest.raises(ValueError, match="cannot be resumed"):
            refresh_warehouse(target, input_dir, resume=True)
    with pytest.raises(LayoutError, match="unfinished"):
        update.update_warehouse(warehouse, landing_dir)


def test_update_rejects_file_with_already_loaded_id(spark, warehouse, tmp_path):
    loaded_files = make_df(
        spark,
        LOADED_FILES.schema,
        [{"file_id": 1, "file_path": "elsewhere/file_id=1.txt"}],
    )
    warehouse.replace_partition(LOADED_FILES, 1, loaded_files)
    with pytest.raises(StreamingQueryException, match="file_id 1"):
        update.update_warehouse(
            warehouse, land_files(tmp_path, {1: FILES[1]})
        ).awaitTermination()


def test_refresh_rejects_unknown_stage(warehouse, landing_dir):
    with pytest.raises(ValueError, match="stop_after"):
        refresh_warehouse(warehouse, landing_dir, stop_after="platinum")
