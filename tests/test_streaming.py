"""Tests that streaming jobs match batch results across restarts and micro-batch replays."""

import os
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlake.operators.segmentation import segment
from orderlake.plans.dimensions import (
    DIMENSIONS,
    TRANSPORT,
    read_known_dimensions,
    read_stored_dimensions,
    upsert_members,
)
from orderlake.plans.gold import summarize_brands
from orderlake.plans.silver import RECORD_COLUMNS
from orderlake.plans.star import fact_rows
from orderlake.session import with_settings
from orderlake.sources.datasets import (
    CAR_ORDERS,
    FEED_LINES,
    MODEL_REPLIES,
    ORDER_NOTES,
)
from orderlake.sources.tables import BRAND_PERFORMANCE, PUBLISHED_ORDERS
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import monitors, orders, text
from tests.support import (
    arrow_table,
    assert_same_rows,
    make_df,
    order,
    make_order_text,
    split_size_settings,
    utc,
)
from tests.texts import (
    expected_records,
    generate_edge_case_files,
    land_files,
    line_rows,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Run a streaming job once per input batch, failing the last batch after a write to force a replay."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def fail_after(write_fn):
        def write_and_fail(*args):
            write_fn(*args)
            raise OSError("storage went away")

        return write_and_fail

    def run_batches(dataset, job, *batches):
        for batch_no, rows in enumerate(batches, 1):
            pq.write_table(
                arrow_table(dataset.schema, rows), input_dir / f"{batch_no}.parquet"
            )
            if batch_no == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="went away"
                ):
                    for method_name in ("replace_partition", "overwrite"):
                        patch.setattr(
                            Warehouse,
                            method_name,
                            fail_after(getattr(Warehouse, method_name)),
                        )
                    job(
                        warehouse, dataset.watch(spark, str(input_dir))
                    ).awaitTermination()
            job(warehouse, dataset.watch(spark, str(input_dir))).awaitTermination()

    return run_batches


def test_landed_files_are_ingested_once_and_can_be_segmented(
    spark, warehouse, tmp_path: Path
):
    files = generate_edge_case_files(seed=4)
    with with_settings(spark, split_size_settings(300)):
        for file_ids in (
            [0, 5, 6],
            [],
            [file_id for file_id in files if file_id not in (0, 5, 6)],
        ):
            landing_dir = land_files(
                tmp_path, {file_id: files[file_id] for file_id in file_ids}
            )
            text.ingest_landing_folder(
                warehouse, landing_dir, files_per_batch=15
            ).awaitTermination()

    non_empty_lines = {
        file_id: list(filter(None, lines)) for file_id, lines in files.items()
    }
    expected_sizes = [
        (file_id, len(lines), sum(map(len, lines)))
        for file_id, lines in non_empty_lines.items()
    ]
    assert_same_rows(text.ingested_files(warehouse), expected_sizes)
    assert_same_rows(
        segment(warehouse.read(text.STREAMED_LINES)).select(*RECORD_COLUMNS),
        expected_records(files),
    )


def test_files_with_old_modification_times_are_ingested_once(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "orders"
    one_year_ago = time.time() - 365 * 86400
    input_dir.mkdir()
    for file_id, mtime in enumerate([time.time(), one_year_ago, one_year_ago - 1]):
        landing_dir = land_files(tmp_path, {file_id: ["a line"]})
        pq.write_table(
            arrow_table(CAR_ORDERS.schema, [order(file_id)]),
            input_dir / f"{file_id}.parquet",
        )
        for path in (
            f"{landing_dir}/file_id={file_id}.txt",
            input_dir / f"{file_id}.parquet",
        ):
            os.utime(path, (mtime, mtime))
        text.ingest_landing_folder(warehouse, landing_dir).awaitTermination()
        orders.track_brands(
            warehouse, CAR_ORDERS.watch(spark, str(input_dir))
        ).awaitTermination()
    assert_same_rows(
        text.ingested_files(warehouse), [(file_id, 1, 6) for file_id in range(3)]
    )
    assert_same_rows(warehouse.read(BRAND_PERFORMANCE).select("total_orders"), [(3,)])


def test_records_spanning_batches_are_reassembled(warehouse, deliver):
    files = {
        **generate_edge_case_files(seed=5),
        100: ["1. 2. a final", "", "release. b", "c"],
        101: ["1. a final release.", None, "2.", "b final release."],
    }
    rows = line_rows(files)
    deliver(
        FEED_LINES,
        text.segment_lines,
        *[
            [row for row in rows if min(row[1], 4) == batch_no]
            for batch_no in (1, 2, 3, 4)
        ],
    )

    def read_streamed_records():
        return warehouse.read(text.STREAMED_RECORDS).select(*RECORD_COLUMNS)

    expected = expected_records(files)
    assert_same_rows(
        read_streamed_records(),
        [record for record in expected if record[2].endswith("final release.")],
    )
    text.flush_records(warehouse)
    text.flush_records(warehouse)
    assert_same_rows(read_streamed_records(), expected)
    assert warehouse.read(text.OPEN_FILES).count() <= 2 * len(files)


def test_redelivered_messages_are_deduplicated(warehouse, deliver):
    dated_note = (1, utc(2024, 1, 1), make_order_text())
    undated_note = (2, None, make_order_text())
    second_batch = [
        undated_note,
        (3, utc(2020, 1, 1), make_order_text()),
        (4, None, "?"),
    ]
    deliver(
        ORDER_NOTES,
        orders.clean_notes,
        [dated_note, dated_note, undated_note],
        second_batch,
    )
    stored_df = warehouse.read(orders.STREAMED_ORDERS).select("note_id", "city")
    assert_same_rows(stored_df, [(note_id, "New Aldwick") for note_id in (1, 2, 3)])


def test_hot_key_is_partially_deduplicated_before_final_stage(
    spark, warehouse, tmp_path
):
    pq.write_table(
        arrow_table(ORDER_NOTES.schema, [(1, None, make_order_text())] * 20_000),
        tmp_path / "flood.parquet",
    )
    query = orders.clean_notes(
        warehouse, ORDER_NOTES.watch(spark, f"{tmp_path}/*.parquet")
    )
    query.awaitTermination()
    final_dedup_operator, _ = query.lastProgress["stateOperators"]
    assert final_dedup_operator["customMetrics"]["numDroppedDuplicateRows"] < 300
    assert_same_rows(warehouse.read(orders.STREAMED_ORDERS).select("note_id"), [(1,)])


def test_streamed_brand_performance_matches_batch_rebuild(spark, warehouse, deliver):
    batches = [order(1), order(2, vehicle_brand="", rating=None)], [
        order(3, rating=1, delay_days=None)
    ]
    deliver(CAR_ORDERS, orders.track_brands, *batches)
    assert_same_rows(
        warehouse.read(BRAND_PERFORMANCE),
        summarize_brands(make_df(spark, CAR_ORDERS, sum(batches, []))),
    )


def test_orders_with_unknown_dimension_members_are_held_with_all_columns(
    spark, warehouse, deliver, awkward_dir
):
    def job(target_warehouse, stream_df):
        return orders.append_facts(
            target_warehouse,
            stream_df,
            dimensions=read_known_dimensions(spark, awkward_dir),
        )

    unmatched_orders = [order(2, city="Nowhere"), order(4, transport_mode="Barge")]
    deliver(
        CAR_ORDERS,
        job,
        [order(1), unmatched_orders[0]],
        [order(3), unmatched_orders[1]],
    )
    assert_same_rows(
        orders.read_order_hold_status(warehouse).select(
            "order_key", "location_key", "transport_key", "held"
        ),
        [(1, 0, -2, False), (2, None, -2, True), (3, 0, -2, False), (4, 0, None, True)],
    )
    held_df = warehouse.read(orders.HELD_ORDERS).select(PUBLISHED_ORDERS.columns)
    assert_same_rows(held_df, make_df(spark, CAR_ORDERS, unmatched_orders))


def test_held_orders_are_released_once_dimension_members_exist(
    spark, warehouse, deliver, monkeypatch
):
    for dimension in DIMENSIONS:
        upsert_members(warehouse, dimension, make_df(spark, CAR_ORDERS, [order(1)]))
    by_barge = {"transport_mode": "Barge"}
    batches = [order(1), order(2, **by_barge)], [
        order(3, city="Nowhere", **by_barge),
        order(4, **by_barge),
    ]
    deliver(CAR_ORDERS, orders.append_facts, *batches)
    assert orders.release_held(warehouse) == 0

    def raise_storage_error(*_):
        raise OSError("storage went away")

    upsert_members(warehouse, TRANSPORT, warehouse.read(orders.HELD_ORDERS))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(orders, "delete_rows", raise_storage_error)
        orders.release_held(warehouse)
    assert [orders.release_held(warehouse) for _ in range(2)] == [2, 0]

    matched_df = make_df(spark, CAR_ORDERS, [*batches[0], batches[1][1]])
    facts_df = warehouse.read(orders.STREAMED_FACTS).drop("batch_id")
    assert_same_rows(facts_df, fact_rows(matched_df, read_stored_dimensions(warehouse)))
    assert_same_rows(warehouse.read(orders.HELD_ORDERS).select("order_key"), [(3,)])


def test_late_messages_update_daily_kpis(warehouse, deliver):
    on_time_note = (1, utc(2024, 1, 1, 23, 59, 59), make_order_text())
    late_notes = [
        (3, utc(2024, 1, 1), make_order_text(delay="0 days", rating="?")),
        (4, utc(2024, 1, 1), make_order_text(shipped="?")),
        (5, None, make_order_text()),
    ]
    deliver(
        ORDER_NOTES,
        monitors.track_daily_kpis,
        [on_time_note, (2, utc(2024, 9, 1), None)],
        [on_time_note, *late_notes],
    )
    expected = [
        (date(2024, 1, 1), 3, 2, 1, 50.0, 4.0),
        (date(2024, 9, 1), 1, 0, 1, None, None),
    ]
    assert_same_rows(warehouse.read(monitors.DAILY_KPIS), expected)


def test_late_replies_update_hourly_outcomes(warehouse, deliver):
    # These chat turns are synthetic test data.
    valid_reply = (
        1,
        utc(2024, 7, 1, 8, 59),
        "?",
        "SELECT 1 FROM silver.car_orders_clean",
    )
    late_replies = [(3, utc(2024, 7, 1, 8), "?", "SELECT 1"), (4, None, "?", "No.")]
    deliver(
        MODEL_REPLIES,
        monitors.track_reply_outcomes,
        [valid_reply, (2, utc(2024, 12, 1), "?", None)],
        [valid_reply, *late_replies],
    )
    expected = [(utc(2024, 7, 1, 8), 1, 0, 1), (utc(2024, 12, 1), 0, 1, 0)]
    assert_same_rows(warehouse.read(monitors.REPLY_OUTCOMES), expected)
