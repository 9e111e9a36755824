"""Tests for failure recovery and idempotency of incremental loads."""

from datetime import date

import pytest

from orderlake.plans import file_loads, order_loads
from orderlake.plans.dimensions import LOCATION
from orderlake.plans.file_loads import APPENDED_ORDERS, LOADED_FILES, MERGED_ORDERS
from orderlake.sources.datasets import CAR_ORDERS, FEED_FILES, FEED_LINES
from orderlake.sources.journal import Journal
from tests.support import (
    assert_same_rows,
    failing,
    make_df,
    order,
    collect_sorted_rows,
    utc,
)
from tests.texts import line_rows, order_file


@pytest.fixture
def lines(spark):
    files = {
        1: order_file("One", "Two"),
        2: order_file("Three"),
        3: order_file("Four"),
        4: ["no order"],
        9: order_file("Stray"),
    }
    return make_df(spark, FEED_LINES, line_rows(files))


def run_interrupted_load(load_fn, *args):
    """Run a load and inject a failure at its final step, just before it is committed to the journal."""
    with failing(
        Journal, "record", when=lambda journal, _: journal.folder.endswith("_loads")
    ):
        load_fn(*args)


def make_uploads_df(spark, *rows):
    return make_df(
        spark,
        FEED_FILES,
        [(file_id, path, utc(2024, month, 1)) for file_id, path, month in rows],
    )


def test_files_are_loaded_exactly_once_despite_failures(spark, warehouse, lines):
    uploads = [(1, "a", 1), (5, "empty", 1), (2, "a", 2), (3, "b", 3)]
    assert (
        file_loads.load_new_files(
            warehouse, make_uploads_df(spark, *uploads[:2]), lines
        )
        == 1
    )
    first_load_rows = collect_sorted_rows(warehouse.read(APPENDED_ORDERS))

    file_loads.write_new_orders(warehouse, make_uploads_df(spark, *uploads[:3]), lines)
    run_interrupted_load(
        file_loads.load_new_files,
        warehouse,
        make_uploads_df(spark, *uploads[:3]),
        lines,
    )
    assert (
        file_loads.load_new_files(warehouse, make_uploads_df(spark, *uploads), lines)
        == 2
    )
    assert (
        file_loads.load_new_files(warehouse, make_uploads_df(spark, *uploads), lines)
        == 3
    )

    orders_df = warehouse.read(APPENDED_ORDERS)
    assert_same_rows(
        orders_df.select("load_no", "vehicle_brand"),
        [(1, "One"), (1, "Two"), (2, "Three"), (2, "Four")],
    )
    assert orders_df.select("order_key").distinct().count() == 4
    assert collect_sorted_rows(orders_df.filter("load_no = 1")) == first_load_rows
    loaded_files_df = warehouse.read(LOADED_FILES).select(
        "file_id", "load_no", "orders"
    )
    assert_same_rows(loaded_files_df, [(1, 1, 2), (5, 1, 0), (2, 2, 1), (3, 2, 1)])


def test_latest_upload_replaces_orders_for_same_path(spark, warehouse, lines):
    def read_orders():
        return warehouse.read(MERGED_ORDERS)

    file_loads.merge_uploads(
        warehouse,
        make_uploads_df(spark, (1, "shrinks", 1), (9, "stays", 1), (3, "empties", 2)),
        lines,
    )
    unchanged_rows = collect_sorted_rows(read_orders().filter("file_path = 'stays'"))

    new_uploads_df = make_uploads_df(
        spark, (2, "shrinks", 1), (4, "empties", 5), (8, "stays", 1)
    )
    run_interrupted_load(file_loads.merge_uploads, warehouse, new_uploads_df, lines)
    file_loads.merge_uploads(warehouse, new_uploads_df, lines)
    assert_same_rows(
        read_orders().select("file_path", "vehicle_brand"),
        [("shrinks", "Three"), ("stays", "Stray")],
    )
    assert (
        collect_sorted_rows(read_orders().filter("file_path = 'stays'"))
        == unchanged_rows
    )
    assert read_orders().select("order_key").distinct().count() == 2

    files_before = sorted(read_orders().inputFiles())
    file_loads.merge_uploads(warehouse, new_uploads_df, lines)
    assert sorted(read_orders().inputFiles()) == files_before


def test_facts_are_upserted_after_their_dimension_members(spark, warehouse):
    order_loads.seed_dimensions(
        warehouse,
        {LOCATION: make_df(spark, LOCATION.table.schema, [("Aldwick", "NORLAND", 0)])},
    )
    first_batch_df = make_df(
        spark, CAR_ORDERS, [order(1), order(2, city="Brume"), order(3)]
    )
    second_batch_df = make_df(
        spark,
        CAR_ORDERS,
        [order(3, city="Corrected", rating=1), order(4, city="Brume")],
    )

    assert order_loads.load_facts(warehouse, first_batch_df, 1)
    run_interrupted_load(order_loads.load_facts, warehouse, second_batch_df, 2)
    assert order_loads.load_facts(warehouse, second_batch_df, 2)
    assert not order_loads.load_facts(warehouse, first_batch_df, 1)

    facts_df = order_loads.facts_with_member_loads(warehouse).select(
        "order_key", "rating", "load_no", "location_load_no"
    )
    assert_same_rows(facts_df, [(1, 4, 1, 0), (2, 4, 1, 1), (3, 1, 2, 2), (4, 4, 2, 1)])


def test_late_arriving_order_updates_monthly_kpis_exactly_once(spark, warehouse):
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    unrated_order = order(2, order_date=june, delay_days=None, rating=None)
    first_batch_df = make_df(
        spark, CAR_ORDERS, [order(1, order_date=may), unrated_order]
    )
    second_batch_df = make_df(
        spark,
        CAR_ORDERS,
        [order(3, order_date=may.replace(day=31), delay_days=3, rating=None)],
    )

    order_loads.load_gold(warehouse, first_batch_df, 1)
    run_interrupted_load(order_loads.load_gold, warehouse, second_batch_df, 2)
    assert order_loads.load_gold(warehouse, second_batch_df, 2)
    assert not order_loads.load_gold(warehouse, second_batch_df, 2)

    expected = [(may, 2, 50.0, 1.5, 4.0, 2), (june, 1, None, None, None, 1)]
    assert_same_rows(warehouse.read(order_loads.MONTHLY_KPIS), expected)
