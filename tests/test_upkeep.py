"""Tests for warehouse maintenance: corrections, reprocessing, dimension member merges and compaction."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.definitions import read_sql_definition
from orderlake.errors import IntegrityError
from orderlake.operators.extraction import (
    LENIENT_FIELDS,
    ORDER_FIELDS,
    REWORDED_FIELDS,
    override_patterns,
)
from orderlake.plans import gold, order_loads, reprocessing, star
from orderlake.plans.compaction import compact, merge_partitions
from orderlake.plans.corrections import (
    DELIVERED_ORDERS,
    apply_delivery,
    check_gold,
    reconcile_gold_with_facts,
)
from orderlake.plans.dimensions import LOCATION
from orderlake.plans.members import alias_table, merge_location_members, merge_members
from orderlake.plans.merge import replace_rows
from orderlake.sources.datasets import CAR_ORDERS, ORDER_NOTES
from orderlake.sources.journal import Journal
from orderlake.sources.tables import (
    BRAND_PERFORMANCE,
    FACT_ORDERS,
    ORDER_SUMMARY,
    Table,
)
from orderlake.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    failing,
    make_df,
    order,
    make_order_text,
    collect_sorted_rows,
    run_sql,
)

STOCK = Table("silver.nightly_stock", "item bigint").partitioned_by("load_no", "int")
STOCK_ROWS = [(item, item // 2) for item in range(20)]


def test_gold_matches_full_rebuild_after_corrections_withdrawals_and_replays(
    spark, warehouse
):
    corrected_date = date(2023, 5, 2)
    initial_orders = [
        order(1),
        order(2, vehicle_brand="Orla", order_date=date(2023, 1, 9)),
        order(3, vehicle_brand="Gone"),
    ]
    corrected = order(
        2, vehicle_brand="Nova", order_date=corrected_date, rating=1, delay_days=6
    )
    second_delivery = (
        make_df(spark, CAR_ORDERS, [corrected, initial_orders[2]]),
        2,
        make_df(spark, "order_key bigint", [(3,), (99,)]),
    )
    assert apply_delivery(warehouse, make_df(spark, CAR_ORDERS, initial_orders), 1)
    with failing(
        Journal, "record", when=lambda journal, _: journal.folder.endswith("_loads")
    ):
        apply_delivery(warehouse, *second_delivery)
    assert apply_delivery(warehouse, *second_delivery)
    assert not apply_delivery(warehouse, make_df(spark, CAR_ORDERS, initial_orders), 1)

    remaining_df = make_df(spark, CAR_ORDERS, [initial_orders[0], corrected])
    assert_same_rows(warehouse.read(DELIVERED_ORDERS).drop("load_no"), remaining_df)
    assert_same_rows(warehouse.read(ORDER_SUMMARY), gold.summarize_orders(remaining_df))
    assert_same_rows(
        warehouse.read(BRAND_PERFORMANCE), gold.summarize_brands(remaining_df)
    )
    expected_kpis = [
        (corrected_date.replace(day=1), 1, 100.0, 6.0, 1.0, 2),
        (date(2024, 1, 1), 1, 0.0, 0.0, 4.0, 2),
    ]
    assert_same_rows(warehouse.read(order_loads.MONTHLY_KPIS), expected_kpis)

    warehouse.replace_partition(
        order_loads.LOADED_FACTS, 1, make_df(spark, FACT_ORDERS.schema, [])
    )
    with pytest.raises(IntegrityError, match="Vexa"):
        check_gold(warehouse)


def test_delivery_is_evaluated_once_for_keys_and_once_for_silver(spark, warehouse):
    initial_df, initial_reads = with_read_counter(
        make_df(spark, CAR_ORDERS, [order(1), order(2), order(3)])
    )
    resent_df, resent_reads = with_read_counter(
        make_df(spark, CAR_ORDERS, [order(2, rating=1)])
    )
    withdrawn_df, withdrawn_reads = with_read_counter(
        make_df(spark, "order_key bigint", [(3,)])
    )
    apply_delivery(warehouse, initial_df, 1)
    apply_delivery(warehouse, resent_df, 2, withdrawn_df)
    assert (initial_reads.value, resent_reads.value, withdrawn_reads.value) == (3, 2, 1)

    facts_df, fact_reads = with_read_counter(warehouse.read(order_loads.LOADED_FACTS))
    original_read = Warehouse.read
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Warehouse,
            "read",
            lambda self, table: (
                facts_df if "fact" in table.name else original_read(self, table)
            ),
        )
        report = collect_sorted_rows(
            reconcile_gold_with_facts(warehouse).select(
                "level", "total_orders", "avg_rating", "fact_rows"
            )
        )
    assert report == [(level, 2, 2.5, 2) for level in ("all", "brand", "month")]
    assert fact_reads.value == 2


def test_retried_delivery_preserves_orders_with_null_or_duplicate_keys(
    spark, warehouse
):
    apply_delivery(
        warehouse,
        make_df(spark, CAR_ORDERS, [order(1), order(1), order(2), order(None)]),
        1,
    )
    resent_df = make_df(
        spark, CAR_ORDERS, [order(key, rating=1) for key in (2, 2, None)]
    )
    second_delivery = (
        resent_df,
        2,
        make_df(spark, "order_key bigint", [(1,), (1,), (None,)]),
    )
    with failing(
        Journal,
        "record",
        when=lambda journal, _: journal.folder.endswith("replaced_totals"),
    ):
        apply_delivery(warehouse, *second_delivery)
    assert apply_delivery(warehouse, *second_delivery)

    facts_df = warehouse.read(order_loads.LOADED_FACTS).select(
        "order_key", "rating", "load_no"
    )
    assert_same_rows(facts_df, [(None, 4, 1), (None, 1, 2), (2, 1, 2), (2, 1, 2)])
    assert_same_rows(warehouse.read(BRAND_PERFORMANCE), [("Vexa", 4, 1.75, 0.0)])


def test_insert_only_load_does_not_scan_existing_facts(spark, warehouse, no_broadcast):
    order_loads.load_orders(warehouse, make_df(spark, CAR_ORDERS, [order(1)]), 1)
    for path in Path(warehouse.root).glob("silver/fact_orders/load_no=1/*.parquet"):
        path.write_text("corrupted on purpose")
    assert order_loads.load_orders(
        warehouse, make_df(spark, CAR_ORDERS, [order(2)]), 2, replaces=False
    )


def test_reprocessing_recovers_and_quarantines_messages_without_data_loss_on_retry(
    spark, warehouse
):
    texts = [
        make_order_text(),
        make_order_text(ordered="2024-01-06", vehicle="a red Orla T3"),
        make_order_text(place="Brume, Norland"),
        None,
    ]
    reprocessing.load_notes(
        warehouse,
        make_df(
            spark, ORDER_NOTES, [(n, None, text) for n, text in enumerate(texts)] * 2
        ),
    )
    members_before = set(collect_sorted_rows(warehouse.read(LOCATION.table)))

    strict_city_field = override_patterns({"city": r"from (new \w+),"})[1]
    fields = [
        strict_city_field if field.name == "city" else field for field in LENIENT_FIELDS
    ]
    with failing(
        Warehouse, "overwrite", when=lambda _, table, __: "quarantine" in table.name
    ):
        reprocessing.reprocess(warehouse, fields)
    reprocessing.reprocess(warehouse, fields)

    facts_df = star.read_star(warehouse).select(
        "order_key", "order_date", "vehicle_brand"
    )
    assert_same_rows(
        facts_df, [(0, date(2024, 1, 5), "Vexa"), (1, date(2024, 1, 6), "Orla")]
    )
    assert_same_rows(
        warehouse.read(BRAND_PERFORMANCE), gold.summarize_brands_from_star(warehouse)
    )
    assert_same_rows(
        warehouse.read(reprocessing.QUARANTINED_NOTES).select("record"), zip(texts[2:])
    )
    assert members_before == set(collect_sorted_rows(warehouse.read(LOCATION.table)))


def test_reprocessed_facts_match_fresh_load(spark, data_dir):
    old_sql = new_sql = read_sql_definition("orders_of_notes")
    for old_field, new_field in zip(ORDER_FIELDS, REWORDED_FIELDS):
        new_sql = new_sql.replace(old_field.pattern, new_field.pattern)
    old_values = {
        key: values for key, *values in collect_sorted_rows(run_sql(old_sql, data_dir))
    }
    expected_outcomes = [
        (
            (key, "same" if values == old_values[key] else "changed", True)
            if key in old_values
            else (key, "recovered", None)
        )
        for key, *values in collect_sorted_rows(run_sql(new_sql, data_dir))
    ]
    result_df = reprocessing.reprocess_with_new_patterns(spark, data_dir)
    assert_same_rows(
        result_df.selectExpr("note_id", "outcome", "order_key = old_order_key"),
        expected_outcomes,
    )

    values_df = result_df.drop("outcome", "order_key", "old_order_key")
    brand_avg_expr = (
        "avg(delay_days) OVER (PARTITION BY vehicle_brand) AS brand_avg_delay"
    )
    assert_matches_sql(
        values_df,
        f"SELECT {', '.join(values_df.columns[:-1])}, {brand_avg_expr} FROM ({new_sql})",
        data_dir,
    )


def test_location_merge_remaps_facts_to_canonical_city(spark, data_dir):
    result_df = merge_location_members(spark, data_dir)
    assert_matches_sql(
        result_df.drop("old_location_key", "location_key"),
        read_sql_definition("orders_in_usual_city"),
        data_dir,
    )
    rows = result_df.collect()
    assert all(
        (row.old_location_key == row.location_key) == (row.old_city is None)
        for row in rows
    )
    locations = {(row.location_key, row.city, row.country) for row in rows}
    assert (
        len(locations)
        == len({loc[0] for loc in locations})
        == len({loc[1:] for loc in locations})
    )


def test_successive_merges_are_transitive_and_invalid_mappings_are_rejected(
    spark, warehouse
):
    def merge_cities(*pairs):
        mapping_df = make_df(spark, "city string, usual_city string", pairs).withColumn(
            "country", F.lit("NORLAND")
        )
        return merge_members(warehouse, LOCATION, mapping_df)

    order_loads.load_facts(
        warehouse,
        make_df(spark, CAR_ORDERS, [order(n, city=c) for n, c in enumerate("ABCD")]),
        1,
    )
    keys = dict(
        collect_sorted_rows(warehouse.read(LOCATION.table).drop("country", "load_no"))
    )
    for invalid_pairs in (["AB", "BC"], ["AB", "AC"], ["AZ"]):
        with pytest.raises(ValueError, match="one member that stays"):
            merge_cities(*invalid_pairs)
    with failing(
        Warehouse,
        "overwrite",
        when=lambda _, table, __: table.name == LOCATION.table.name,
    ):
        merge_cities("AB")
    assert [merge_cities("AB", "DD"), merge_cities("AB"), merge_cities("BC")] == [
        1,
        0,
        1,
    ]

    assert_same_rows(
        warehouse.read(FACT_ORDERS).select("location_key", "load_no"),
        [(keys[c], 1) for c in "CCCD"],
    )
    assert_same_rows(
        warehouse.read(alias_table(LOCATION)).drop("country"),
        [(c, keys[c], keys["C"]) for c in "AB"],
    )


@pytest.fixture
def assert_stock(spark, warehouse):
    warehouse.append(STOCK, make_df(spark, STOCK.schema, STOCK_ROWS), range(10))

    def check(expected):
        assert (
            collect_sorted_rows(spark.table(STOCK.name))
            == collect_sorted_rows(warehouse.read(STOCK))
            == expected
        )

    return check


def test_compaction_preserves_rows_and_keeps_replays_idempotent(
    spark, warehouse, assert_stock
):
    latest_partition_files = {
        path for path in warehouse.read(STOCK).inputFiles() if "load_no=9" in path
    }
    merge_partitions(warehouse, STOCK, below=3)
    assert_stock(STOCK_ROWS)
    for cutoff in (6, 6, 4, 8):
        assert compact(warehouse, STOCK, cutoff) == []
        assert_stock(STOCK_ROWS)
    assert latest_partition_files < set(warehouse.read(STOCK).inputFiles())
    assert (
        warehouse.read(STOCK)
        .filter("load_no < 8")
        .select(F.input_file_name())
        .distinct()
        .count()
        == 2
    )
    assert {
        path.name for path in Path(warehouse.root).glob("silver/nightly_stock/load*")
    } == {"load_no=8", "load_no=9"}

    for load_no in (0, 9):
        warehouse.replace_partition(
            STOCK,
            load_no,
            make_df(spark, "item bigint", [(2 * load_no,), (2 * load_no + 1,)]),
        )
    assert_stock(STOCK_ROWS)
    assert collect_sorted_rows(warehouse.read_partition(STOCK, 1)) == [(2,), (3,)]


def test_compacted_table_can_be_updated_published_and_overwritten(
    spark, warehouse, assert_stock
):
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert len(compact(reopened_warehouse, STOCK, below=100)) == 10
    updates_df = make_df(spark, STOCK.schema, [(0, 5), (1, 100)])
    replace_rows(reopened_warehouse, STOCK, updates_df.select("item"), updates_df)
    spark.sql(f"DROP VIEW {STOCK.name}")
    reopened_warehouse.publish(Table(STOCK.name, "item bigint"))
    assert_stock([(0, 5), (1, 100), *STOCK_ROWS[2:]])
    reopened_warehouse.overwrite(STOCK, updates_df)
    assert_stock([(0, 5), (1, 100)])
