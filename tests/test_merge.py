"""Tests that merging by key recovers from a failure at any step without losing or duplicating rows."""

import pytest
from pyspark.sql import functions as F

from orderlake.plans.merge import delete_rows, replace_rows
from orderlake.session import with_settings
from orderlake.sources.journal import Journal
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse
from tests.support import NO_BROADCAST, with_read_counter, make_df, collect_sorted_rows

STOCK = Table("silver.stock", "item bigint, amount int").partitioned_by("shelf", "int")
BEFORE = [(1, 10, -1), (2, 20, -1), (3, 30, 2), (4, 40, 3)]
CHANGES = [(1, 11, 4), (3, 31, 4), (9, 90, 4)]
AFTER = [(1, 11, 4), (2, 20, -1), (3, 31, 4), (4, 40, 3), (9, 90, 4)]


@pytest.fixture
def merge(spark, warehouse):
    warehouse.append(STOCK, make_df(spark, STOCK.schema, BEFORE))
    changes_df = make_df(spark, STOCK.schema, CHANGES)
    return lambda *row_id: replace_rows(
        warehouse, STOCK, changes_df.select("item"), changes_df, row_id
    )


@pytest.mark.parametrize("row_id", [(), ("amount",)])
def test_rewrites_only_partitions_with_matching_keys(spark, warehouse, merge, row_id):
    unchanged_files = {
        path for path in warehouse.read(STOCK).inputFiles() if "shelf=3" in path
    }
    with with_settings(spark, NO_BROADCAST):
        merge(*row_id)
    assert collect_sorted_rows(spark.table(STOCK.name)) == AFTER
    assert unchanged_files
    assert unchanged_files < set(warehouse.read(STOCK).inputFiles())


def test_retry_restores_partitions_lost_during_rewrite(warehouse, merge, monkeypatch):
    def fail_between_delete_and_rename(target, table, partitions, rows):
        for partition in partitions:
            target.replace_partition(table, partition, rows.limit(0))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Warehouse, "replace_partitions", fail_between_delete_and_rename)
        merge()
    assert collect_sorted_rows(warehouse.read(STOCK)) == [(4, 40, 3)]
    merge()
    assert collect_sorted_rows(warehouse.read(STOCK)) == AFTER


@pytest.mark.parametrize("unrecorded", ["staged", "applied"])
def test_retry_is_idempotent_after_journal_write_failure(
    warehouse, merge, monkeypatch, unrecorded
):
    original_record = Journal.record

    def record_or_fail(journal, step):
        if step == unrecorded:
            raise OSError("storage went away")
        original_record(journal, step)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Journal, "record", record_or_fail)
        merge()
    merge()
    assert collect_sorted_rows(warehouse.read(STOCK)) == AFTER


@pytest.mark.parametrize(
    "settings", [{"spark.sql.autoBroadcastJoinThreshold": "-1"}, NO_BROADCAST]
)
def test_delete_avoids_shuffling_retained_rows(spark, warehouse, monkeypatch, settings):
    original_overwrite = Warehouse.overwrite
    shuffled_counts = []

    def count_shuffled_rows(target, table, rows):
        # input_file_name() returns an empty string after a shuffle.
        shuffled_counts.append(
            collect_sorted_rows(rows.select(F.input_file_name())).count(("",))
        )
        return original_overwrite(target, table, rows)

    existing_rows = [(item, 1, 1) for item in range(5000)]
    warehouse.append(STOCK, make_df(spark, STOCK.schema, existing_rows))
    monkeypatch.setattr(Warehouse, "overwrite", count_shuffled_rows)
    with with_settings(spark, settings):
        delete_rows(warehouse, STOCK, spark.range(0, 5000, 20).toDF("item"))
    assert collect_sorted_rows(warehouse.read(STOCK)) == [
        row for row in existing_rows if row[0] % 20
    ]
    assert max(shuffled_counts) < len(existing_rows) / 100


@pytest.mark.usefixtures("merge")
def test_delete_with_no_keys_is_noop(spark, warehouse):
    delete_rows(warehouse, STOCK, make_df(spark, "item bigint", []))
    assert collect_sorted_rows(warehouse.read(STOCK)) == BEFORE


@pytest.mark.usefixtures("merge")
@pytest.mark.parametrize("staying", [BEFORE[:1], []])
def test_replace_partitions_reads_input_once_and_clears_partitions_without_new_rows(
    spark, warehouse, staying
):
    df, read_count = with_read_counter(make_df(spark, STOCK.schema, staying))
    warehouse.replace_partitions(STOCK, [-1, 2], df)
    assert collect_sorted_rows(warehouse.read(STOCK)) == [*staying, BEFORE[-1]]
    assert read_count.value == len(staying)


@pytest.mark.usefixtures("merge")
def test_all_rows_can_be_deleted(spark, warehouse):
    delete_rows(warehouse, STOCK, spark.range(5).toDF("item"))
    assert collect_sorted_rows(warehouse.read(STOCK)) == []
