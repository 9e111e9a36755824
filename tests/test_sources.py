"""Test landing file ingestion, warehouse tables and the shared scratch directory."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError, LayoutError
from orderlake.plans import bronze
from orderlake.session import run_concurrently, with_settings
from orderlake.sources import filesystem
from orderlake.sources.journal import Journal
from orderlake.sources.landing import list_files, read_lines
from orderlake.sources.scratch import materialize, shared_folder, short_lived_results
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import FORMAT_SETTING, ROOT_SETTING, Warehouse
from tests.support import (
    assert_same_rows,
    failing,
    make_df,
    collect_sorted_rows,
    split_size_settings,
)
from tests.texts import land_files

NUMBERS = Table("silver.numbers", "id bigint")
PARTS = Table("silver.parts", "id bigint").partitioned_by("part", "int")


def test_bronze_preserves_non_empty_lines_in_source_order(spark, warehouse, tmp_path):
    values = [f"line {number % 40} é" for number in range(300)]
    landing_dir = land_files(
        tmp_path, {-4: ["", " ", None, "a\rb\r\nc"], 9: values, 10: [""]}
    )
    with with_settings(spark, split_size_settings(200)):
        bronze.ingest(warehouse, landing_dir)
        bronze_df = bronze.ingest(warehouse, landing_dir)
    assert [
        row.value
        for row in bronze_df.orderBy("file_id", "section", "line_no").collect()
    ] == [" ", *"abc", *values]
    lineage = bronze_df.select(
        "file_id", "file_name", F.col("source_file").endswith(F.col("file_name"))
    ).distinct()
    assert_same_rows(
        lineage, [(-4, "file_id=-4.txt", True), (9, "file_id=9.txt", True)]
    )
    assert bronze_df.agg(
        F.count_distinct("ingestion_ts"), F.count("ingestion_ts")
    ).first() == (1, 304)


def test_strips_byte_order_mark_only_at_start_of_file(spark, tmp_path):
    lines = read_lines(
        spark, land_files(tmp_path, {1: ["\ufefffirst", "\ufeffsecond"]})
    )
    assert_same_rows(lines.select("value"), [("first",), ("\ufeffsecond",)])


def test_file_with_multiple_splits_is_listed_once(spark, tmp_path):
    landing_dir = land_files(tmp_path, {1: ["é", "", " "] * 100, 2: [""]})
    with with_settings(spark, split_size_settings(50)):
        listing = list_files(read_lines(spark, landing_dir))
        assert_same_rows(
            listing.select("file_id", "file_size", "kept_lines"), [(1, 600, 200)]
        )


def test_reads_nested_and_compressed_files_without_id_in_name(spark, tmp_path):
    for subdir in ("desk 1", "file_id=3"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "orders.txt").write_text("plain\n")
        (tmp_path / subdir / "orders.txt.gz").write_bytes(gzip.compress(b"packed\n"))
    lines = collect_sorted_rows(
        read_lines(spark, str(tmp_path)).select("value", "file_id")
    )
    assert [value for value, _ in lines] == ["packed", "packed", "plain", "plain"]
    assert len({file_id for _, file_id in lines}) == 4


def test_rejects_duplicate_file_ids(warehouse, tmp_path):
    landing_dir = land_files(tmp_path, {1: ["a"]})
    (tmp_path / "landing" / "file_id=1 (copy).txt").write_text("b\n")
    with pytest.raises(IntegrityError, match="file_id 1"):
        bronze.check_file_ids(bronze.ingest(warehouse, landing_dir))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_replaces_catalog_table_contents(spark, tmp_path, table_format):
    with with_settings(
        spark, {ROOT_SETTING: str(tmp_path), FORMAT_SETTING: table_format}
    ):
        warehouse = Warehouse.of_session(spark)
    warehouse.overwrite(NUMBERS, spark.range(5))
    warehouse.overwrite(NUMBERS, spark.range(2))
    warehouse.append(NUMBERS, spark.range(1))
    assert (
        collect_sorted_rows(spark.sql("SELECT * FROM silver.numbers"))
        == collect_sorted_rows(warehouse.read(NUMBERS))
        == [(0,), (0,), (1,)]
    )
    assert list(tmp_path.glob(f"silver/numbers/*.{table_format}"))


@pytest.mark.parametrize("table", [NUMBERS, PARTS])
def test_failed_overwrite_preserves_rows_under_fully_qualified_name(
    spark, tmp_path, table
):
    warehouse = Warehouse(spark, str(tmp_path), catalog="spark_catalog")
    df = spark.range(0, 40, 1, 4).withColumn("part", F.lit(1)).select(table.columns)
    for existing_df in (df.limit(3), df.limit(5)):
        warehouse.overwrite(table, existing_df)
        with pytest.raises(SparkRuntimeException, match="halfway"):
            warehouse.overwrite(
                table,
                df.withColumn("id", F.expr("if(id < 35, -1, raise_error('halfway'))")),
            )
        assert (
            collect_sorted_rows(spark.table(f"spark_catalog.{table.name}"))
            == collect_sorted_rows(warehouse.read(table))
            == collect_sorted_rows(existing_df)
        )
    assert_same_rows(
        warehouse.overwrite(table, warehouse.read(table).filter("id > 2")).select("id"),
        [(3,), (4,)],
    )
    assert (
        spark.read.parquet(str(tmp_path / "silver"), recursiveFileLookup=True)
        .filter("id < 0")
        .isEmpty()
    )


def test_interrupted_location_swap_completes_before_old_directory_is_reused(
    spark, warehouse
):
    warehouse.overwrite(NUMBERS, spark.range(1))
    with failing(
        Journal,
        "record",
        when=lambda journal, step: not filesystem.touch(
            spark, f"{journal.folder}/{step}"
        ),
    ):
        warehouse.overwrite(NUMBERS, spark.range(2))
    with pytest.raises(SparkRuntimeException, match="halfway"):
        warehouse.overwrite(
            NUMBERS,
            spark.range(3).selectExpr("if(id < 2, id, raise_error('halfway')) AS id"),
        )
    assert (
        collect_sorted_rows(spark.table(NUMBERS.name))
        == collect_sorted_rows(warehouse.read(NUMBERS))
        == [(0,), (1,)]
    )


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_partition_overwrite_replaces_or_clears_only_target_partitions(
    spark, warehouse, session_mode
):
    with with_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        warehouse.append(
            PARTS, make_df(spark, PARTS.schema, [(part, part) for part in range(1, 6)])
        )
        warehouse.replace_partition(PARTS, 1, spark.range(10, 11))
        warehouse.replace_partition(PARTS, 2, spark.range(0))
        warehouse.replace_partitions(
            PARTS, [3, 4], make_df(spark, PARTS.schema, [(30, 3)])
        )
    assert (
        collect_sorted_rows(spark.table(PARTS.name))
        == collect_sorted_rows(warehouse.read(PARTS))
        == [(5, 5), (10, 1), (30, 3)]
    )


def test_uncommitted_output_from_killed_write_is_never_published(spark, warehouse):
    # Simulate output from tasks that completed before their application was killed.
    task_dir = "_temporary/0/task_20240101000000_0001_m_000000"
    numbers_dir = warehouse.folder(NUMBERS)
    parts_dir = warehouse.folder(PARTS)
    for orphan_dir in (
        f"{numbers_dir}/{task_dir}",
        f"{parts_dir}/{task_dir}/part=1",
        f"{parts_dir}/part=1/{task_dir}",
    ):
        spark.range(100, 103).write.parquet(orphan_dir)

    warehouse.append(NUMBERS, spark.range(1))
    warehouse.replace_partition(PARTS, 1, spark.range(1))
    warehouse.replace_partition(PARTS, 2, spark.range(5))
    warehouse.replace_partitions(PARTS, [2], make_df(spark, PARTS.schema, [(0, 2)]))
    warehouse.append(PARTS, make_df(spark, PARTS.schema, [(0, 3)]))
    assert collect_sorted_rows(warehouse.read(NUMBERS)) == [(0,)]
    assert (
        collect_sorted_rows(warehouse.read(PARTS))
        == collect_sorted_rows(spark.table(PARTS.name))
        == [(0, 1), (0, 2), (0, 3)]
    )


def test_incremental_writes_reject_mismatched_partitioning(spark, warehouse):
    unpartitioned = Table(PARTS.name, "id bigint")
    partitioned_by_load = Table(PARTS.name, "id bigint").partitioned_by(
        "load_no", "int"
    )
    warehouse.overwrite(unpartitioned, spark.range(2))
    with pytest.raises(LayoutError, match="partitioned by nothing"):
        warehouse.replace_partition(PARTS, 1, spark.range(1))
    warehouse.overwrite(PARTS, make_df(spark, PARTS.schema, [(7, 1)]))
    with pytest.raises(LayoutError, match="partitioned by part"):
        warehouse.append(unpartitioned, spark.range(1))
    with pytest.raises(LayoutError, match="by load_no"):
        warehouse.replace_partition(partitioned_by_load, 1, spark.range(1))
    assert collect_sorted_rows(warehouse.read(PARTS)) == [(7, 1)]


def test_publish_uses_stored_partitioning(spark, warehouse):
    warehouse.replace_partition(PARTS, 4, spark.range(1))
    spark.sql(f"DROP TABLE {PARTS.name}")
    warehouse.publish(Table(PARTS.name, "id bigint"))
    assert collect_sorted_rows(spark.table(PARTS.name)) == [(0, 4)]


def test_writes_do_not_modify_external_files_registered_under_same_name(
    spark, warehouse, tmp_path
):
    external_dir = str(tmp_path / "outside")
    spark.range(3).write.parquet(external_dir)
    for write in (warehouse.overwrite, warehouse.append):
        warehouse.expose(NUMBERS, external_dir)
        assert spark.table(NUMBERS.name).count() == 3
        write(NUMBERS, spark.range(1))
    assert (
        spark.table(NUMBERS.name).count(),
        spark.read.parquet(external_dir).count(),
    ) == (2, 3)


def test_write_restores_dropped_catalog_entry_without_data_loss(spark, warehouse):
    warehouse.replace_partition(PARTS, 1, spark.range(1))
    spark.sql(f"DROP TABLE {PARTS.name}")
    warehouse.replace_partition(PARTS, 2, spark.range(1))
    assert collect_sorted_rows(spark.table(PARTS.name)) == [(0, 1), (0, 2)]


def test_warehouses_are_isolated(spark, warehouse):
    other_warehouse = Warehouse.scratch(spark)
    initial_df = warehouse.overwrite(NUMBERS, spark.range(3))
    assert other_warehouse.read(NUMBERS).isEmpty()
    other_warehouse.overwrite(NUMBERS, spark.range(1))
    warehouse.append(NUMBERS, spark.range(1))
    assert (
        initial_df.count(),
        warehouse.read(NUMBERS).count(),
        other_warehouse.read(NUMBERS).count(),
    ) == (3, 4, 1)


def test_append_never_drops_managed_table(spark, warehouse):
    table = Table("default.someone_elses", "id bigint")
    spark.range(2).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="MANAGED"):
        warehouse.append(table, spark.range(1))
    assert spark.table(table.name).count() == 2


def test_journal_assigns_sequential_numbers(warehouse):
    journal = warehouse.journal("anything")
    assert journal.last_number() == 0
    assert (
        [journal.begin_chapter() for _ in range(18)]
        == journal.numbers()
        == list(range(1, 19))
    )


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in path for path in files)


def test_cleanup_removes_only_results_materialized_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_results():
        temp_dfs = [
            materialize(retained_df),
            *run_concurrently(spark, materialize, [retained_df]),
        ]
        files = [path for df in temp_dfs for path in df.inputFiles()]
        assert all(filesystem.exists(spark, path) for path in files)
    assert not any(filesystem.exists(spark, path) for path in files)
    assert retained_df.count() == materialize(retained_df).count() == 3


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
