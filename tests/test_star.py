"""Tests for dimension tables, surrogate keys and the fact table."""

import pytest
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.plans import dimensions, silver, star
from orderlake.plans.dimensions import (
    DIMENSIONS,
    LOCATION,
    TRANSPORT,
    VEHICLE,
    read_known_dimensions,
    upsert_members,
)
from orderlake.session import with_settings
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.warehouse import ROOT_SETTING
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    executed_plan,
    make_df,
    order,
    collect_sorted_rows,
    sample_dir,
    write_data,
)


@pytest.mark.parametrize(
    ("job", "dimension"),
    [
        (dimensions.dim_location, LOCATION),
        (dimensions.dim_vehicle, VEHICLE),
        (dimensions.dim_transport, TRANSPORT),
    ],
)
def test_dimension_has_unique_members_and_deterministic_keys(
    spark, data_dir, job, dimension
):
    dimension_rows = collect_sorted_rows(job(spark, data_dir))
    members = set(
        collect_sorted_rows(
            CAR_ORDERS.read(spark, data_dir).select(*dimension.natural_key)
        )
    )
    assert [row[:-1] for row in dimension_rows] == sorted(members)
    assert len({row[-1] for row in dimension_rows} - {None}) == len(members)
    with with_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_sorted_rows(job(spark, data_dir)) == dimension_rows


def test_silver_orders_have_unique_deterministic_keys_and_one_timestamp_per_run(
    spark, awkward_dir
):
    first_df, second_df = (silver.silver_orders(spark, awkward_dir) for _ in range(2))
    assert_same_rows(
        first_df.drop("record_created_at"), second_df.drop("record_created_at")
    )
    timestamp_col = "record_created_at"
    counts_df = first_df.agg(
        F.count_distinct("order_key"),
        F.count(timestamp_col),
        F.count_distinct(timestamp_col),
    )
    assert counts_df.first() == (first_df.count(), first_df.count(), 1)


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST])
def test_star_join_reconstructs_source_orders(spark, data_dir, overrides):
    with with_settings(spark, overrides):
        joined_df = star.star_schema_refresh(spark, data_dir).drop(
            *[dimension.key for dimension in DIMENSIONS]
        )
        assert_same_rows(
            joined_df, CAR_ORDERS.read(spark, data_dir).select(joined_df.columns)
        )


def test_fact_build_does_not_shuffle_orders(spark):
    data_dir = sample_dir("sf0.001")
    dimension_dfs = {
        dimension: dimension.inherited.read(spark, data_dir) for dimension in DIMENSIONS
    }
    assert "hashpartitioning" not in executed_plan(
        star.fact_rows(CAR_ORDERS.read(spark, data_dir), dimension_dfs)
    )


def test_store_fact_rejects_missing_or_duplicate_dimension_members(spark, warehouse):
    orders_df = make_df(spark, CAR_ORDERS, [order(1)])
    star.refresh_star(warehouse, orders_df)
    with pytest.raises(IntegrityError, match="1 with a null key"):
        star.store_fact(warehouse, make_df(spark, CAR_ORDERS, [order(1, city="Brume")]))
    warehouse.append(
        TRANSPORT.table, make_df(spark, TRANSPORT.table.schema, [("Rail", 99)])
    )
    with pytest.raises(IntegrityError, match="2 rows for 1 orders"):
        star.store_fact(warehouse, orders_df)


@pytest.mark.parametrize(
    "rows", [[("Rail", 1), ("Rail", 2)], [("Rail", 1), ("Truck", 1)], [("Rail", None)]]
)
def test_dimension_check_rejects_duplicate_or_null_keys(spark, rows):
    with pytest.raises(IntegrityError):
        TRANSPORT.check(make_df(spark, TRANSPORT.table.schema, rows))


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_upsert_preserves_existing_keys_and_is_idempotent(
    spark, warehouse, awkward_dir, dimension
):
    orders_df = CAR_ORDERS.read(spark, awkward_dir)
    before = collect_sorted_rows(
        warehouse.overwrite(
            dimension.table, read_known_dimensions(spark, awkward_dir)[dimension]
        )
    )
    after = collect_sorted_rows(upsert_members(warehouse, dimension, orders_df))
    assert set(before) < set(after)
    assert len({row[-1] for row in after} - {None}) == len(after)
    assert collect_sorted_rows(upsert_members(warehouse, dimension, orders_df)) == after


def test_upsert_job_preserves_members_from_previous_runs(spark, warehouse, tmp_path):
    snapshots = []
    with with_settings(spark, {ROOT_SETTING: warehouse.root}):
        for mode in ("Barge", "Truck"):
            datasets = {
                "car_orders": [order(1, transport_mode=mode)],
                "known_transports": [("Rail", 7)],
            }
            dimensions.dimension_upsert(spark, write_data(tmp_path, **datasets))
            snapshots.append(dict(collect_sorted_rows(warehouse.read(TRANSPORT.table))))
    assert list(snapshots[1]) == ["Barge", "Rail", "Truck"]
    assert snapshots[0].items() < snapshots[1].items()
