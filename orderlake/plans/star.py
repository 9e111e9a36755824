"""Build the star schema: the order fact table and its dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.functions.dates import date_key
from orderlake.functions.logic import any_of
from orderlake.operators.joins import join_lookup_tables
from orderlake.plans.dimensions import (
    DIMENSIONS,
    Dimension,
    check_unique,
    build_date_dimension,
    read_known_dimensions,
    read_stored_dimensions,
)
from orderlake.session import run_concurrently
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.tables import DIM_DATE, FACT_ORDERS, Table
from orderlake.sources.warehouse import Warehouse

DATE_ROLES = ("order_date", "shipment_date")
DIMENSION_TABLES = (DIM_DATE, *[dimension.table for dimension in DIMENSIONS])


def with_dimension_keys(
    orders: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add both date keys and each given dimension's surrogate key, which is null for an unknown member."""
    lookups = {
        dimension.natural_key: members.select(*dimension.natural_key, dimension.key)
        for dimension, members in dimensions.items()
    }
    date_keys = {f"{role}_key": date_key(role) for role in DATE_ROLES}
    return join_lookup_tables(orders, lookups, ["order_key"]).withColumns(date_keys)


def fact_rows(
    orders: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build one fact row per order."""
    return with_dimension_keys(orders, dimensions).select(FACT_ORDERS.columns)


def has_null_dimension_key() -> Column:
    """Return a predicate that is true when any dimension key of a fact is null."""
    return any_of(F.isnull(dimension.key) for dimension in DIMENSIONS)


def join_dimensions(
    facts: DataFrame, dimensions_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join facts to each dimension on its key; dimension columns are null where there is no match."""
    return join_lookup_tables(
        facts,
        {(key,): members for key, members in dimensions_by_key.items()},
        ["order_key"],
    )


def store_dimension(warehouse: Warehouse, table: Table, orders: DataFrame) -> None:
    """Rebuild one of the `DIMENSION_TABLES` and check that its natural and surrogate keys are unique."""
    if table == DIM_DATE:
        check_unique(
            table,
            warehouse.overwrite(table, build_date_dimension(orders)),
            ["date"],
            "date_key",
        )
    else:
        dimension = next(
            dimension for dimension in DIMENSIONS if dimension.table == table
        )
        dimension.check(warehouse.overwrite(table, dimension.build(orders)))


def store_fact(warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild the fact table against the stored dimensions; fail on a row count mismatch or a null dimension key."""
    stored_facts = warehouse.overwrite(
        FACT_ORDERS, fact_rows(orders, read_stored_dimensions(warehouse))
    )
    fact_count, null_key_count = stored_facts.agg(
        F.count("*"), F.count_if(has_null_dimension_key())
    ).first()
    order_count = orders.count()
    if fact_count != order_count or null_key_count:
        raise IntegrityError(
            f"{FACT_ORDERS.name} has {fact_count} rows for {order_count} orders, {null_key_count} with a null key."
        )


def refresh_star(warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild the four dimensions and then the fact table, so that their keys are consistent."""
    run_concurrently(
        warehouse.spark,
        lambda table: store_dimension(warehouse, table, orders),
        DIMENSION_TABLES,
    )
    store_fact(warehouse, orders)


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to all its dimensions, including both date roles."""
    dates = warehouse.read(DIM_DATE)
    dimensions_by_key = {
        dimension.key: warehouse.read(dimension.table) for dimension in DIMENSIONS
    }
    for role in DATE_ROLES:
        dimensions_by_key[f"{role}_key"] = dates.select(
            F.col("date_key").alias(f"{role}_key"), F.col("date").alias(role)
        )
    return join_dimensions(warehouse.read(FACT_ORDERS), dimensions_by_key)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table against the pre-existing dimensions; unknown members get null keys.

    Returns the stored table: one row per order with its five dimension keys and its measures.
    """
    facts = fact_rows(
        CAR_ORDERS.read(spark, data_dir), read_known_dimensions(spark, data_dir)
    )
    return Warehouse.of_session(spark).overwrite(FACT_ORDERS, facts)


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension and fact tables, and return each order joined to its dimensions.

    Fails on duplicate natural or surrogate keys, or if the fact table is missing an order or has a null key.
    """
    warehouse = Warehouse.of_session(spark)
    refresh_star(warehouse, CAR_ORDERS.read(spark, data_dir))
    surrogate_keys = [dimension.key for dimension in DIMENSIONS]
    natural_keys = [name for dimension in DIMENSIONS for name in dimension.natural_key]
    return read_star(warehouse).select(
        "order_key", *surrogate_keys, *DATE_ROLES, *natural_keys
    )
