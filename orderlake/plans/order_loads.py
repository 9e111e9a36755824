"""Incremental loading of the star schema and the gold aggregates.

The producer numbers loads from 1. Loads are idempotent: a failed load is safe to retry,
and a completed load is recognised by its number and skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.functions.dates import month_start
from orderlake.functions.measures import (
    TOTALS,
    kpis_from_totals,
    order_totals,
    summed_totals,
)
from orderlake.operators.joins import JoinKeys, filter_by_keys, filter_by_key_range
from orderlake.plans.dimensions import DIMENSIONS, VEHICLE, Dimension, missing_days
from orderlake.plans.merge import complete_rewrite, delete_rows
from orderlake.plans.star import fact_rows, join_dimensions
from orderlake.session import run_concurrently
from orderlake.sources.tables import (
    BRAND_PERFORMANCE,
    DIM_DATE,
    FACT_ORDERS,
    ORDER_SUMMARY,
    Table,
)
from orderlake.sources.warehouse import Warehouse

# For a fact, `load_no` is the load that last upserted it; for a dimension row, the load that inserted it.
LOADED_FACTS = FACT_ORDERS.partitioned_by("load_no", "int")
LOADED_DAYS = DIM_DATE.partitioned_by("load_no", "int")
LOADED_MEMBERS = {
    dimension: dimension.table.partitioned_by("load_no", "int")
    for dimension in DIMENSIONS
}
_NEW_ROW_BUILDERS = {
    LOADED_DAYS: missing_days,
    **{table: dimension.additions for dimension, table in LOADED_MEMBERS.items()},
}

# Totals by month and brand for each load's orders and for the facts it replaced. Gold is derived from these.
LOAD_TOTALS = Table(
    "gold.load_totals",
    ", ".join(
        [
            "order_month date",
            "vehicle_brand string",
            *[f"{name} bigint" for name in TOTALS],
        ]
    ),
).partitioned_by("load_no", "int")
REPLACED_TOTALS = Table(
    "gold.replaced_totals", LOAD_TOTALS.schema, LOAD_TOTALS.partition
)
MONTHLY_KPIS = Table(
    "gold.monthly_kpis", f"order_month date, {ORDER_SUMMARY.schema}, last_load_no int"
)

Replaces = DataFrame | JoinKeys | bool


def load_orders(
    warehouse: Warehouse, orders: DataFrame, load_no: int, replaces: Replaces = True
) -> bool:
    """Apply a load to the star schema and the gold tables. Return False if it was already applied to both.

    `replaces` selects the stored orders to replace: by default those whose keys are in the load, otherwise those with
    the given `order_key`s. Pass False only if all keys are new; existing facts are then not scanned.
    """
    _store_replaced_totals(warehouse, orders, load_no, replaces)
    steps = (load_facts, load_gold)
    return any(
        run_concurrently(
            warehouse.spark,
            lambda step: step(warehouse, orders, load_no, replaces),
            steps,
        )
    )


def seed_dimensions(
    warehouse: Warehouse, initial_dimensions: Mapping[Dimension, DataFrame]
) -> None:
    """Write pre-existing dimensions as load 0, before the first incremental load."""
    run_concurrently(
        warehouse.spark,
        lambda dimension: warehouse.replace_partition(
            LOADED_MEMBERS[dimension], 0, initial_dimensions[dimension]
        ),
        initial_dimensions,
    )


def load_facts(
    warehouse: Warehouse, orders: DataFrame, load_no: int, replaces: Replaces = True
) -> bool:
    """Add a load's unseen days and members, then upsert its facts by `order_key`. False if it was applied before."""
    applied_loads = warehouse.journal("fact_loads")
    if load_no in applied_loads:
        return False
    _store_replaced_totals(warehouse, orders, load_no, replaces)

    def append_new_rows(table: Table) -> None:
        new_rows = _NEW_ROW_BUILDERS[table](warehouse.read(table), orders)
        warehouse.append(
            table, new_rows.withColumn("load_no", F.lit(load_no)), [load_no]
        )

    run_concurrently(warehouse.spark, append_new_rows, _NEW_ROW_BUILDERS)
    dimensions = {
        dimension: warehouse.read(table) for dimension, table in LOADED_MEMBERS.items()
    }
    if replaces is not False:
        delete_rows(warehouse, LOADED_FACTS, _replaced_keys(orders, replaces))
    warehouse.replace_partition(LOADED_FACTS, load_no, fact_rows(orders, dimensions))

    load_no_columns = [f"{dimension.name}_load_no" for dimension in DIMENSIONS]
    stored_facts = facts_with_member_loads(
        warehouse, warehouse.read_partition(LOADED_FACTS, load_no)
    )
    fact_count, *matched_counts = stored_facts.agg(
        F.count("*"), *map(F.count, load_no_columns)
    ).first()
    if min(matched_counts) < fact_count:
        raise IntegrityError(
            f"Load {load_no} stored facts whose keys lead to no dimension member."
        )
    applied_loads.record(load_no)
    return True


def facts_with_member_loads(
    warehouse: Warehouse, facts: DataFrame | None = None
) -> DataFrame:
    """Add `<dimension>_load_no`, the load that inserted each referenced member, to `facts` (default: all facts)."""
    member_loads = {
        dimension.key: warehouse.read(table).select(
            dimension.key, F.col("load_no").alias(f"{dimension.name}_load_no")
        )
        for dimension, table in LOADED_MEMBERS.items()
    }
    return join_dimensions(
        warehouse.read(LOADED_FACTS) if facts is None else facts, member_loads
    )


def load_gold(
    warehouse: Warehouse, orders: DataFrame, load_no: int, replaces: Replaces = True
) -> bool:
    """Merge a load into the monthly, overall and brand figures. False if it was applied before.

    The figures are derived again from the totals of all loads, which also restates an old month when orders for
    it come late. The stored facts that the load replaces are taken out of them. A warehouse that keeps no facts
    cannot know those, and counts an order again if it is sent again.
    """
    applied_loads = warehouse.journal("gold_loads")
    if load_no in applied_loads:
        return False
    _store_replaced_totals(warehouse, orders, load_no, replaces)
    warehouse.replace_partition(LOAD_TOTALS, load_no, monthly_brand_totals(orders))

    totals = gold_totals(warehouse)
    brand_renames = {"avg_customer_rating": "avg_rating", "avg_delay_days": "avg_delay"}
    aggregates = {
        MONTHLY_KPIS: _aggregate_kpis(totals, "order_month").filter("total_orders > 0"),
        ORDER_SUMMARY: _aggregate_kpis(totals).fillna({"total_orders": 0}),
        BRAND_PERFORMANCE: _aggregate_kpis(totals, "vehicle_brand")
        .filter("total_orders > 0")
        .withColumnsRenamed(brand_renames),
    }
    run_concurrently(
        warehouse.spark,
        lambda table: warehouse.overwrite(table, aggregates[table]),
        aggregates,
    )
    applied_loads.record(load_no)
    return True


def monthly_brand_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders into `TOTALS` by month and brand."""
    return orders.groupBy(
        month_start("order_date").alias("order_month"), "vehicle_brand"
    ).agg(*order_totals())


def fact_totals(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Aggregate facts into `TOTALS` by month and brand, resolving both from the dimension keys."""
    facts_with_brand = join_dimensions(
        facts,
        {
            VEHICLE.key: warehouse.read(VEHICLE.table).select(
                VEHICLE.key, "vehicle_brand"
            )
        },
    )
    month = F.expr(
        "make_date(order_date_key div 10000, order_date_key div 100 % 100, 1)"
    )
    return monthly_brand_totals(facts_with_brand.withColumn("order_date", month))


def gold_totals(warehouse: Warehouse) -> DataFrame:
    """Return the union of all load totals and the negated totals of replaced facts."""
    return warehouse.read(LOAD_TOTALS).union(
        negate_totals(warehouse.read(REPLACED_TOTALS))
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the `TOTALS` columns to produce reversal rows."""
    return totals.withColumns({name: -F.col(name) for name in TOTALS})


def _replaced_keys(orders: DataFrame, replaces: Replaces) -> JoinKeys:
    if isinstance(replaces, JoinKeys):
        return replaces
    return JoinKeys((orders if replaces is True else replaces).select("order_key"))


def _store_replaced_totals(
    warehouse: Warehouse, orders: DataFrame, load_no: int, replaces: Replaces
) -> None:
    """Store the totals of the facts that a load replaces. Runs once per load, before any of them is deleted."""
    recorded_loads = warehouse.journal("replaced_totals")
    if replaces is False or load_no in recorded_loads:
        return
    if warehouse.exists(LOADED_FACTS):
        complete_rewrite(warehouse, LOADED_FACTS)
        keys = _replaced_keys(orders, replaces)
        existing_facts = filter_by_key_range(warehouse.read(LOADED_FACTS), keys).filter(
            F.col("load_no") != load_no
        )
        replaced_totals = fact_totals(
            warehouse, filter_by_keys(existing_facts, keys, "left_semi")
        )
        warehouse.replace_partition(REPLACED_TOTALS, load_no, replaced_totals)
    recorded_loads.record(load_no)


def _aggregate_kpis(totals: DataFrame, *group_columns: str) -> DataFrame:
    summed = totals.groupBy(*group_columns).agg(
        *summed_totals(), F.max("load_no").alias("last_load_no")
    )
    return summed.select(*group_columns, *kpis_from_totals(), "last_load_no")
