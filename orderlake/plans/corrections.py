"""Propagate order corrections and withdrawals through silver, the star schema and gold."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.functions.measures import TOTALS, summed_totals
from orderlake.operators.joins import JoinKeys, filter_by_keys
from orderlake.plans.merge import replace_rows
from orderlake.plans.order_loads import (
    LOADED_FACTS,
    MONTHLY_KPIS,
    fact_totals,
    gold_totals,
    load_orders,
    negate_totals,
)
from orderlake.sources.scratch import materialize, short_lived_results
from orderlake.sources.tables import BRAND_PERFORMANCE, ORDER_SUMMARY, PUBLISHED_ORDERS
from orderlake.sources.warehouse import Warehouse

DELIVERED_ORDERS = PUBLISHED_ORDERS.partitioned_by("load_no", "int")


def apply_delivery(
    warehouse: Warehouse,
    orders: DataFrame,
    load_no: int,
    withdrawn: DataFrame | None = None,
) -> bool:
    """Upsert `orders` as full rows by `order_key`, and delete the orders whose key is in `withdrawn`.

    Updates silver, the star schema and all three gold tables, then validates gold against the fact table. An order
    present in both inputs is deleted. An interrupted delivery must be retried before the next one. If `load_no`
    has already been applied, this is a no-op and returns False.
    """
    applied_deliveries = warehouse.journal("deliveries")
    if load_no in applied_deliveries:
        return False
    with short_lived_results():
        order_keys = orders.select("order_key")
        # The first delivery has nothing to delete, so its keys are not worth materializing.
        if warehouse.exists(DELIVERED_ORDERS):
            order_keys = materialize(order_keys)
        if withdrawn is not None:
            withdrawn = materialize(withdrawn.select("order_key"))
            order_keys, orders = order_keys.union(withdrawn), filter_by_keys(
                orders, withdrawn, "left_anti"
            )
        keys = JoinKeys(order_keys)
        upserted_orders = _upsert_silver_orders(warehouse, orders, load_no, keys)
        load_orders(warehouse, upserted_orders, load_no, replaces=keys)
    check_gold(warehouse)
    applied_deliveries.record(load_no)
    return True


def check_gold(warehouse: Warehouse) -> None:
    """Raise if the totals underlying the gold tables differ from the fact table for any month and brand."""
    totals = (
        gold_totals(warehouse)
        .drop("load_no")
        .union(negate_totals(fact_totals(warehouse, warehouse.read(LOADED_FACTS))))
    )
    differences = totals.groupBy("order_month", "vehicle_brand").agg(*summed_totals())
    if mismatch := differences.filter(F.greatest(*map(F.abs, TOTALS)) > 0).first():
        raise IntegrityError(f"Gold differs from the stored facts by {mismatch}.")


def reconcile_gold_with_facts(warehouse: Warehouse) -> DataFrame:
    """Union the three gold tables, labeling each row with its `level` and the matching fact row count."""
    column_renames = {
        "avg_delay_days": "avg_delay",
        "avg_customer_rating": "avg_rating",
    }
    totals = materialize(fact_totals(warehouse, warehouse.read(LOADED_FACTS)))
    level_dfs = []
    for level, table, *grain in (
        ("all", ORDER_SUMMARY),
        ("brand", BRAND_PERFORMANCE, "vehicle_brand"),
        ("month", MONTHLY_KPIS, "order_month"),
    ):
        counts = totals.groupBy(*grain).agg(
            F.coalesce(F.sum("total_orders"), F.lit(0)).alias("fact_rows")
        )
        kpis = (
            warehouse.read(table)
            .withColumnsRenamed(column_renames)
            .withColumn("level", F.lit(level))
        )
        level_dfs.append(
            kpis.join(counts, grain, "left")
            if grain
            else kpis.withColumn("fact_rows", counts.scalar())
        )
    measures = [
        "total_orders",
        "late_delivery_pct",
        *column_renames.values(),
        "fact_rows",
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs
    )
    return combined.select("level", "vehicle_brand", "order_month", *measures)


def _upsert_silver_orders(
    warehouse: Warehouse, orders: DataFrame, load_no: int, keys: JoinKeys
) -> DataFrame:
    """Replace the silver rows matching `keys` with `orders`, and read them back to avoid recomputation."""
    is_retry = not warehouse.read_partition(DELIVERED_ORDERS, load_no).isEmpty()
    replace_rows(
        warehouse,
        DELIVERED_ORDERS,
        keys,
        orders.withColumn("load_no", F.lit(load_no)),
        partitions=[load_no],
    )
    if is_retry:
        # Orders with a null key are never replaced, so the partition still holds those from the earlier attempt.
        return orders
    stored = warehouse.read_partition(DELIVERED_ORDERS, load_no)
    # For a delete-only delivery, Spark skips the dimension lookups only if the plan is provably empty.
    return stored.limit(0) if stored.isEmpty() else stored
