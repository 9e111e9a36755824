"""Merge duplicate members of a stored dimension, such as misspelled cities, into their canonical member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.models.locations import cluster_city_spellings
from orderlake.plans.dimensions import LOCATION, Dimension
from orderlake.plans.star import join_dimensions, refresh_star
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import FACT_ORDERS, Table
from orderlake.sources.warehouse import Warehouse


def alias_table(dimension: Dimension) -> Table:
    """Return the table that maps each retired member and its key to the current `surviving_key`."""
    return Table(
        f"{dimension.table.name}_aliases",
        f"{dimension.table.schema}, surviving_key bigint",
    )


def remapped_facts_table(dimension: Dimension) -> Table:
    """Return the audit table of each remapped fact's original key, which is needed to undo an incorrect merge."""
    return Table(
        f"{dimension.table.name}_moved_facts",
        f"order_key bigint, old_{dimension.key} bigint",
    )


def merge_members(
    warehouse: Warehouse, dimension: Dimension, mapping: DataFrame
) -> int:
    """Merge members into their canonical members, remap their facts, and return the number of members retired.

    `mapping` has the natural key columns, plus `usual_<column>` for each one that changes. Members missing from the
    dimension are ignored, so the merge is idempotent. Retired members are deleted last, which preserves
    referential integrity throughout and makes an interrupted run safe to retry.
    """
    key = dimension.key
    aliases = alias_table(dimension)
    audit_table = remapped_facts_table(dimension)
    member_table = warehouse.as_stored(dimension.table)
    fact_table = warehouse.as_stored(FACT_ORDERS)
    members = warehouse.read(member_table)
    facts = warehouse.read(fact_table)
    new_aliases = _build_alias_rows(dimension, members, mapping)
    if not (retired_count := new_aliases.count()):
        return 0

    redirects = new_aliases.select(
        F.col(key).alias("surviving_key"), F.col("surviving_key").alias("onward")
    )
    old_aliases = warehouse.read(aliases).join(redirects, "surviving_key", "left")
    old_aliases = old_aliases.withColumn(
        "surviving_key", F.coalesce("onward", "surviving_key")
    ).select(aliases.columns)
    warehouse.overwrite(aliases, old_aliases.unionByName(new_aliases).distinct())

    joined_facts = join_dimensions(
        facts, {key: new_aliases.select(key, "surviving_key")}
    )
    facts_to_remap = joined_facts.filter(
        F.isnotnull("surviving_key")
    ).withColumnRenamed(key, f"old_{key}")
    warehouse.append(
        audit_table,
        facts_to_remap.join(warehouse.read(audit_table), "order_key", "left_anti"),
    )
    updated_facts = warehouse.overwrite(
        fact_table, joined_facts.withColumn(key, F.coalesce("surviving_key", key))
    )
    surviving_members = warehouse.overwrite(
        member_table, members.join(new_aliases, key, "left_anti")
    )

    matches = join_dimensions(
        updated_facts, {key: surviving_members.select(key, F.lit(True).alias("found"))}
    )
    after = matches.agg(F.count("*"), F.count("found")).first()
    before = facts.agg(F.count("*"), F.count(key)).first()
    if tuple(after) != tuple(before):
        raise IntegrityError(
            f"Merging changed (facts, those with a member) from {tuple(before)} to {tuple(after)}."
        )
    return retired_count


def _build_alias_rows(
    dimension: Dimension, members: DataFrame, mapping: DataFrame
) -> DataFrame:
    """The new rows of the alias table. Fails unless each leads to exactly one member that stays."""
    key = dimension.key
    columns = list(dimension.natural_key)
    canonical = F.struct(
        *[
            F.col(f"usual_{c}" if f"usual_{c}" in mapping.columns else c).alias(c)
            for c in columns
        ]
    )
    changes = (
        mapping.select(*columns, canonical.alias("usual"))
        .filter(F.struct(*columns) != F.col("usual"))
        .distinct()
    )
    targets = members.select(
        F.struct(*columns).alias("usual"), F.col(key).alias("surviving_key")
    )
    aliases = changes.join(members, columns).join(targets, "usual", "left")
    aliases = materialize(aliases.select(alias_table(dimension).columns))

    unresolved = (
        aliases.groupBy(key)
        .agg(F.expr("count(*) > 1 OR count(surviving_key) = 0").alias("bad"))
        .filter("bad")
    )
    chained = aliases.select(key).intersect(aliases.select("surviving_key"))
    if invalid_row := unresolved.select(key).union(chained).first():
        raise ValueError(
            f"The mapping does not lead from {key} {invalid_row[0]} straight to one member that stays."
        )
    return aliases


def merge_location_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, then merge each misspelled city into the canonical spelling within its country.

    Returns one row per stored fact, with its old and new location keys, current location, and `old_city` if remapped.
    """
    warehouse = Warehouse.of_session(spark)
    orders = CAR_ORDERS.read(spark, data_dir)
    refresh_star(warehouse, orders)
    merge_members(warehouse, LOCATION, cluster_city_spellings(orders))

    facts = warehouse.read(FACT_ORDERS).join(
        warehouse.read(remapped_facts_table(LOCATION)), "order_key", "left"
    )
    facts = facts.withColumn(
        "old_location_key", F.coalesce("old_location_key", "location_key")
    )
    aliases = warehouse.read(alias_table(LOCATION)).selectExpr(
        "location_key AS old_location_key", "city AS old_city"
    )
    enriched = join_dimensions(
        facts,
        {"location_key": warehouse.read(LOCATION.table), "old_location_key": aliases},
    )
    return enriched.select(
        "order_key", "old_location_key", "location_key", "city", "country", "old_city"
    )
