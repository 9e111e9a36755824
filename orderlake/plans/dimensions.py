"""Full rebuilds and incremental upserts of the star schema's four dimensions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.functions.dates import date_key
from orderlake.operators.keys import with_surrogate_key
from orderlake.session import run_concurrently
from orderlake.sources import datasets, tables
from orderlake.sources.datasets import CAR_ORDERS, Dataset
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse

# Keys for new members are allocated densely so that nightly loads never exhaust the key space.
_SLOTS_FOR_ADDED_MEMBERS = 4096
# Inherited keys may reach the bigint maximum, so new keys continue from the highest key below this ceiling.
_KEY_CEILING = 2**62


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct natural key values in the orders, matched exactly."""

    name: str
    natural_key: tuple[str, ...]
    table: Table
    inherited: Dataset

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    def members_of(self, orders: DataFrame) -> DataFrame:
        """Return the distinct members referenced by the orders."""
        return orders.select(*self.natural_key).distinct()

    def build(self, orders: DataFrame) -> DataFrame:
        """Build the dimension from the orders. Surrogate keys are deterministic for the same input."""
        return with_surrogate_key(self.members_of(orders), self.natural_key, self.key)

    def known(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the inherited dimension, deduplicated to each member's smallest key so that joins cannot fan out."""
        members = self.inherited.read(spark, data_dir)
        return members.groupBy(*self.natural_key).agg(F.min(self.key).alias(self.key))

    def additions(self, stored: DataFrame, orders: DataFrame) -> DataFrame:
        """Return the members in `orders` that are missing from `stored`, with unused surrogate keys."""
        max_key = (
            stored.filter(F.col(self.key) < _KEY_CEILING)
            .agg(F.max(self.key))
            .first()[0]
        )
        new_members = self.members_of(orders).join(
            stored, list(self.natural_key), "left_anti"
        )
        next_key = max(max_key or 0, 0) + 1
        return with_surrogate_key(
            new_members, self.natural_key, self.key, next_key, _SLOTS_FOR_ADDED_MEMBERS
        )

    def check(self, stored: DataFrame) -> None:
        """Raise unless both the natural and surrogate keys are unique."""
        check_unique(self.table, stored, self.natural_key, self.key)


LOCATION = Dimension(
    "location", ("city", "country"), tables.DIM_LOCATION, datasets.KNOWN_LOCATIONS
)
VEHICLE = Dimension(
    "vehicle",
    ("vehicle_brand", "vehicle_model", "vehicle_color"),
    tables.DIM_VEHICLE,
    datasets.KNOWN_VEHICLES,
)
TRANSPORT = Dimension(
    "transport", ("transport_mode",), tables.DIM_TRANSPORT, datasets.KNOWN_TRANSPORTS
)
DIMENSIONS = (LOCATION, VEHICLE, TRANSPORT)


def read_known_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    """Read the three inherited dimensions from a data directory."""
    return {dimension: dimension.known(spark, data_dir) for dimension in DIMENSIONS}


def read_stored_dimensions(warehouse: Warehouse) -> dict[Dimension, DataFrame]:
    """Read the current location, vehicle and transport dimensions from the warehouse."""
    return {dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS}


def check_unique(
    table: Table, stored: DataFrame, natural_key: Iterable[str], surrogate_key: str
) -> None:
    """Raise unless the natural key is unique and the surrogate key is unique and non-null."""
    row_count, member_count, key_count = stored.agg(
        F.count("*"),
        F.count_distinct(F.struct(*natural_key)),
        F.count_distinct(surrogate_key),
    ).first()
    if not row_count == member_count == key_count:
        raise IntegrityError(
            f"{table.name} has {row_count} rows but {member_count} members and {key_count} keys."
        )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per distinct order or shipment date, in a single scan."""
    dates = orders.select(
        F.explode(F.array("order_date", "shipment_date")).alias("date")
    ).distinct()
    return dates.select(
        "date",
        date_key("date").alias("date_key"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.dayofmonth("date").alias("day"),
    )


def missing_days(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the date dimension rows for `orders` that are missing from `stored`."""
    return build_date_dimension(orders).join(stored, "date", "left_anti")


def upsert_members(
    warehouse: Warehouse, dimension: Dimension, orders: DataFrame
) -> DataFrame:
    """Append new members from the orders to a stored dimension and return it. Existing keys are preserved."""
    warehouse.append(
        dimension.table, dimension.additions(warehouse.read(dimension.table), orders)
    )
    stored = warehouse.read(dimension.table)
    dimension.check(stored)
    return stored


def _rebuild_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    members = dimension.build(CAR_ORDERS.read(spark, data_dir))
    return Warehouse.of_session(spark).overwrite(dimension.table, members)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension.

    Returns the stored table: one row per order or shipment date, keyed by a yyyymmdd integer.
    """
    dates = build_date_dimension(CAR_ORDERS.read(spark, data_dir))
    return Warehouse.of_session(spark).overwrite(tables.DIM_DATE, dates)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location dimension.

    Returns the stored table: one row per city and country, exactly as spelled, with a deterministic `location_key`.
    """
    return _rebuild_dimension(spark, data_dir, LOCATION)


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the vehicle dimension.

    Returns the stored table: one row per brand, model and color, exactly as spelled, with a deterministic
    `vehicle_key`.
    """
    return _rebuild_dimension(spark, data_dir, VEHICLE)


def dim_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the transport mode dimension.

    Returns the stored table: one row per mode, including the empty one, with a deterministic `transport_key`.
    """
    return _rebuild_dimension(spark, data_dir, TRANSPORT)


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the warehouse with the inherited dimensions, upsert new members, and report old and new keys.

    Returns one row per `dimension` and member. Inherited members have an unchanged `kept_key`, so existing facts
    stay valid; all others have a `new_key`. Dimensions that are already populated are only appended to.
    """
    warehouse = Warehouse.of_session(spark)
    orders = CAR_ORDERS.read(spark, data_dir)

    def upsert_and_report(dimension: Dimension) -> DataFrame:
        inherited = dimension.known(spark, data_dir)
        if warehouse.read(dimension.table).isEmpty():
            warehouse.overwrite(dimension.table, inherited)
        stored = upsert_members(warehouse, dimension, orders)
        inherited_flags = inherited.select(
            *dimension.natural_key, F.lit(True).alias("was_known")
        )
        name_cols = [*map(F.col, dimension.natural_key), F.lit(""), F.lit("")][:3]
        return stored.join(inherited_flags, list(dimension.natural_key), "left").select(
            F.lit(dimension.name).alias("dimension"),
            *[
                column.alias(f"name_{index}")
                for index, column in enumerate(name_cols, start=1)
            ],
            F.when(F.col("was_known"), F.col(dimension.key)).alias("kept_key"),
            F.when(F.col("was_known").isNull(), F.col(dimension.key)).alias("new_key"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, upsert_and_report, DIMENSIONS)
    )
