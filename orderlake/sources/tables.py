"""The data model: names and schemas of the nine tables that a full refresh builds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition. `name` is `layer.table`; the partition column, if any, comes last in `schema`."""

    name: str
    schema: str
    partition: str | None = None

    @property
    def layer(self) -> str:
        """The catalog schema that contains the table."""
        return self.name.split(".")[0]

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [column.split()[0] for column in self.schema.split(", ")]

    @property
    def data_columns(self) -> list[str]:
        """The column names, excluding the partition column."""
        return [name for name in self.columns if name != self.partition]

    @property
    def history(self) -> Table:
        """The history table that old partitions are compacted into, with one partition per cutoff."""
        return Table(f"{self.name}_history", self.schema).partitioned_by(
            "compacted_below", "bigint"
        )

    def partitioned_by(self, column: str, data_type: str) -> Table:
        """Return a copy of this definition with `column` appended as the partition column."""
        return Table(self.name, f"{self.schema}, {column} {data_type}", column)


ORDER_COLUMNS = (
    "order_date date, city string, country string, vehicle_color string, vehicle_brand string, "
    "vehicle_model string, transport_mode string, shipment_date date, delay_days int, rating int, "
    "max_rating int, inventory_verified boolean, payment_confirmed boolean, "
    "delivery_duration_days int, is_late_delivery boolean"
)

# Within a file, sorting by (section, line_no) gives the original line order.
RAW_LINES = Table(
    "bronze.car_orders_raw",
    "file_id bigint, value string, source_file string, file_name string, ingestion_ts timestamp, "
    "section bigint, line_no bigint",
)

CLEAN_ORDERS = Table(
    "silver.car_orders_clean",
    f"file_id bigint, record_no bigint, record string, {ORDER_COLUMNS}, "
    "order_key bigint, record_created_at timestamp",
)

# The clean orders without their source text, as exchanged with other systems.
PUBLISHED_ORDERS = Table(
    CLEAN_ORDERS.name, f"order_key bigint, {ORDER_COLUMNS}, record_created_at timestamp"
)

DIM_DATE = Table(
    "silver.dim_date",
    "date date, date_key int, year int, month int, quarter int, day int",
)
DIM_LOCATION = Table(
    "silver.dim_location", "city string, country string, location_key bigint"
)
DIM_VEHICLE = Table(
    "silver.dim_vehicle",
    "vehicle_brand string, vehicle_model string, vehicle_color string, vehicle_key bigint",
)
DIM_TRANSPORT = Table(
    "silver.dim_transport", "transport_mode string, transport_key bigint"
)

FACT_ORDERS = Table(
    "silver.fact_orders",
    "order_key bigint, order_date_key int, shipment_date_key int, location_key bigint, "
    "vehicle_key bigint, transport_key bigint, delay_days int, rating int, delivery_duration_days int, "
    "is_late_delivery boolean, inventory_verified boolean, payment_confirmed boolean",
)

ORDER_SUMMARY = Table(
    "gold.order_summary_kpis",
    "total_orders bigint, late_delivery_pct double, avg_delay_days double, avg_customer_rating double",
)
BRAND_PERFORMANCE = Table(
    "gold.brand_performance",
    "vehicle_brand string, total_orders bigint, avg_rating double, avg_delay double",
)

# The clean order columns exposed to SQL users and to the assistant.
EXPOSED_COLUMNS = (
    "order_date",
    "city",
    "country",
    "vehicle_brand",
    "vehicle_model",
    "transport_mode",
    "shipment_date",
    "delay_days",
    "rating",
    "delivery_duration_days",
    "is_late_delivery",
)
