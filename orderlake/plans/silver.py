"""Silver layer: one clean, typed row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.columns import ensure_min_partitions
from orderlake.operators.extraction import (
    WIDENED_FIELDS,
    extract_fields,
    extract_fields_per_note,
)
from orderlake.operators.segmentation import segment
from orderlake.sources.datasets import CAR_ORDERS, FEED_LINES, ORDER_NOTES
from orderlake.sources.landing import read_lines
from orderlake.sources.tables import CLEAN_ORDERS, PUBLISHED_ORDERS
from orderlake.sources.warehouse import Warehouse

RECORD_COLUMNS = ("file_id", "record_no", "record")


def orders_from_lines(lines: DataFrame) -> DataFrame:
    """Segment text lines into records, extract their fields and return the valid records as silver rows."""
    orders = clean_orders(extract_fields(segment(lines)))
    metadata_columns = {
        "order_key": F.col("record_key"),
        "record_created_at": F.current_timestamp(),
    }
    return orders.withColumns(metadata_columns).select(CLEAN_ORDERS.columns)


def records_from_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Segment a directory of text files directly into records, without storing the raw lines first."""
    return segment(read_lines(spark, landing_dir)).select(*RECORD_COLUMNS)


def segment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the feed's lines into one record per order.

    Returns one row per record: `file_id`, `record_no` in file order, and the whitespace-normalised `record`
    without its sequence number.
    """
    return segment(FEED_LINES.read(spark, data_dir)).select(*RECORD_COLUMNS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean orders table from the feed's lines.

    Returns the stored table: one row per record that has both dates and a city, with its typed fields and
    a deterministic `order_key`.
    """
    orders = orders_from_lines(FEED_LINES.read(spark, data_dir))
    return Warehouse.of_session(spark).overwrite(CLEAN_ORDERS, orders)


def extract_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the standard fields from every order message.

    Returns one row per `note_id`. Missing text fields are empty strings, and missing or invalid dates and
    numbers are null, so malformed text never fails a load.
    """
    return extract_fields_per_note(
        ensure_min_partitions(ORDER_NOTES.read(spark, data_dir))
    )


def extract_fields_widened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from every order message using the more permissive patterns.

    Returns one row per `note_id` with the `WIDENED_FIELDS`. Compare with `extract_order_fields` to see what
    switching patterns would recover.
    """
    return extract_fields_per_note(
        ensure_min_partitions(ORDER_NOTES.read(spark, data_dir)), WIDENED_FIELDS
    )


def silver_sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored orders as the clean orders table and read it back through Spark SQL.

    Overwrites the table, preserving the source values and types.
    """
    warehouse = Warehouse.of_session(spark)
    warehouse.overwrite(PUBLISHED_ORDERS, CAR_ORDERS.read_own_files(spark, data_dir))
    return spark.sql(f"SELECT * FROM {warehouse.sql_name(PUBLISHED_ORDERS)}")
