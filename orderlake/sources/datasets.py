"""Parquet input datasets, each stored in a data directory as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import filesystem, tables
from orderlake.sources.landing import file_stream
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import FORMAT_SETTING, Warehouse


@dataclass(frozen=True)
class Dataset:
    """An input dataset with an explicit schema, so reading it does not trigger a schema inference job."""

    name: str
    schema: str
    stored_as: Table | None = None

    @classmethod
    def like(cls, table: Table, name: str) -> Dataset:
        """Create a dataset with a warehouse table's schema, using that table as its fallback source."""
        return cls(name, table.schema, table)

    def path(self, data_dir: str) -> str:
        """Return the path to the dataset's file or directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset. If it is missing and `data_dir` is a warehouse, fall back to the `stored_as` table."""
        if self.stored_as and not filesystem.exists(spark, self.path(data_dir)):
            warehouse = Warehouse(
                spark, data_dir, spark.conf.get(FORMAT_SETTING, "parquet")
            )
            if warehouse.exists(self.stored_as):
                return warehouse.read(self.stored_as).select(self.stored_as.columns)
        return self.read_own_files(spark, data_dir)

    def read_own_files(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset without falling back to its warehouse table, for jobs about to overwrite that table."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def watch(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over Parquet files arriving in `input_dir` or its subdirectories."""
        return (
            file_stream(spark, files_per_batch).schema(self.schema).parquet(input_dir)
        )


# Lines of the landed text files, and metadata for their source files.
FEED_LINES = Dataset("feed_lines", "file_id bigint, line_no bigint, value string")
FEED_FILES = Dataset(
    "feed_files", "file_id bigint, file_path string, modified_at timestamp"
)

# One order record per message, with at-least-once delivery: rows with the same ID are duplicates.
ORDER_NOTES = Dataset("order_notes", "note_id bigint, sent_at timestamp, record string")

# Clean orders and dimensions written by previous loads.
CAR_ORDERS = Dataset.like(tables.PUBLISHED_ORDERS, "car_orders")
KNOWN_LOCATIONS = Dataset.like(tables.DIM_LOCATION, "known_locations")
KNOWN_VEHICLES = Dataset.like(tables.DIM_VEHICLE, "known_vehicles")
KNOWN_TRANSPORTS = Dataset.like(tables.DIM_TRANSPORT, "known_transports")

# The SQL assistant's logs, written at least once, and the questions saved for re-execution.
MODEL_REPLIES = Dataset(
    "model_replies",
    "reply_id bigint, asked_at timestamp, question string, reply string",
)
MODEL_RESPONSES = Dataset(
    "model_responses", "response_id bigint, received_at timestamp, body string"
)
SAVED_QUESTIONS = Dataset(
    "saved_questions", "question_id bigint, question string, reply string"
)

ALL = (
    FEED_LINES,
    FEED_FILES,
    ORDER_NOTES,
    CAR_ORDERS,
    KNOWN_LOCATIONS,
    KNOWN_VEHICLES,
    KNOWN_TRANSPORTS,
    MODEL_REPLIES,
    MODEL_RESPONSES,
    SAVED_QUESTIONS,
)
