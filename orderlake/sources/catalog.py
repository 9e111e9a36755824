"""Keep Spark catalog entries in sync with warehouse directories. All operations are metadata-only."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderlake.errors import LayoutError
from orderlake.sources import filesystem
from orderlake.sources.tables import Table

# Formats without a transaction log, whose schema and partitions must be registered explicitly.
PLAIN_FORMATS = ("parquet", "orc", "json", "avro")

_COMPACTED_VIEW_COMMENT = "The history and the recent partitions of a compacted table"


@dataclass(frozen=True)
class Catalog:
    """A named Spark catalog, or the session's if `name` is None. Missing schemas are created under `root`."""

    spark: SparkSession
    name: str | None
    root: str

    def qualified(self, name: str) -> str:
        """Qualify a schema or table name with the catalog name, if one is set."""
        return f"{self.name}.{name}" if self.name else name

    def create_schema(self, layer: str) -> None:
        """Create the schema if it does not exist."""
        location = _quote_sql_string(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.qualified(layer)} LOCATION {location}"
        )

    def point(
        self, table: Table, location: str, file_format: str, rescan: bool
    ) -> None:
        """Register or update the external table at `location`. Set `rescan` when all of its files have changed.

        An unpartitioned table with an unchanged schema is relocated atomically, so its name always resolves.
        """
        name = self.qualified(table.name)
        description = f"{table.schema} as {file_format}" + (
            f" at {location}" if table.partition else ""
        )
        if self.spark.catalog.tableExists(name):
            existing_table = self.spark.catalog.getTable(name)
            if existing_table.description == description and not table.partition:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
                )
                return
            if existing_table.description == description and not rescan:
                return
            self._drop(name)
        self.create_schema(table.layer)
        partitioning = f"PARTITIONED BY ({table.partition})" if table.partition else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({table.schema}) USING {file_format} {partitioning} "
            f"LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(description)}"
        )
        if (
            table.partition
            and file_format in PLAIN_FORMATS
            and filesystem.exists(self.spark, location)
        ):
            self.refresh(table, None)

    def unite(self, table: Table, source_filters: Mapping[Table, str]) -> None:
        """Register `table` as a UNION ALL view of the tables in `source_filters`, each filtered by its predicate."""
        name = self.qualified(table.name)
        columns = ", ".join(table.columns)
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).description != _COMPACTED_VIEW_COMMENT
        ):
            self._drop(name)
        selects = [
            f"SELECT {columns} FROM {self.qualified(source.name)} WHERE {predicate}"
            for source, predicate in source_filters.items()
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_sql_string(_COMPACTED_VIEW_COMMENT)} AS {' UNION ALL '.join(selects)}"
        )

    def refresh(self, table: Table, new_partitions: Collection[int] | None) -> None:
        """Register `new_partitions` and refresh the table. If None, scan the whole table directory for partitions."""
        name = self.qualified(table.name)
        if new_partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(_partition_clauses(table, new_partitions))}"
            )
        elif table.partition and new_partitions is None:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def drop_partitions(self, table: Table, values: Collection[int]) -> None:
        """Drop the given partitions from the catalog."""
        if values:
            clauses = ", ".join(_partition_clauses(table, values))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table.name)} DROP IF EXISTS {clauses}"
            )

    def _drop(self, name: str) -> None:
        existing_table = self.spark.catalog.getTable(name)
        if existing_table.description == _COMPACTED_VIEW_COMMENT:
            self.spark.sql(f"DROP VIEW {name}")
        elif existing_table.tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        else:
            # Dropping a non-external table would delete its data files.
            raise LayoutError(
                f"{name} already names a {existing_table.tableType} table of the catalog."
            )


def _partition_clauses(table: Table, values: Collection[int]) -> list[str]:
    return [f"PARTITION ({table.partition} = {value:d})" for value in values]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
