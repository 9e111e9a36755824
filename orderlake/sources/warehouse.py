"""Read and write warehouse tables."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import LayoutError
from orderlake.sources import filesystem
from orderlake.sources.catalog import PLAIN_FORMATS, Catalog
from orderlake.sources.journal import Journal
from orderlake.sources.scratch import create_removable_folder
from orderlake.sources.tables import Table

ROOT_SETTING = "spark.orderlake.warehouse.root"
FORMAT_SETTING = "spark.orderlake.warehouse.format"
CATALOG_SETTING = "spark.orderlake.warehouse.catalog"

# A job commit publishes all committed task output under its attempt ID, which defaults to 0.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
# Overwrites alternate between two directories per table.
_FOLDER_SUFFIXES = ("", "-b")


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under one root directory and registered in the catalog as `layer.table`.

    Writes point the table's catalog entry at this warehouse. Reads are path-based, so they also work
    in a new session whose catalog lacks the entry. Each table supports a single writer at a time.
    """

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    catalog: str | None = None
    # Cleanup callbacks for the partition directories created by this instance, keyed by path.
    _removers: dict[str, Callable[[], object]] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession, catalog: str | None = None) -> Warehouse:
        """Create an empty temporary warehouse in shared storage, deleted when the application exits."""
        return cls(
            spark, create_removable_folder(spark, "warehouse")[0], catalog=catalog
        )

    @classmethod
    def of_session(cls, spark: SparkSession) -> Warehouse:
        """Return the warehouse configured for the session, or a temporary one if no root is set."""
        return cls(
            spark,
            spark.conf.get(ROOT_SETTING, None) or cls.scratch(spark).root,
            spark.conf.get(FORMAT_SETTING, "parquet"),
            spark.conf.get(CATALOG_SETTING, None),
        )

    def path(self, *parts: str | int) -> str:
        """Build an absolute path under the warehouse root."""
        return "/".join([self._absolute_root, *map(str, parts)])

    def folder(self, table: Table) -> str:
        """Return the directory of the table's current version."""
        return self._folder(table, self._versions(table).last_number())

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified name for use in SQL."""
        return self._catalog.qualified(table.name)

    def journal(self, job: str) -> Journal:
        """Return a job's progress journal, stored alongside the tables it tracks."""
        return Journal(self.spark, self.path("journals", job))

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return filesystem.exists(self.spark, self.folder(table))

    def as_stored(self, table: Table) -> Table:
        """Return an existing table's definition, with its schema and partitioning inferred from storage."""
        if self.compactions(table).numbers():
            history_df = self.spark.read.load(
                self.folder(table.history), self.table_format
            ).drop(table.history.partition)
            return Table(table.name, _schema_ddl(history_df), history_df.columns[-1])
        stored_df = self.spark.read.load(self.folder(table), self.table_format)
        return Table(table.name, _schema_ddl(stored_df), self.stored_partition(table))

    def stored_partition(self, table: Table) -> str | None:
        """Infer the partition column from the directory layout, or return the declared one if there is no data."""
        names = (
            filesystem.list_child_names(self.spark, self.folder(table))
            if self.keeps_plain_files
            else ()
        )
        entry = next((name for name in names if not name.startswith(("_", "."))), None)
        if entry is None:
            return table.partition
        return entry.split("=")[0] if "=" in entry else None

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. Returns an empty DataFrame if it was never written."""
        part_dfs = self.parts(table).values()
        return reduce(
            lambda recent_df, history_df: recent_df.unionByName(
                history_df.drop(table.history.partition)
            ),
            part_dfs,
        )

    def parts(self, table: Table) -> dict[Table, DataFrame]:
        """Return a DataFrame per physical table: the table itself and, once compacted, its history table."""
        if not (cutoffs := self.compactions(table).numbers()):
            return {table: self._load(table)}
        table = table if table.partition else self.as_stored(table)
        return {
            part: self._load(part).filter(condition)
            for part, condition in _valid_row_filters(table, cutoffs).items()
        }

    def read_partition(self, table: Table, value: int) -> DataFrame:
        """Read one partition's data columns without listing other partitions. Empty if it was never written."""
        if not self.keeps_plain_files or self._is_compacted(table, value):
            return (
                self.read(table)
                .filter(F.col(table.partition) == value)
                .select(table.data_columns)
            )
        return self._load(table, f"{table.partition}={value:d}").select(
            table.data_columns
        )

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table and return its new contents.

        `df`, which may read from the table itself, is written to the inactive directory. Reads and the catalog
        entry switch over only after the write completes. The previous version is kept until the next overwrite.
        """
        if not self.keeps_plain_files:
            self._catalog.create_schema(table.layer)
            self._writer(table, df).saveAsTable(
                self.sql_name(table), mode="overwrite", path=self.folder(table)
            )
            return self.spark.table(self.sql_name(table))

        versions = self._versions(table)
        table_exists = self.exists(table)
        current_version = versions.last_number()
        if current_version and f"{current_version}-published" not in versions:
            # The last switchover was interrupted, so the catalog may still point at the directory written next.
            self.publish(table)
        new_version = current_version + table_exists
        folder = self._folder(table, new_version)
        self._writer(table, df).save(
            folder, mode="overwrite", partitionOverwriteMode="static"
        )
        if table_exists:
            versions.record(new_version)
        self._catalog.point(table, folder, self.table_format, rescan=True)
        if table_exists:
            versions.record(f"{new_version}-published")
        return self.spark.table(self.sql_name(table))

    def append(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Append `df` to the table without committing leftover output from a killed write.

        Pass the affected `partitions` to skip partition discovery on the table's directory.
        """
        catalog_table = self._declare(table)
        cutoff = max(self.compactions(table).numbers(), default=None)
        if cutoff is not None and (
            partitions is None or any(value < cutoff for value in partitions)
        ):
            is_below_cutoff = F.col(table.partition) < cutoff
            self.append(
                table.history,
                df.filter(is_below_cutoff).withColumn(
                    table.history.partition, F.lit(cutoff)
                ),
                [cutoff],
            )
            df = df.filter(~is_below_cutoff)
        self._create_partitions(table, partitions or ())
        self._writer(table, df).save(self.folder(table), mode="append")
        self._catalog.refresh(
            catalog_table, partitions if self.keeps_plain_files else ()
        )

    def replace_partition(self, table: Table, value: int, df: DataFrame) -> None:
        """Idempotently overwrite one partition with `df`.

        Only completed partitions are compacted, so a write to a compacted partition is a replay and is skipped.
        """
        catalog_table = self._declare(table)
        if not self.keeps_plain_files:
            partition_df = df.withColumn(table.partition, F.lit(value)).select(
                table.columns
            )
            partition_df.writeTo(self.sql_name(table)).overwrite(
                F.col(table.partition) == value
            )
        elif not self._is_compacted(table, value):
            # Overwriting the partition directory directly also clears leftover output from a killed write.
            (folder,) = self._create_partitions(table, [value])
            df.select(table.data_columns).write.save(
                folder, self.table_format, "overwrite"
            )
            self._catalog.refresh(catalog_table, [value])

    def replace_partitions(
        self, table: Table, values: Iterable[int], df: DataFrame
    ) -> None:
        """Overwrite the given existing partitions with `df`, truncating any that receive no rows."""
        catalog_table = self._declare(table)
        observation = Observation()
        observed_df = df.observe(
            observation, F.collect_set(table.partition).alias("partitions")
        )
        self._writer(table, observed_df).save(
            self.folder(table), mode="overwrite", partitionOverwriteMode="dynamic"
        )
        for empty_partition in set(values) - set(observation.get["partitions"]):
            self.replace_partition(table, empty_partition, df.limit(0))
        self._catalog.refresh(catalog_table, ())

    def compactions(self, table: Table) -> Journal:
        """Return the journal of cutoffs below which rows are read from the history table. An overwrite resets it."""
        versions = self._versions(table)
        return versions.chapter(f"{versions.last_number()}-compactions")

    def retire_partitions(self, table: Table, cutoff: int) -> list[str]:
        """Redirect reads of partitions below `cutoff` to the history table, which must already contain their rows.

        Deletes the retired directories that this instance created and returns the rest, which are no longer read.
        """
        self.compactions(table).record(cutoff)
        catalog_table = self._declare(table)
        folder = self.folder(table)
        names = [
            name
            for name in filesystem.list_child_names(self.spark, folder)
            if name.startswith(f"{table.partition}=")
        ]
        retired_partitions = {
            value: f"{folder}/{name}"
            for name in names
            if (value := int(name.split("=")[1])) < cutoff
        }
        self._catalog.drop_partitions(catalog_table, retired_partitions)
        orphaned_paths = sorted(
            set(retired_partitions.values()) - self._removers.keys()
        )
        for path in self._removers.keys() & retired_partitions.values():
            self._removers.pop(path)()
        return orphaned_paths

    def publish(self, table: Table) -> None:
        """Register an existing table in a new catalog, using its stored schema and partitioning."""
        self._declare(self.as_stored(table))

    def expose(self, table: Table, parquet_path: str) -> None:
        """Register Parquet files outside the warehouse as an external table, without copying them."""
        self._catalog.point(
            table,
            filesystem.qualify_path(self.spark, parquet_path),
            "parquet",
            rescan=True,
        )

    @property
    def keeps_plain_files(self) -> bool:
        """Whether the table format uses plain files with no transaction log."""
        return self.table_format in PLAIN_FORMATS

    @cached_property
    def _absolute_root(self) -> str:
        return filesystem.qualify_path(self.spark, self.root)

    @cached_property
    def _catalog(self) -> Catalog:
        return Catalog(self.spark, self.catalog, self._absolute_root)

    def _versions(self, table: Table) -> Journal:
        return self.journal(f"versions/{table.name}")

    def _folder(self, table: Table, version: int) -> str:
        return self.path(*table.name.split(".")) + _FOLDER_SUFFIXES[version % 2]

    def _is_compacted(self, table: Table, value: int) -> bool:
        return any(value < cutoff for cutoff in self.compactions(table).numbers())

    def _load(self, table: Table, *subfolder: str) -> DataFrame:
        folder = "/".join([self.folder(table), *subfolder])
        if not filesystem.exists(self.spark, folder):
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.load(
            folder, self.table_format, table.schema if self.keeps_plain_files else None
        )

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = df.select(table.columns).write.format(self.table_format)
        writer = writer.option(_ATTEMPT_OPTION, secrets.randbits(31))
        return writer.partitionBy(table.partition) if table.partition else writer

    def _create_partitions(self, table: Table, values: Iterable[int]) -> list[str]:
        parent = self.folder(table)
        folders = [
            f"{parent}/{table.partition}={value:d}"
            for value in values
            if self.keeps_plain_files
        ]
        for folder in folders:
            if cleanup := filesystem.create_folder(self.spark, folder):
                self._removers[folder] = cleanup
        return folders

    def _declare(self, table: Table) -> Table:
        """Register the table without modifying any files, and return the catalog table backed by its directory.

        A compacted table is registered as a view over its history table and its recent partitions.
        """
        folder = self.folder(table)
        if (stored_partition := self.stored_partition(table)) != table.partition:
            raise LayoutError(
                f"{folder} is partitioned by {stored_partition or 'nothing'}, but this job partitions it by "
                f"{table.partition or 'nothing'}. Loads and streams each need a warehouse of their own."
            )
        if not (cutoffs := self.compactions(table).numbers()):
            self._catalog.point(table, folder, self.table_format, rescan=False)
            return table
        recent_table = replace(table, name=f"{table.name}_recent")
        self._catalog.point(recent_table, folder, self.table_format, rescan=False)
        catalog_tables = recent_table, self._declare(table.history)
        self._catalog.unite(
            table,
            dict(zip(catalog_tables, _valid_row_filters(table, cutoffs).values())),
        )
        return recent_table


def get_partition_values(table: Table, df: DataFrame) -> set[int]:
    """Return the distinct values of the table's partition column in `df`."""
    return {row[0] for row in df.select(table.partition).distinct().collect()}


def _valid_row_filters(table: Table, cutoffs: list[int]) -> dict[Table, str]:
    """Build filters for a table and its history that exclude superseded rows and incomplete compaction output."""
    committed_cutoffs = ", ".join(map(str, cutoffs))
    return {
        table: f"{table.partition} >= {cutoffs[-1]}",
        table.history: f"{table.history.partition} IN ({committed_cutoffs})",
    }


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
