"""Bronze layer: raw lines of landed files, with their source file and ingestion timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.sources.landing import read_file_ids, read_lines
from orderlake.sources.tables import RAW_LINES
from orderlake.sources.warehouse import Warehouse


def to_bronze_rows(lines: DataFrame) -> DataFrame:
    """Convert landed lines to the bronze schema, with the same ingestion timestamp on every row."""
    lineage = {"source_file": F.col("file_path"), "ingestion_ts": F.current_timestamp()}
    return lines.withColumns(lineage).select(RAW_LINES.columns)


def ingest(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Overwrite the bronze table with the non-empty lines from the landing directory, in a single pass."""
    return warehouse.overwrite(
        RAW_LINES, to_bronze_rows(read_lines(warehouse.spark, landing_dir))
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """Return the source files of the bronze lines, using the earliest ingestion time as `modified_at`."""
    by_file = lines.groupBy("file_id", F.col("source_file").alias("file_path"))
    return by_file.agg(F.min("ingestion_ts").alias("modified_at"))


def check_file_ids(df: DataFrame, path: str = "source_file") -> None:
    """Raise if two files share a `file_id`, since their lines would be mixed into the same records."""
    files = df.select("file_id", path).distinct()
    collision = files.groupBy("file_id").count().filter(F.col("count") > 1).first()
    if collision:
        raise IntegrityError(
            f"{collision['count']} landed files have the file_id {collision['file_id']}."
        )


def check_ingested_file_ids(lines: DataFrame, landing_dir: str) -> None:
    """Run `check_file_ids` for newly ingested lines, scanning them only if two landed files share an id."""
    try:
        check_file_ids(read_file_ids(lines.sparkSession, landing_dir), "file_path")
    except IntegrityError:
        # A collision with a file that produced no lines is harmless, so recheck against the ingested lines.
        check_file_ids(lines)
