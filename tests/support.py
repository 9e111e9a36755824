"""Helpers for building test data and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import BROADCAST_SETTING
from orderlake.sources import datasets
from orderlake.sources.datasets import Dataset

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str | Dataset, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    schema = schema if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_data(data_dir: Path, **dataset_rows: Iterable[tuple | Mapping]) -> str:
    """Write every dataset as Parquet and return the directory. Omitted datasets are written empty."""
    for dataset in datasets.ALL:
        pq.write_table(
            arrow_table(dataset.schema, dataset_rows.get(dataset.name, [])),
            data_dir / f"{dataset.name}.parquet",
        )
    return str(data_dir)


def order(order_key: int, **overrides) -> dict:
    """Build an order row from valid defaults, computing derived columns after applying the overrides."""
    row = {
        "order_key": order_key,
        "order_date": date(2024, 1, 5),
        "city": "Aldwick",
        "country": "NORLAND",
        "vehicle_color": "Red",
        "vehicle_brand": "Vexa",
        "vehicle_model": "T3",
        "transport_mode": "Rail",
        "shipment_date": date(2024, 1, 15),
        "delay_days": 0,
        "rating": 4,
        "max_rating": 5,
        "inventory_verified": True,
        "payment_confirmed": True,
        "record_created_at": utc(2024, 2, 1, 3),
        **overrides,
    }
    row.setdefault(
        "delivery_duration_days", (row["shipment_date"] - row["order_date"]).days
    )
    row.setdefault(
        "is_late_delivery", None if row["delay_days"] is None else row["delay_days"] > 0
    )
    return row


def make_order_text(**overrides: str) -> str:
    """Build a synthetic free-text order record, with optional phrase overrides."""
    phrases = {
        "ordered": "January 5, 2024",
        "place": "new ALDWICK, Norland",
        "vehicle": "a red VEXA T3",
        "checks": "inventory verification and payment confirmation",
        "transport": "dispatch via air cargo",
        "shipped": "January 9, 2024",
        "delay": "3 days",
        "rating": "a rating of 4 out of 5",
        "closing": "final release.",
        **overrides,
    }
    return (
        "On {ordered}, a customer from {place} placed an order for {vehicle}. It cleared {checks} before "
        "{transport}. It departed on {shipped} with a delay of {delay} and got {rating} ahead of {closing}"
    ).format(**phrases)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats come last in the sort key, since they may differ by rounding."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet files in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@contextmanager
def failing(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch a method to raise OSError for arguments matching `when`, and assert that the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if when(*args):
            raise OSError("storage went away")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="went away"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_SETTING: "-1"}


def split_size_settings(split_bytes: int) -> dict[str, str]:
    """Return Spark settings for reading files in input splits of the given size."""
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts row evaluations."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read() -> bool:
        read_count.add(1)
        return True

    return df.filter(F.udf(count_read, "boolean").asNondeterministic()()), read_count
