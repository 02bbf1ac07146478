"""Test helpers for comparing results with DuckDB and writing small input tables."""

from __future__ import annotations

import csv
import datetime
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimstar.sources.layouts import EXTRACT_COLUMNS, SCHEMAS
from claimstar.storage.scratch import materialize

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables, empty by default. Missing values are null; extract rows get a default ID and timestamp."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        rows = list(tables.pop(name, []))
        if name in EXTRACT_COLUMNS:
            rows = [
                {"row_id": row_id, "received_at": parse_timestamp("2024-06-01"), **row}
                for row_id, row in enumerate(rows, 1)
            ]
        assert {column for row in rows for column in row} <= set(schema.names)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet",
            row_group_size=100,
        )
    assert not tables
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(sql, data_dir))


def collect_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a sorted list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as :func:`collect_rows`. Floats are excluded from the sort key."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates, within a float tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for got, wanted in zip(collect_rows(actual), collect_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(expected), (len(actual), len(expected))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files under a folder, preserving line endings."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def csv_records(text: str) -> list[list[str]]:
    """Parse CSV text with Python's ``csv`` reader, skipping a leading BOM and blank lines."""
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame materialized to storage, so that Spark has size statistics as it does for real input."""
    return materialize(spark.createDataFrame(list(rows), schema), "test-rows")


def create_raw_df(
    spark: SparkSession, rows: Sequence[Mapping[str, str | None]]
) -> DataFrame:
    """Create a DataFrame with a sequential ``row_no`` and a string column for every key found in the rows."""
    columns = list(dict.fromkeys(name for row in rows for name in row))
    schema = ", ".join(["row_no bigint", *(f"{name} string" for name in columns)])
    return create_df(
        spark,
        schema,
        ((row_no, *map(row.get, columns)) for row_no, row in enumerate(rows, 1)),
    )
