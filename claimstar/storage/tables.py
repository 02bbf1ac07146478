"""Parquet tables with atomic multi-table commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimstar.operators.lookup import skew_join
from claimstar.session import run_concurrently
from claimstar.storage import commits, paths
from claimstar.storage.scratch import new_scratch_location, write_with_metrics

# Compact a table's small folders once there are more than this many, to limit how many a reader must open.
MAX_UNMERGED_FOLDERS = 16
SMALL_FOLDER_ROWS = 1_000_000

STREAM_BATCH_PREFIX = "stream batch "

_FILE = "substring_index(_metadata.file_path, '/', -2) AS file"


class TableSet:
    """A snapshot of the tables at a location as of the latest commit, plus this instance's own writes.

    Writes become visible to other readers only after :meth:`commit`. To roll them back, discard the instance.
    If ``location`` is omitted, new tables are created in the scratch folder.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_location(spark, "tables")
        self._version, record = commits.latest(spark, self.location)
        self.batches: list[str] = record.get("batches", [])
        self._tables: dict[str, dict] = record.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def folders(self, table: str) -> dict[str, int]:
        """Return a mapping of a table's data folder names to their row counts, oldest first.

        If only some of a folder's files are still in use, they are listed individually.
        """
        return dict(self._tables[table]["folders"]) if table in self else {}

    def row_count(self, table: str) -> int:
        """Return a table's row count from metadata, without scanning it."""
        return sum(self.folders(table).values())

    def read(self, table: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        if table not in self:
            raise LookupError(f"no table {table} has been committed at {self.location}")
        names = self.folders(table) if folders is None else folders
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not names:
            return (
                self.spark.range(1)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{table}/{name}" for name in names)
        )

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name, with ``/`` replaced by ``_``."""
        for table in self:
            self.read(table).createOrReplaceTempView(table.replace("/", "_"))

    def append(
        self, table: str, rows: DataFrame, **aggregates: Column
    ) -> dict[str, int]:
        """Append rows to a table. Returns the row count as ``rows``, along with the requested ``aggregates``."""
        folder = f"{self._version + 1:06d}-{uuid.uuid4().hex[:12]}"
        metrics = write_with_metrics(
            rows,
            f"{self.location}/{table}/{folder}",
            {"rows": F.count("*"), **aggregates},
        )
        folders = self.folders(table) | (
            {folder: metrics["rows"]} if metrics["rows"] else {}
        )
        self._tables[table] = {"schema": rows.schema.jsonValue(), "folders": folders}
        return metrics

    def append_all(self, rows: Mapping[str, DataFrame]) -> dict[str, int]:
        """Append to multiple tables concurrently. Returns the number of rows appended to each."""
        return dict(
            run_concurrently(
                self.spark,
                lambda table: (table, self.append(table, rows[table])["rows"]),
                rows,
            )
        )

    def replace(
        self, table: str, rows: DataFrame, folders: Collection[str] | None = None
    ) -> int:
        """Replace a table, or only the given folders, with ``rows``. Returns the number of rows written."""
        superseded = list(self.folders(table) if folders is None else folders)
        rows_written = self.append(table, rows)["rows"]
        for folder in superseded:
            del self._tables[table]["folders"][folder]
        return rows_written

    def update(
        self, table: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to all rows of the files containing any of the ``keys``. No other files are rewritten."""
        if not self.row_count(table):
            return
        matched_df = skew_join(
            self.read(table).selectExpr(*keys.columns, _FILE),
            keys,
            keys.columns,
            "left_semi",
        )
        if not (
            files := sorted(
                row.file for row in matched_df.select("file").distinct().collect()
            )
        ):
            return
        if (
            folders_to_expand := {file.partition("/")[0] for file in files}
            & self.folders(table).keys()
        ):
            other_entries = {
                name: count
                for name, count in self.folders(table).items()
                if name not in folders_to_expand
            }
            counts_by_file = (
                self.read(table, folders_to_expand)
                .groupBy(F.expr(_FILE))
                .count()
                .collect()
            )
            self._tables[table]["folders"] = other_entries | dict(
                sorted(counts_by_file)
            )
        affected_df = self.read(table, files)
        self.replace(table, transform(affected_df).select(affected_df.columns), files)

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the rows that match any of the ``keys``."""
        self.update(
            table, keys, lambda df: skew_join(df, keys, keys.columns, "left_anti")
        )

    def merge_small_folders(self) -> None:
        """Compact the folders left by many small batches. Each call rewrites a bounded number of rows."""
        for table in self:
            small_folders = [
                name
                for name, count in self.folders(table).items()
                if count < SMALL_FOLDER_ROWS and "/" not in name
            ]
            if len(small_folders) > MAX_UNMERGED_FOLDERS:
                self.replace(
                    table,
                    self.read(table, small_folders).hint("rebalance"),
                    small_folders,
                )

    def unused_folders(self) -> list[str]:
        """List the data folders that were replaced or never committed. They are safe to delete while no job is running."""
        in_use = {
            (table, name.partition("/")[0])
            for table in self
            for name in self.folders(table)
        }
        return [
            f"{self.location}/{table}/{name}"
            for table in self
            for name in paths.list_names(self.spark, f"{self.location}/{table}")
            if (table, name) not in in_use
        ]

    def commit(self, batch: str | None = None) -> None:
        """Atomically commit all pending writes and mark ``batch`` as complete.

        Only a stream's latest micro-batch is tracked, since Spark never replays earlier ones.
        """
        batches = self.batches if batch is None else [*self.batches, batch]
        if batch and batch.startswith(STREAM_BATCH_PREFIX):
            batches = [
                name
                for name in batches
                if name == batch or not name.startswith(STREAM_BATCH_PREFIX)
            ]
        commits.add(
            self.spark,
            self.location,
            self._version + 1,
            {"batches": batches, "tables": self._tables},
        )
        self._version, self.batches = self._version + 1, batches

    def publish(self, rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables in a single commit and return the committed tables."""
        run_concurrently(
            self.spark, lambda table: self.replace(table, rows[table]), rows
        )
        self.commit()
        return {table: self.read(table) for table in rows}


class KeyedTable:
    """A table with one current row per key: the row with the highest ``precedence``.

    Changes are appended as deltas and merged on read. A folder is compacted only once the newer folders have at
    least as many rows in total, so small batches are compacted together without rewriting the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        name: str,
        keys: Sequence[str],
        precedence: Column,
    ):
        self.spark = spark
        self.location = location or new_scratch_location(spark, name)
        self.name = name
        self.keys = list(keys)
        self.precedence = precedence

    def merge(self, changes_df: DataFrame, batch: str | None = None) -> bool:
        """Upsert rows by key. Returns False without writing anything if the batch was already merged."""
        tables = TableSet(self.spark, self.location)
        if batch in tables.batches:
            return False
        folders = list(tables.folders(self.name))
        row_counts = list(tables.folders(self.name).values())
        to_compact = next(
            (
                folders[i:]
                for i, count in enumerate(row_counts)
                if count <= sum(row_counts[i + 1 :])
            ),
            [],
        )
        if to_compact and (
            to_compact == folders or len(folders) > MAX_UNMERGED_FOLDERS
        ):
            tables.replace(
                self.name,
                self._current(
                    tables.read(self.name, to_compact).unionByName(changes_df)
                ),
                to_compact,
            )
        else:
            tables.append(self.name, self._current(changes_df))
        tables.commit(batch)
        return True

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        tables = TableSet(self.spark, self.location)
        df = tables.read(self.name)
        return self._current(df) if len(tables.folders(self.name)) > 1 else df

    def _current(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in rows.columns if name not in self.keys))
        deduplicated_df = rows.groupBy(*self.keys).agg(
            F.max_by(values, self.precedence).alias("winner")
        )
        return deduplicated_df.select(*self.keys, "winner.*")
