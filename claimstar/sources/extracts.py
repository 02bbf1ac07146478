"""Read the input tables and union extracts with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from claimstar.functions.values import known, sql_literals, quoted
from claimstar.sources.layouts import EXTRACT_COLUMNS, SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table_name>.parquet`` (a file or a folder)."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_extracts(
    spark: SparkSession, data_dir: str, names: Iterable[str] = EXTRACT_COLUMNS
) -> dict[str, DataFrame]:
    """Read the named extracts, all four by default."""
    return {name: read_table(spark, data_dir, name) for name in names}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping first-seen column order and filling missing columns with null."""
    return reduce(
        lambda left_df, right_df: left_df.unionByName(
            right_df, allowMissingColumns=True
        ),
        dfs,
    )


def union_extracts(
    extracts: Mapping[str, DataFrame],
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the given columns of several extracts, adding each extract's name as ``source_table``.

    If an extract lacks a column, fall back to one that ``aliases`` maps to it, or else to null.
    """

    def project_extract(name: str, extract_df: DataFrame) -> DataFrame:
        source_columns = {column: quoted(column) for column in extract_df.columns}
        resolved_columns = {
            canonical: source_columns[alias]
            for alias, canonical in (aliases or {}).items()
            if alias in source_columns
        } | source_columns
        select_exprs = [
            f"{resolved_columns.get(column, 'CAST(NULL AS STRING)')} AS {quoted(column)}"
            for column in columns
        ]
        return extract_df.selectExpr(
            f"{sql_literals([name])} AS source_table", *select_exprs
        )

    return reduce(
        DataFrame.union,
        (project_extract(name, extract_df) for name, extract_df in extracts.items()),
    )


def claim_key_column(extract_df: DataFrame) -> Column:
    """Return the known claim number, from whichever column the extract stores it in."""
    return known("numesini" if "numesini" in extract_df.columns else "sinistre")


def cover_key_columns(extract_df: DataFrame) -> dict[str, Column]:
    """Return the composite key of a cover: the known ``claim`` and the known cover code ``codegara``."""
    return {"claim": claim_key_column(extract_df), "codegara": known("codegara")}


def select_non_null(
    df: DataFrame, required: Mapping[str, Column], *extra_columns: Column | str
) -> DataFrame:
    """Select ``required`` and ``extra_columns``, dropping rows where any ``required`` value is null."""
    selected_df = df.select(
        *(column.alias(name) for name, column in required.items()), *extra_columns
    )
    if not required:
        return selected_df
    # Use a generator to block predicate pushdown through the projection, which would reparse the text for each filter.
    column_list = ", ".join(map(quoted, required))
    return selected_df.selectExpr(
        f"inline(array(struct({column_list})))", f"* EXCEPT ({column_list})"
    ).dropna(subset=list(required))
