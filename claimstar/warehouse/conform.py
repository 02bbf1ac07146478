"""Conform raw string rows into facts with natural dimension keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions.dates import (
    any_day,
    parse_date_with_format,
    iso_day,
    infer_date_format,
)
from claimstar.functions.values import (
    MISSING_TOKENS,
    UNKNOWN,
    UNKNOWN_LABEL,
    amount,
    known,
    sql_literals,
    present,
)
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.sources.extracts import union_extracts
from claimstar.warehouse.model import (
    DATE,
    LINEAGE,
    MEASURES,
    ROLES,
    SOURCE_COLUMNS,
    TEXTS,
    Dimension,
    Role,
)


class ParsingRules(NamedTuple):
    """Parsing options for a load: the tokens to treat as null and the date parser."""

    missing: Sequence[str]
    day: Callable[[str], Column]


LENIENT = ParsingRules(MISSING_TOKENS, iso_day)
STRICT = ParsingRules(("",), any_day)

# Requires the format columns added by with_inferred_date_formats.
INFER_DATES = ParsingRules(
    MISSING_TOKENS, lambda column: parse_date_with_format(column, f"{column}_spelling")
)


def unknown_key_exprs(dimension: Dimension) -> list[str]:
    """Return SQL literals for the natural key of a dimension's unknown member."""
    return [
        f"DATE '{value}'" if dimension is DATE else sql_literals([value])
        for value in dimension.unknown_key.values()
    ]


def is_unknown_expr(dimension: Dimension, columns: Sequence[str] | None = None) -> str:
    """Return the SQL predicate for :func:`is_unknown`."""
    pairs = zip(columns or dimension.keys, unknown_key_exprs(dimension))
    return " AND ".join(f"{column} = {value}" for column, value in pairs)


def is_unknown(dimension: Dimension, columns: Sequence[str] | None = None) -> Column:
    """Check whether ``columns`` (by default the dimension's key columns) match the unknown member's key."""
    return F.expr(is_unknown_expr(dimension, columns))


def natural_key_values(role: Role, rules: ParsingRules = LENIENT) -> dict[str, Column]:
    """Parse a role's natural key columns from their sources. Missing or unparseable values become null."""
    if role.dimension is DATE:
        return {column: rules.day(source) for column, source in role.sources.items()}
    return {
        column: present(source, rules.missing)
        for column, source in role.sources.items()
    }


def conform(
    df: DataFrame, rules: ParsingRules = LENIENT, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one fact per row, with typed natural keys, labels, measures, lineage and the columns in ``keep``.

    A key with any null part maps to the unknown member. Columns absent from the input are treated as null.
    """
    expected_types = {**dict.fromkeys(SOURCE_COLUMNS, "string"), **LINEAGE}
    input_columns = {name.lower() for name in df.columns}
    aligned_df = df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in expected_types.items()
            if name not in input_columns
        ),
    )

    values = {
        column: value
        for role in ROLES
        for column, value in natural_key_values(role, rules).items()
    }
    values |= {
        role.dimension.label: present(role.label_source, rules.missing)
        for role in ROLES
        if role.label_source
    }
    values |= {column: amount(source) for column, source in MEASURES.items()}
    values |= {
        column: present(source, rules.missing) for column, source in TEXTS.items()
    }

    member_exprs = [
        expression for role in ROLES for expression in _member_or_unknown_exprs(role)
    ]
    lineage_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in LINEAGE.items()
    ]
    return aligned_df.withColumns(values).selectExpr(
        *member_exprs, *MEASURES, *TEXTS, *lineage_exprs, *keep
    )


def _member_or_unknown_exprs(role: Role) -> list[str]:
    pairs = list(zip(role.columns, unknown_key_exprs(role.dimension)))
    if len(pairs) == 1:
        key_exprs = [
            f"coalesce({column}, {unknown}) AS {column}" for column, unknown in pairs
        ]
    else:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in role.columns)
        key_exprs = [
            f"IF({all_not_null}, {column}, {unknown}) AS {column}"
            for column, unknown in pairs
        ]
    label_exprs = [
        f"IF({role.columns[0]} != '{UNKNOWN}', {name}, '{UNKNOWN_LABEL}') AS {name}"
        for name in role.dimension.labels
    ]
    return key_exprs + label_exprs


def select_source_rows(
    extracts: Mapping[str, DataFrame], aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Union the extracts, selecting the load's source columns, lineage and ``received_at``."""
    columns = ["row_id", "received_at", "numesini", *SOURCE_COLUMNS]
    unioned = union_extracts(
        extracts, columns, {"sinistre": "numesini", **(aliases or {})}
    )
    with_lineage = unioned.withColumns(
        {"received_on": F.to_date("received_at"), "claim": known("numesini")}
    ).drop("numesini")
    return with_lineage.withColumnsRenamed(
        {"source_table": "source", "row_id": "row_no"}
    )


def with_inferred_date_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_spelling`` for each date column, holding the format inferred from its first value per ``source``.

    The first value is the non-missing one with the lowest ``row_no``. If it is not a date, the format
    is null and each value is parsed independently.
    """
    min_row_exprs = [
        F.min(F.when(present(name).isNotNull(), F.col("row_no"))).alias(f"{name}_row")
        for name in columns
    ]
    first_rows = df.groupBy("source").agg(*min_row_exprs)
    row_keys = first_rows.withColumn(
        "row_no",
        F.explode(F.array_distinct(F.array(*(f"{name}_row" for name in columns)))),
    )
    format_exprs = [
        F.max(
            F.when(F.col("row_no") == F.col(f"{name}_row"), infer_date_format(name))
        ).alias(f"{name}_spelling")
        for name in columns
    ]
    formats = (
        df.join(materialize_if_large(row_keys, "first-dates"), ["source", "row_no"])
        .groupBy("source")
        .agg(*format_exprs)
    )
    return skew_join(df, materialize_if_large(formats, "date-spellings"), ["source"])
