"""Aggregates over value counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value_col: str, count_col: str = "count") -> Column:
    """Aggregate (value, count) rows to the most frequent non-null value, breaking ties by the smallest value."""
    return F.expr(
        f"(min(named_struct('rarity', -{count_col}, 'value', {value_col})) FILTER (WHERE {value_col} IS NOT NULL)).value"
    )
