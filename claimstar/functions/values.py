"""Rules for handling missing values and placeholders, and for parsing amounts.

Every rule takes the name of a string column and returns a Column. Rules are built as Spark SQL strings,
which need only one JVM call regardless of the token list's length; the ``*_expr`` variants return that SQL
for use inside larger expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Dummy values that users enter in required fields. They are loaded unchanged but are not valid identifiers.
PLACEHOLDERS = ("UNKNOWN", "UNK", "none", "Null", "-", "0", "0000000000", " ")

# The key and the label of a dimension's unknown member.
UNKNOWN = "UNKNOWN"
UNKNOWN_LABEL = "UNK"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_AMOUNT_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,2})? *+\z"
_ZERO_MANTISSA_PATTERN = r"^[ +-]*+[0.]++[eE]"


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of Spark SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def present_expr(text: str, missing: Sequence[str] = MISSING_TOKENS) -> str:
    """Return SQL for :func:`present`."""
    return f"CASE WHEN {text} NOT IN ({sql_literals(missing)}) THEN {text} END"


def present(column: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace the ``missing`` tokens with null, leaving other values unchanged."""
    return F.expr(present_expr(quoted(column), missing))


def known(column: str) -> Column:
    """Replace missing-value tokens and placeholders with null, leaving other values unchanged."""
    return present(column, MISSING_TOKENS + PLACEHOLDERS)


def known_or_unknown(column: str) -> Column:
    """Replace missing values and placeholders with ``UNKNOWN``, so reports can keep those rows as one group."""
    return F.coalesce(known(column), F.lit(UNKNOWN))


def amount(column: str) -> Column:
    """Parse an amount, rounding half away from zero to two decimals; return null if non-numeric or on overflow."""
    text = quoted(column)
    # Spark's cast rejects a large exponent even when the mantissa is zero.
    zero = f"CASE WHEN {text} RLIKE r'{_ZERO_MANTISSA_PATTERN}' THEN CAST(0 AS {MONEY}) END"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_AMOUNT_PATTERN}' THEN coalesce(try_cast({text} AS {MONEY}), {zero}) END"
    )


def total(amount_column: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount_column).cast(MONEY_TOTAL)


def total_or_zero(amount_column: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount_column), F.lit(0)).cast(MONEY_TOTAL)


def digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of the given columns, so wide rows can be compared without shuffling them.

    The delimiter and the null marker are two distinct bytes that never occur in UTF-8,
    so different rows never produce the same hash input.
    """
    values = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    return F.expr(
        f"unhex(sha2(array_join(array({values}), CAST(x'FF' AS STRING), CAST(x'FE' AS STRING)), 256))"
    )
