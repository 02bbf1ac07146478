"""Parse CSV text into arrays, for files whose schema is only known at read time.

Spark's CSV reader needs one schema for all files, and cannot distinguish a missing trailing field from an
empty one. These expressions preserve each record's field count. The dialect is RFC 4180: comma delimiters,
LF or CRLF line endings, quotes escaped by doubling, and no backslash escapes. In addition, a quote is a
literal character in a field that does not start with one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from claimstar.functions.values import (
    MISSING_TOKENS,
    sql_literals,
    present_expr,
    quoted,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows, regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,]*+)'
_FIELD_IN_TEXT = rf"(?:{_QUOTED_FIELD}?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD_IN_TEXT}(?:,{_FIELD_IN_TEXT})*+"


def _strip_bom_expr(text: str) -> str:
    return f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def lines_expr(text: str) -> str:
    """Return SQL that splits file content into lines, dropping the byte-order mark and line feeds."""
    return f"split({_strip_bom_expr(text)}, chr(10))"


def ends_in_quotes_expr(line: str, starts_in_quotes: bool) -> str:
    """Return SQL that checks whether a line ends inside a quoted field, given whether it starts inside one."""
    closed_field = rf'(?:{_QUOTED_FIELD}|(?!"))[^,]*+,'
    text = f"""'"' || {line}""" if starts_in_quotes else line
    return rf"""IF(contains({line}, '"'), ({text}) RLIKE r'^(?:{closed_field})*+"{_QUOTED_CONTENT}\z', {starts_in_quotes})"""


def records_expr(text: str) -> str:
    """Return SQL that splits file content into records, dropping the byte-order mark, line endings and empty lines."""
    return f"regexp_extract_all({_strip_bom_expr(text)}, r'{_RECORD}', 0)"


def header_record_expr(text: str) -> str:
    """Return SQL that extracts the first record from file content, or an empty string if there is none."""
    return f"regexp_extract({_strip_bom_expr(text)}, r'{_RECORD}', 0)"


def fields_expr(record: str) -> str:
    """Return SQL that splits a record into unquoted fields. Empty fields become empty strings."""
    raw_fields = (
        f"""regexp_extract_all(',' || {record}, r',({_QUOTED_FIELD}|[^,]*+)', 1)"""
    )
    unquoted = """IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""IF(contains({record}, '"'), transform({raw_fields}, raw -> {unquoted}), split({record}, ',', -1))"""


def well_quoted_expr(record: str) -> str:
    """Return SQL that checks whether every field that starts with a quote ends with its closing quote."""
    return rf"""(NOT contains({record}, '"') OR {record} RLIKE r'^{_FIELD}(?:,{_FIELD})*+\z')"""


def line_expr(fields: str) -> str:
    """Return SQL that serializes a string array as a newline-terminated record. Nulls are written as empty fields."""
    escaped_field = r"""IF(cell RLIKE r'[",\r\n]', '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))"""
    # Quote a record with a single empty field; otherwise it would be skipped as an empty line on read.
    return f"""coalesce(nullif(array_join(transform({fields}, cell -> {escaped_field}), ','), ''), '""') || chr(10)"""


def resolve_column_names_expr(
    header: str, candidate_names: Iterable[Sequence[str]]
) -> str:
    """Return SQL that resolves each requested column to its first candidate name found in the header, or null.

    Falls back to a case-insensitive match only if no candidate matches exactly.
    """
    candidate_arrays = ", ".join(
        f"array({sql_literals(names)})" for names in candidate_names
    )
    case_insensitive_matches = (
        f"filter({header}, title -> array_contains(choices, upper(title)))"
    )
    resolved_name = f"coalesce(get(array_intersect(choices, {header}), 0), get({case_insensitive_matches}, 0))"
    return f"transform(array({candidate_arrays}), choices -> {resolved_name})"


def header_positions_expr(header: str, names: str) -> str:
    """Return SQL for the zero-based positions in the ``header`` array of each element of the ``names`` array."""
    positions = f"array_compact(transform({header}, (title, place) -> IF(title = name, place, NULL)))"
    return f"transform({names}, name -> IF(name IS NULL, array(), {positions}))"


def values_expr(
    fields: str, header_positions: str, missing: Sequence[str] = MISSING_TOKENS
) -> str:
    """Return SQL for a record's leftmost non-missing value for each name in :func:`header_positions_expr`."""
    single_value = present_expr(f"get({fields}, get(positions, 0))", missing)
    non_missing = f"array_compact(transform(positions, place -> {present_expr(f'get({fields}, place)', missing)}))"
    return f"transform({header_positions}, positions -> IF(size(positions) > 1, get({non_missing}, 0), {single_value}))"


def as_columns(values: str, names: Iterable[str]) -> list[str]:
    """Return SQL expressions that select the elements of an array as named columns."""
    return [
        f"get({values}, {index}) AS {quoted(name)}" for index, name in enumerate(names)
    ]
