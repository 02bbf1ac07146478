"""Parse dates from strings and derive their calendar attributes."""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable
from itertools import groupby, product
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimstar.functions.values import quoted

# The date range of a nanosecond timestamp. Anything outside it, such as 9999-12-31, is a sentinel.
MIN_DATE = datetime.date(1677, 9, 22)
MAX_DATE = datetime.date(2262, 4, 11)

# The key of the date dimension's unknown member.
UNKNOWN_DATE = datetime.date(1900, 1, 1)

CALENDAR_COLUMNS = ("annee", "trimestre", "mois", "jour", "jour_semaine")


class DateFormat(NamedTuple):
    """A date format: a regex for the whole string, and a SQL template that rewrites it as ISO for Spark's cast."""

    pattern: str
    as_iso: str = "{0}"


ISO = "YYYY-MM-DD"

# In priority order: a slash-separated date is parsed day-first only if it cannot be parsed month-first.
DATE_FORMATS = {
    ISO: DateFormat(r"\d{4}-\d\d?-\d\d?"),
    "padded YYYY-MM-DD": DateFormat(r" *+\d{4}-\d\d?-\d\d? *+"),
    "YYYY-MM-DD hh:mm:ss": DateFormat(
        r"\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    ),
    "YYYY-MM": DateFormat(r"\d{4}-\d\d"),
    "YYYYMMDD": DateFormat(
        r"\d{8}", "concat_ws('-', substr({0}, 1, 4), substr({0}, 5, 2), substr({0}, 7))"
    ),
    "MM/DD/YYYY": DateFormat(
        r"(?:0\d|1[0-2])/\d\d/\d{4}",
        "concat_ws('-', substr({0}, 7), substr({0}, 1, 2), substr({0}, 4, 2))",
    ),
    "DD/MM/YYYY": DateFormat(
        r"\d\d/\d\d/\d{4}",
        "concat_ws('-', substr({0}, 7), substr({0}, 4, 2), substr({0}, 1, 2))",
    ),
}

# Candidates for format inference, in priority order. Each may have a time suffix or surrounding spaces.
_INFERABLE_DATE_FORMATS = (
    *(
        sep.join(order.split())
        for order in ("YYYY MM DD", "MM DD YYYY", "DD MM YYYY")
        for sep in ("-", "/", ".", "")
    ),
    "YYYY-MM",
)
_INFERABLE_TIME_FORMATS = ("", " hh:mm", " hh:mm:ss", "Thh:mm", "Thh:mm:ss")

# Split into adjacent literals, because Spark's variable substitution would otherwise remove the group references.
_YEAR_MONTH_DAY = "'$' '{year}-$' '{month}-$' '{day}'"

_IN_RANGE = f"BETWEEN DATE '{MIN_DATE}' AND DATE '{MAX_DATE}'"


def _matches(text: str, *formats: DateFormat) -> str:
    return rf"{text} RLIKE r'^(?:{'|'.join(fmt.pattern for fmt in formats)})\z'"


def _parse_first_match(branches: Iterable[tuple[str, str]]) -> Column:
    """Parse the date from the first matching (condition, ISO string) pair; return null if it is out of range."""
    parsed = f"try_cast(CASE {' '.join(f'WHEN {condition} THEN {iso}' for condition, iso in branches)} END AS DATE)"
    return F.expr(f"CASE WHEN {parsed} {_IN_RANGE} THEN {parsed} END")


def _parse_iso_date(column: str, *predicates: str) -> Column:
    text = quoted(column)
    parsed = f"try_cast({text} AS DATE)"
    is_valid = " AND ".join(
        f"{parsed} {predicate}" for predicate in (_IN_RANGE, *predicates)
    )
    return F.expr(
        f"CASE WHEN {_matches(text, DATE_FORMATS[ISO])} AND {is_valid} THEN {parsed} END"
    )


def iso_day(column: str) -> Column:
    """Parse a date in strict year-month-day format; return null for anything else."""
    return _parse_iso_date(column)


def known_day(column: str) -> Column:
    """Parse like :func:`iso_day`, but also return null for the :data:`UNKNOWN_DATE` sentinel."""
    return _parse_iso_date(column, f"!= DATE '{UNKNOWN_DATE}'")


def any_day(column: str) -> Column:
    """Parse a date in any of the :data:`DATE_FORMATS`; return null if none matches."""
    text = quoted(column)
    format_groups = groupby(DATE_FORMATS.values(), attrgetter("as_iso"))
    return _parse_first_match(
        (_matches(text, *formats), as_iso.format(text))
        for as_iso, formats in format_groups
    )


def _inferable_formats() -> Iterable[tuple[str, str]]:
    """Yield each candidate format's name and a regex with ``year``, ``month`` and ``day`` capture groups."""
    for padding, date_format, time_format in product(
        ("", " *+"), _INFERABLE_DATE_FORMATS, _INFERABLE_TIME_FORMATS
    ):
        if time_format and "DD" not in date_format:
            continue
        digits = r"\d\d?" if len(date_format) == len(ISO) else r"\d\d"
        regexes = {
            "YYYY": r"(?<year>\d{4})",
            "MM": f"(?<month>{digits})",
            "DD": f"(?<day>{digits})",
            ".": r"\.",
        }
        regexes |= {"hh": r"(?:[01]\d|2[0-3])", "mm": r"[0-5]\d", "ss": r"[0-5]\d"}
        pattern = "".join(
            regexes.get(token, token)
            for token in re.findall("YYYY|MM|DD|hh|mm|ss|.", date_format + time_format)
        )
        empty_day_group = "" if "DD" in date_format else "(?<day>)"
        yield f"{'padded ' if padding else ''}{date_format}{time_format}", padding + pattern + empty_day_group + padding


def _parse_date_expr(text: str, date_format: str) -> str:
    """Return SQL that parses a date with an inferred format. Other formats leave the groups empty and yield null."""
    return f"try_cast(trim(TRAILING '-' FROM regexp_replace({text}, {date_format}.pattern, {_YEAR_MONTH_DAY})) AS DATE)"


def infer_date_format(column: str) -> Column:
    """Return the ``name`` and ``pattern`` of the first format that parses the value, or null if none does.

    The year may come first or last, and month-first is preferred when it yields a valid date. The separator
    may be ``-``, ``/``, ``.`` or absent.
    """
    formats = (
        rf"struct('{name}' AS name, r'(?s)^(?:{regex}|.*)\z' AS pattern)"
        for name, regex in _inferable_formats()
    )
    matching_formats = f"filter(array({', '.join(formats)}), format -> {_parse_date_expr(quoted(column), 'format')} IS NOT NULL)"
    a_in_range, b_in_range = (
        f"int({_parse_date_expr(quoted(column), name)} {_IN_RANGE})" for name in "ab"
    )
    return F.expr(
        f"get(array_sort({matching_formats}, (a, b) -> {b_in_range} - {a_in_range}), 0)"
    )


def parse_date_with_format(column: str, format_column: str) -> Column:
    """Parse a date with the format in ``format_column``, falling back to :func:`any_day` if the format is null."""
    parsed = _parse_date_expr(quoted(column), quoted(format_column))
    valid_date = F.expr(f"CASE WHEN {parsed} {_IN_RANGE} THEN {parsed} END")
    return F.when(F.col(format_column).isNull(), any_day(column)).otherwise(valid_date)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def calendar_attributes(day: str) -> dict[str, Column]:
    """Derive the date dimension's attributes from a date column."""
    return dict(
        zip(
            CALENDAR_COLUMNS,
            (
                func(day)
                for func in (F.year, F.quarter, F.month, F.dayofmonth, iso_weekday)
            ),
        )
    )
