"""The value parsing and normalization rules in DuckDB's SQL dialect.

Most job modules have a companion ``*_sql`` module with a single-node SQL reference implementation,
built from these helpers. The tests run both and compare the results; no job depends on that SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from claimstar.functions.dates import MIN_DATE, MAX_DATE, UNKNOWN_DATE
from claimstar.functions.text import ACCENTED, FOLDED
from claimstar.functions.values import MISSING_TOKENS, PLACEHOLDERS
from claimstar.sources.layouts import EXTRACT_COLUMNS

# Maps each date format name to its regex and strptime format.
DATE_FORMATS = {
    "YYYY-MM-DD": (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "padded YYYY-MM-DD": (r" *\d{4}-\d\d?-\d\d? *", "%Y-%m-%d"),
    "YYYY-MM-DD hh:mm:ss": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    "YYYYMMDD": (r"\d{8}", "%Y%m%d"),
    "YYYY-MM": (r"\d{4}-\d\d", "%Y-%m"),
    "MM/DD/YYYY": (r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
    "DD/MM/YYYY": (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
}

ALL_EXTRACTS = "({})".format(
    " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS source_table, * FROM {name}" for name in EXTRACT_COLUMNS
    )
)


def present(text: str) -> str:
    return f"(CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END)"


def not_empty(text: str) -> str:
    return f"nullif({text}, '')"


def known(text: str) -> str:
    return f"(CASE WHEN {text} NOT IN {MISSING_TOKENS + PLACEHOLDERS} THEN {text} END)"


def amount(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(trim({text}) AS DECIMAL(18, 2)) END)"


def parse_date_as(text: str, format_name: str) -> str:
    pattern, strptime_format = DATE_FORMATS[format_name]
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime(trim({text}), '{strptime_format}')::DATE END)"


def in_range(value: str) -> str:
    return f"(CASE WHEN {value} BETWEEN DATE '{MIN_DATE}' AND DATE '{MAX_DATE}' THEN {value} END)"


def day(text: str) -> str:
    return in_range(parse_date_as(text, "YYYY-MM-DD"))


def known_date(text: str) -> str:
    return f"nullif({day(text)}, DATE '{UNKNOWN_DATE}')"


def any_day(text: str) -> str:
    return in_range(
        f"coalesce({', '.join(parse_date_as(text, format_name) for format_name in DATE_FORMATS)})"
    )


def fold_accents(text: str) -> str:
    return f"translate({text}, '{ACCENTED}', '{FOLDED}')"


def converted_name(text: str) -> str:
    return f"upper(regexp_replace(coalesce({text}, ''), '[^a-zA-Z0-9_]', '', 'g'))"


def loaded_name(text: str) -> str:
    whitespace = r"[\s\v\x1c-\x1f\x85\pZ]+"
    trimmed = (
        f"regexp_replace(coalesce({text}, ''), '^{whitespace}|{whitespace}$', '', 'g')"
    )
    return f"replace(upper(replace({trimmed}, 'ß', 'SS')), ' ', '_')"


def cover_key(claim_column: str) -> str:
    return f"{known(claim_column)} AS claim, {known('codegara')} AS codegara"


def deduplicate(extract: str) -> str:
    return f"(FROM {extract} QUALIFY row_id = min(row_id) OVER (PARTITION BY {', '.join(EXTRACT_COLUMNS[extract])}))"


def select_non_null(select_list: str, table: str) -> str:
    """Return a subquery that selects the given expressions and drops rows where any of them is null."""
    return f"(FROM (SELECT {select_list} FROM {table}) WHERE COLUMNS(*) IS NOT NULL)"


def natural_fact(
    clean_value: Callable[[str], str] = present, parse_date: Callable[[str], str] = day
) -> str:
    """Return SQL that derives a fact's fourteen columns from a raw row, using natural keys for the dimensions."""
    has_insured = f"{clean_value('assure')} IS NOT NULL AND {clean_value('immatriculation_assure')} IS NOT NULL"
    return f"""
        coalesce({parse_date("datesurv")}, DATE '{UNKNOWN_DATE}') AS date_survenance,
        coalesce({parse_date("date_ouverture")}, DATE '{UNKNOWN_DATE}') AS date_ouverture,
        coalesce({parse_date("date_cloture")}, DATE '{UNKNOWN_DATE}') AS date_cloture,
        if({has_insured}, assure, 'UNKNOWN') AS nom_assure,
        if({has_insured}, immatriculation_assure, 'UNK') AS immatriculation,
        coalesce({clean_value("codeinte")}, 'UNKNOWN') AS code_intermediaire,
        coalesce({clean_value("lieusini")}, 'UNKNOWN') AS code_lieusini,
        coalesce({clean_value("numpolice")}, 'UNKNOWN') AS numero_police,
        coalesce({clean_value("codnatsi")}, 'UNKNOWN') AS libelle_canal,
        coalesce({clean_value("codegara")}, 'UNKNOWN') AS code_garantie,
        {amount("mnt_reserve")} AS montant_reserve,
        {amount("mnt_reglement")} AS montant_reglement,
        {clean_value("motif")} AS motif_cloture,
        {clean_value("user_cloture")} AS user_cloture
    """


def first_seen_agent_name(order_by: str) -> str:
    """Return SQL for the agent name taken from the first row with the same agent code."""
    first_seen = f"first_value({present('intermediaire')}) OVER (PARTITION BY codeinte ORDER BY {order_by})"
    return f"if(coalesce({present('codeinte')}, 'UNKNOWN') = 'UNKNOWN', 'UNK', {first_seen}) AS nom_intermediaire"


IS_DROP_FILE = "lower(file_path) LIKE '%.csv' AND file_path NOT LIKE '%/%'"

# The landing files, with the header and data records parsed into lists of fields.
PARSED_FILES = r"""(
    SELECT * EXCLUDE (parsed), coalesce(parsed[1], []) AS header, parsed[2:] AS data
    FROM (
        SELECT *, [
            [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
            FOR line IN regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+')
            IF line != chr(13)
        ] AS parsed
        FROM landing_files
    )
)"""

# Every data record from the drop folder's valid files, with the file's header names.
FOLDER_RECORDS = f"""(
    SELECT file_path, generate_subscripts(data, 1) AS record_no, unnest(data) AS cells,
           [{loaded_name("title")} FOR title IN header] AS names
    FROM {PARSED_FILES}
    WHERE {IS_DROP_FILE} AND list_max([len(record) FOR record IN data]) <= len(header)
)"""


def named_cells(columns: list[str]) -> str:
    """Return SQL that selects each column's leftmost non-missing value from the ``names`` and ``cells`` lists."""
    return ", ".join(
        f"[cells[i] FOR i IN range(1, len(names) + 1) IF names[i] = '{name.upper()}'"
        f" AND {present('cells[i]')} IS NOT NULL][1] AS {name}"
        for name in columns
    )
