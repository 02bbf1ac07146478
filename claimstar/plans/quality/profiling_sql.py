"""DuckDB reference queries for the profiling jobs."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    any_day,
    day,
    in_range,
    known_date,
    natural_fact,
    present,
    deduplicate,
)
from claimstar.sources.layouts import EXTRACT_COLUMNS

_COLUMNS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, unnest({columns}) AS column_name"
    for name, columns in EXTRACT_COLUMNS.items()
)

_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, unnest({columns}) AS column_name,"
    f" unnest([{', '.join(columns)}]) AS cell FROM {name}"
    for name, columns in EXTRACT_COLUMNS.items()
)

EXTRACT_COLUMN_PROFILE_SQL = f"""
WITH counted AS (SELECT *, {present("cell")} IS NOT NULL AS is_value, count(*) AS n FROM ({_CELLS}) GROUP BY ALL)
SELECT source_table, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (cell IS NOT NULL AND NOT is_value), 0)::BIGINT AS token_count,
       count(*) FILTER (is_value) AS distinct_count,
       coalesce(max(length(cell)) FILTER (is_value), 0)::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (is_value) AS top_value,
       coalesce(max(n) FILTER (is_value), 0) AS top_count
FROM ({_COLUMNS}) LEFT JOIN counted USING (source_table, column_name) GROUP BY ALL
"""

_UNPIVOT_DATE_COLUMNS = "UNPIVOT (raw_text FOR column_name IN (datesurv, date_ouverture, date_cloture, date_reouverture))"
_DATE_TEXTS = f"(SELECT source_table, row_id, column_name, raw_text FROM {ALL_EXTRACTS} {_UNPIVOT_DATE_COLUMNS})"

DATE_RULE_COMPARISON_SQL = f"""
SELECT source_table, column_name, raw_text, count(*) AS occurrences, {day("raw_text")} AS lenient_date,
       {any_day("raw_text")} AS strict_date
FROM {_DATE_TEXTS} WHERE raw_text != '' GROUP BY source_table, column_name, raw_text
"""

_DATE_FORMATS = r"""
SELECT padding || days || times AS date_format, (padding, day_place, time_place) AS preference,
       replace(replace(replace(replace(replace(days || times, 'YYYY', '%Y'), 'MM', '%m'), 'DD', '%d'),
           'hh:mm', '%H:%M'), 'ss', '%S') AS layout,
       if(padding = '', '', ' *') AS spaces,
       spaces || regexp_replace(replace(replace(days, '.', '\.'), 'YYYY', '\d{4}'), 'MM|DD',
           if(len(days) = 10, '[0-9]{1,2}', '[0-9]{2}'), 'g')
           || regexp_replace(times, 'hh|mm|ss', '[0-9]{2}', 'g') || spaces AS shape
FROM unnest(['', 'padded ']) AS _(padding),
     unnest(string_split('YYYY-MM-DD YYYY/MM/DD YYYY.MM.DD YYYYMMDD MM-DD-YYYY MM/DD/YYYY MM.DD.YYYY MMDDYYYY '
         || 'DD-MM-YYYY DD/MM/YYYY DD.MM.YYYY DDMMYYYY YYYY-MM', ' ')) WITH ORDINALITY AS d(days, day_place),
     unnest(['', ' hh:mm', ' hh:mm:ss', 'Thh:mm', 'Thh:mm:ss']) WITH ORDINALITY AS t(times, time_place)
WHERE times = '' OR days LIKE '%DD%'
"""
_PARSE_DATE_EXPR = "if(regexp_full_match(raw_text, shape), CASE layout {} END, NULL)".format(
    " ".join(
        f"WHEN '{separator.join(date_parts)}{time_format}' THEN try_strptime(trim(raw_text), '{separator.join(date_parts)}{time_format}')::DATE"
        for date_parts in (
            ["%Y", "%m", "%d"],
            ["%m", "%d", "%Y"],
            ["%d", "%m", "%Y"],
            ["%Y", "%m"],
        )
        for separator in ("-", "/", ".", "")
        for time_format in ("", " %H:%M", " %H:%M:%S", "T%H:%M", "T%H:%M:%S")
    )
)


def _infer_dates_sql(relation: str, source_column: str) -> str:
    return f"""
    WITH texts AS (FROM {relation} WHERE {present("raw_text")} IS NOT NULL), guesses AS (
        SELECT {source_column}, column_name, date_format, layout, shape
        FROM (FROM texts QUALIFY row_id = min(row_id) OVER (PARTITION BY {source_column}, column_name)), ({_DATE_FORMATS})
        WHERE {_PARSE_DATE_EXPR} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {source_column}, column_name ORDER BY {in_range(_PARSE_DATE_EXPR)} IS NULL, preference
        ) = 1
    )
    SELECT texts.*, date_format, if(date_format IS NULL, {any_day("raw_text")}, {in_range(_PARSE_DATE_EXPR)}) AS parsed_date
    FROM texts LEFT JOIN guesses USING ({source_column}, column_name)
    """


DATE_FORMAT_GUESSING_SQL = _infer_dates_sql(_DATE_TEXTS, "source_table")
BRANCH_DATE_GUESSING_SQL = _infer_dates_sql(
    f"(SELECT load_name, row_id, column_name, raw_text FROM branch_dates {_UNPIVOT_DATE_COLUMNS})",
    "load_name",
)

LOAD_AUDIT_COUNTS_SQL = f"""
SELECT source_table, date_trunc('month', received_at)::DATE AS received_month, count(*) AS rows_read,
       count(*) FILTER (date_survenance = DATE '1900-01-01') AS unknown_survenance,
       count(*) FILTER (date_ouverture = DATE '1900-01-01') AS unknown_ouverture,
       count(*) FILTER (date_cloture = DATE '1900-01-01') AS unknown_cloture,
       count(*) FILTER (nom_assure = 'UNKNOWN' AND immatriculation = 'UNK') AS unknown_assure,
       count(*) FILTER (code_intermediaire = 'UNKNOWN') AS unknown_intermediaire,
       count(*) FILTER (code_lieusini = 'UNKNOWN') AS unknown_lieu,
       count(*) FILTER (numero_police = 'UNKNOWN') AS unknown_police,
       count(*) FILTER (libelle_canal = 'UNKNOWN') AS unknown_canal,
       count(*) FILTER (code_garantie = 'UNKNOWN') AS unknown_garantie,
       count(*) FILTER (montant_reserve IS NULL) AS null_reserve,
       count(*) FILTER (montant_reglement IS NULL) AS null_reglement
FROM (SELECT source_table, received_at, {natural_fact()} FROM {ALL_EXTRACTS}) GROUP BY ALL
"""

_EVENTS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, received_at, {known_date(column)} AS event_day FROM {deduplicate(name)}"
    for name, column in {
        "claim_openings": "date_dernier_acte",
        "claim_payments": "datesais",
        "claim_closures": "date_cloture",
        "claim_reopenings": "date_reouverture",
    }.items()
)

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT source_table, date_trunc('month', event_day)::DATE AS event_month, count(*) AS row_count,
       count(*) FILTER (late <= 7) AS within_7, count(*) FILTER (late <= 30) AS within_30,
       count(*) FILTER (late <= 90) AS within_90, max(late)::INT AS max_lag, avg(late) AS mean_lag
FROM (SELECT *, received_at::DATE - event_day AS late FROM ({_EVENTS}) WHERE event_day IS NOT NULL) GROUP BY ALL
"""
