"""DuckDB reference queries for the cleansing jobs."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    amount,
    day,
    fold_accents,
    present,
)
from claimstar.sources.layouts import CLOSURES, EXTRACT_COLUMNS
from claimstar.warehouse.model import CHECKED_DATES

_ALL_COLUMNS = dict.fromkeys(
    column for columns in EXTRACT_COLUMNS.values() for column in columns
)

COMBINED_EXTRACTS_SQL = f"""
SELECT source_table, row_id,
       {", ".join(f"{day(name) if name in CHECKED_DATES else present(name)} AS {name}" for name in _ALL_COLUMNS)}
FROM {ALL_EXTRACTS}
"""

EXTRACT_ACCENT_FOLDING_SQL = f"""
SELECT row_id, {", ".join(f"{fold_accents(name)} AS {name}" for name in EXTRACT_COLUMNS[CLOSURES])} FROM claim_closures
"""

EXTRACT_DEDUPLICATE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, min(row_id) AS row_id, count(*) - 1 AS repeats,
           min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
    FROM {name} GROUP BY {", ".join(columns)}
    """ for name, columns in EXTRACT_COLUMNS.items())

INVALID_VALUE_QUARANTINE_SQL = f"""
WITH raw AS {ALL_EXTRACTS}
SELECT source_table, row_id, column_name, raw_text, 'bad_date' AS reason
FROM raw UNPIVOT (raw_text FOR column_name IN (datesurv, date_ouverture, date_cloture, date_reouverture))
WHERE {present("raw_text")} IS NOT NULL AND {day("raw_text")} IS NULL
UNION ALL
SELECT source_table, row_id, column_name, raw_text, 'bad_amount'
FROM raw UNPIVOT (raw_text FOR column_name IN (mnt_reserve, mnt_reglement))
WHERE {present("raw_text")} IS NOT NULL AND {amount("raw_text")} IS NULL
UNION ALL
SELECT source_table, row_id, if({present("assure")} IS NULL, 'assure', 'immatriculation_assure'),
       if({present("assure")} IS NULL, assure, immatriculation_assure), 'half_key'
FROM raw
WHERE source_table != 'claim_payments'
  AND ({present("assure")} IS NULL) != ({present("immatriculation_assure")} IS NULL)
"""
