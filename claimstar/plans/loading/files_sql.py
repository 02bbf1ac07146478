"""DuckDB reference queries for the CSV load jobs."""

from claimstar.functions.rules_sql import (
    FOLDER_RECORDS,
    amount,
    any_day,
    first_seen_agent_name,
    named_cells,
    natural_fact,
    not_empty,
)
from claimstar.warehouse.model import SOURCE_COLUMNS

STAR_LOAD_FOLDER_SQL = f"""
WITH raw AS MATERIALIZED (SELECT file_path, record_no, {named_cells(SOURCE_COLUMNS)} FROM {FOLDER_RECORDS})
SELECT file_path, record_no, {natural_fact()}, {first_seen_agent_name("file_path, record_no")} FROM raw
"""

STAR_LOAD_STRICT_SQL = f"""
SELECT file_name, {natural_fact(not_empty, any_day)}
FROM claim_flat
WHERE file_name NOT IN (
    SELECT file_name FROM claim_flat
    WHERE datesurv != '' AND {any_day("datesurv")} IS NULL
       OR date_ouverture != '' AND {any_day("date_ouverture")} IS NULL
       OR date_cloture != '' AND {any_day("date_cloture")} IS NULL
       OR mnt_reserve != '' AND {amount("mnt_reserve")} IS NULL
       OR mnt_reglement != '' AND {amount("mnt_reglement")} IS NULL
)
"""

FLAT_FILE_FAILURES_SQL = f"""
SELECT file_name, min(column_name) AS column_name, first(raw_text ORDER BY cells.column_name, raw_text) AS raw_text,
       count(*) AS bad_values
FROM (
    UNPIVOT claim_flat ON datesurv, date_ouverture, date_cloture, mnt_reserve, mnt_reglement
    INTO NAME column_name VALUE raw_text
) AS cells
WHERE raw_text != '' AND if(column_name LIKE 'date%', {any_day("raw_text")} IS NULL, {amount("raw_text")} IS NULL)
GROUP BY file_name
"""
