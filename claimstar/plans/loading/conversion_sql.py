"""DuckDB reference queries for the conversion jobs."""

from claimstar.functions.rules_sql import (
    converted_name,
    fold_accents,
    named_cells,
    natural_fact,
    not_empty,
    present,
)
from claimstar.sources.layouts import EXTRACT_COLUMNS, PAYMENTS
from claimstar.warehouse.model import SOURCE_COLUMNS

WORKBOOK_TO_CSV_SQL = f"""
WITH data_rows AS (
    SELECT workbook, sheet_name, row_no, cells AS typed, first_value(cells) OVER sheet AS titles
    FROM workbook_rows WINDOW sheet AS (PARTITION BY workbook, sheet_name ORDER BY row_no)
    QUALIFY row_no > first_value(row_no) OVER sheet
)
SELECT workbook, sheet_name, row_no, [{converted_name("title")} FOR title IN titles] AS header,
       [{fold_accents(present("typed[i]"))} FOR i IN range(1, len(titles) + 1)] AS cells
FROM data_rows
"""

WORKBOOK_TO_STAR_SQL = f"""
WITH converted AS MATERIALIZED (SELECT *, header AS names FROM ({WORKBOOK_TO_CSV_SQL})),
raw AS MATERIALIZED (SELECT workbook, sheet_name, row_no, {named_cells(SOURCE_COLUMNS)} FROM converted)
SELECT workbook, sheet_name, row_no, {natural_fact()} FROM raw
"""

CSV_EXPORT_ROUND_TRIP_SQL = f"""
SELECT row_id, {", ".join(f"{not_empty(name)} AS {name}" for name in EXTRACT_COLUMNS[PAYMENTS])} FROM claim_payments
"""
