"""DuckDB reference queries for the file and workbook checks."""

from claimstar.functions.rules_sql import (
    FOLDER_RECORDS,
    IS_DROP_FILE,
    PARSED_FILES,
    converted_name,
    loaded_name,
    present,
)
from claimstar.warehouse.model import SOURCE_COLUMNS

EXTRACT_READ_CHECK_SQL = f"""
SELECT file_path, [nullif(title, '') FOR title IN files.header] AS header, len(data) AS records,
       len([1 FOR record IN data IF len(record) < len(files.header)]) AS short_records,
       len([1 FOR record IN data IF len(record) > len(files.header)]) AS long_records,
       [[nullif(field, '') FOR field IN record] FOR record IN data[:5]] AS preview
FROM {PARSED_FILES} AS files
"""

CSV_FOLDER_SCAN_SQL = f"""
SELECT file_path, record_no, column_name, arg_min(field, place) AS cell
FROM (
    SELECT file_path, record_no, unnest(names) AS column_name, unnest(cells) AS field,
           generate_subscripts(names, 1) AS place
    FROM {FOLDER_RECORDS}
)
WHERE {present("field")} IS NOT NULL GROUP BY ALL
"""

HEADER_DRIFT_REPORT_SQL = f"""
WITH layouts AS (
    SELECT [{loaded_name("title")} FOR title IN header] AS names, count(*) AS files,
           min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
    FROM {PARSED_FILES} WHERE {IS_DROP_FILE} AND len(header) > 0 GROUP BY ALL
)
SELECT names AS header, files, first_day, last_day,
       [n FOR n IN {sorted(map(str.upper, SOURCE_COLUMNS))} IF NOT list_contains(names, n)] AS absent,
       list_sort(list_distinct([n FOR n IN names IF len([1 FOR other IN names IF other = n]) > 1])) AS doubled
FROM layouts
"""

HEADER_RULE_COMPARISON_SQL = f"""
WITH titles AS (
    SELECT workbook, sheet_name, generate_subscripts(cells, 1)::INT AS column_no,
           coalesce(unnest(cells), '') AS raw_name
    FROM (FROM workbook_rows QUALIFY row_number() OVER (PARTITION BY workbook, sheet_name ORDER BY row_no) = 1)
)
SELECT *, {converted_name("raw_name")} AS converted_name, {loaded_name("raw_name")} AS loaded_name,
       count(*) OVER (PARTITION BY workbook, sheet_name, {converted_name("raw_name")}) > 1 AS collides
FROM titles
"""
