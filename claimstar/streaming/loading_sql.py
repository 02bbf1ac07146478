"""DuckDB SQL for the expected final results of the streaming loads."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    IS_DROP_FILE,
    PARSED_FILES,
    natural_fact,
)

STREAM_STAR_LOAD_SQL = (
    f"SELECT source_table, row_id, {natural_fact()} FROM {ALL_EXTRACTS}"
)

STREAM_FOLDER_INGEST_SQL = f"""
WITH contents AS (
    SELECT min(file_path) AS file_path, count(*) AS deliveries, min(received_at)::DATE AS first_day,
           max(len(data)) AS records, bool_or(list_max([len(record) FOR record IN data]) > len(header)) AS is_ragged
    FROM {PARSED_FILES} WHERE {IS_DROP_FILE} GROUP BY file_text
)
SELECT * EXCLUDE (is_ragged),
       CASE WHEN records = 0 THEN 'empty' WHEN is_ragged THEN 'rejected' ELSE 'staged' END AS outcome,
       if(outcome = 'staged', records, 0) AS staged_records
FROM contents
"""
