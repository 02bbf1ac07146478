"""DuckDB reference query for line deduplication, comparing each line with all earlier lines of similar size."""

LINE_DEDUP_SQL = r"""
WITH lines AS MATERIALIZED (
    SELECT *, list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words, len(words) AS size,
           row_number() OVER (ORDER BY doc_id, number) AS place
    FROM (
        SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), postings AS MATERIALIZED (
    SELECT place, size, unnest(words) AS word FROM lines
), removed AS (
    SELECT DISTINCT later.place, true AS is_removed
    FROM postings AS later JOIN postings AS earlier ON later.word = earlier.word AND earlier.place < later.place
    WHERE 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 100 * count(*) >= 80 * (later.size + earlier.size - count(*))
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text,
           list(number ORDER BY number) FILTER (is_removed) AS removed_lines
    FROM lines LEFT JOIN removed USING (place) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, length(cleaned.text) AS n_chars, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
