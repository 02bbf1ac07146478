"""DuckDB reference queries for the insured dimension's data quality jobs."""

from string import ascii_lowercase, ascii_uppercase

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    select_non_null,
    fold_accents,
    known,
    present,
)

ACCENT_FOLD_MERGES_SQL = f"""
SELECT {fold_accents("person")} AS nom_assure, {fold_accents("plate")} AS immatriculation,
       count(DISTINCT (person, plate)) AS members,
       count(*) AS source_rows, list_sort(list(DISTINCT person)) AS spellings
FROM {select_non_null(f"{present('assure')} AS person, {present('immatriculation_assure')} AS plate", ALL_EXTRACTS)}
GROUP BY ALL HAVING members > 1
"""

# DuckDB computes edit distance in bytes, so each pair is first re-encoded with its own single-byte alphabet.
INSURED_NEAR_DUPLICATES_SQL = f"""
WITH people AS (
    SELECT DISTINCT *,
           string_split({fold_accents(f"translate(person, '{ascii_lowercase}', '{ascii_uppercase}')")}, '') AS letters
    FROM {select_non_null(f"{known('assure')} AS person, {known('immatriculation_assure')} AS plate", ALL_EXTRACTS)}
), pairs AS MATERIALIZED (
    SELECT a.plate, a.person AS name_a, b.person AS name_b, a.letters AS x, b.letters AS y,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM people AS a JOIN people AS b ON a.plate = b.plate AND a.person < b.person
)
SELECT plate AS immatriculation, name_a, name_b,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INT AS distance
FROM pairs WHERE distance <= 2
"""
