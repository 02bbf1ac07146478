"""DuckDB reference queries for the extract load jobs."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    first_seen_agent_name,
    natural_fact,
)

STAR_LOAD_EXTRACTS_SQL = f"""
SELECT source_table, row_id, {natural_fact()}, {first_seen_agent_name("source_table, row_id")},
       if(code_lieusini = 'UNKNOWN', 'UNK', code_lieusini) AS libelle_lieu
FROM {ALL_EXTRACTS}
"""

STAR_LOAD_ALIASED_SQL = f"""
WITH renamed AS (
    SELECT * REPLACE (
        coalesce(datesurv, date_survenance) AS datesurv,
        coalesce(date_ouverture, date_creation_ouverture) AS date_ouverture,
        coalesce(intermediaire, intermadiaire) AS intermediaire,
        coalesce(numpolice, police) AS numpolice,
        coalesce(motif, motif_cloture) AS motif
    )
    FROM {ALL_EXTRACTS}
)
SELECT source_table, row_id, date_survenance, date_ouverture, code_intermediaire, nom_intermediaire,
       numero_police, motif_cloture
FROM (SELECT source_table, row_id, {natural_fact()}, {first_seen_agent_name("source_table, row_id")} FROM renamed)
"""

FACT_CONFLICT_DEDUP_SQL = f"""
SELECT *, count(*) AS attempts FROM (SELECT {natural_fact()} FROM {ALL_EXTRACTS}) GROUP BY ALL
"""

STAR_KEY_AUDIT_SQL = f"""
WITH facts AS MATERIALIZED (SELECT {natural_fact()} FROM {ALL_EXTRACTS}),
pointers AS (
    SELECT unnest([
        ['dim_date', date_survenance::TEXT], ['dim_date', date_ouverture::TEXT], ['dim_date', date_cloture::TEXT],
        ['dim_assure', nom_assure, immatriculation], ['dim_intermediaire', code_intermediaire],
        ['dim_lieu_surv', code_lieusini], ['dim_police', numero_police], ['dim_canal', libelle_canal],
        ['dim_garantie', code_garantie]
    ]) AS pointer, 1 AS refs
    FROM facts
    UNION ALL
    SELECT unnest([
        ['dim_date', '1900-01-01'], ['dim_assure', 'UNKNOWN', 'UNK'], ['dim_intermediaire', 'UNKNOWN'],
        ['dim_lieu_surv', 'UNKNOWN'], ['dim_police', 'UNKNOWN'], ['dim_canal', 'UNKNOWN'], ['dim_garantie', 'UNKNOWN']
    ]), 0
)
SELECT pointer[1] AS dimension, count(*) AS members, count(*) FILTER (refs = 0) AS unused,
       sum(refs)::BIGINT AS foreign_keys, 0::BIGINT AS broken_keys
FROM (SELECT pointer, sum(refs) AS refs FROM pointers GROUP BY pointer) GROUP BY dimension
"""
