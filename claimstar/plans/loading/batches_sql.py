"""DuckDB reference queries for the per-delivery and yearly batch loads."""

from claimstar.functions.rules_sql import ALL_EXTRACTS, amount, natural_fact, present

STAR_LOAD_ATOMIC_SQL = f"""
WITH delivered AS (
    SELECT source_table, received_at::DATE AS delivery_day, nullif({present("numpolice")}, 'UNKNOWN') AS policy,
           {present("mnt_reserve")} IS NOT NULL AND {amount("mnt_reserve")} IS NULL
           OR {present("mnt_reglement")} IS NOT NULL AND {amount("mnt_reglement")} IS NULL AS is_bad
    FROM {ALL_EXTRACTS}
), deliveries AS (
    SELECT source_table, delivery_day, NOT bool_or(is_bad) AS "committed", count(*) AS rows_read,
           count(*) FILTER (is_bad) AS bad_rows
    FROM delivered GROUP BY ALL
), firsts AS (
    SELECT source_table, delivery_day FROM delivered JOIN deliveries USING (source_table, delivery_day)
    WHERE "committed" AND policy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy ORDER BY delivery_day, source_table) = 1
)
SELECT deliveries.*, if("committed", rows_read, 0) AS facts_written, coalesce(brought, 0) AS new_policies
FROM deliveries LEFT JOIN (SELECT *, count(*) AS brought FROM firsts GROUP BY ALL) USING (source_table, delivery_day)
"""

STAR_LOAD_RESTART_SQL = f"""
WITH loaded AS MATERIALIZED (SELECT year(received_at)::INT AS batch_year, {natural_fact()} FROM {ALL_EXTRACTS}),
days AS (
    SELECT min(batch_year) AS first_year
    FROM (SELECT batch_year, unnest([date_survenance, date_ouverture, date_cloture]) AS d FROM loaded)
    WHERE d != DATE '1900-01-01' GROUP BY d
), insured AS (
    SELECT min(batch_year) AS first_year FROM loaded
    WHERE nom_assure != 'UNKNOWN' OR immatriculation != 'UNK' GROUP BY nom_assure, immatriculation
), policies AS (
    SELECT min(batch_year) AS first_year FROM loaded WHERE numero_police != 'UNKNOWN' GROUP BY numero_police
)
SELECT batch_year, count(*) AS facts, coalesce(sum(montant_reglement), 0)::DECIMAL(28, 2) AS montant_reglement,
       (SELECT count(*) FROM days WHERE first_year = batch_year) AS new_dates,
       (SELECT count(*) FROM insured WHERE first_year = batch_year) AS new_insured,
       (SELECT count(*) FROM policies WHERE first_year = batch_year) AS new_policies
FROM loaded GROUP BY batch_year
"""
