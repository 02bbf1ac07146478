"""DuckDB reference queries for the correction jobs."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    amount,
    cover_key,
    known,
    known_date,
    natural_fact,
    present,
)
from claimstar.plans.quality.insured_sql import INSURED_NEAR_DUPLICATES_SQL

UNKNOWN_POLICY_BACKFILL_SQL = f"""
WITH facts AS (
    SELECT source_table, row_id, {known("coalesce(numesini, sinistre)")} AS claim, numpolice FROM {ALL_EXTRACTS}
), undisputed AS (
    SELECT claim, min({known("numpolice")}) AS numero_police FROM facts
    GROUP BY claim HAVING count(DISTINCT {known("numpolice")}) = 1
)
SELECT source_table, row_id, claim, numero_police FROM facts JOIN undisputed USING (claim)
WHERE coalesce({present("numpolice")}, 'UNKNOWN') = 'UNKNOWN'
"""

OPENING_SNAPSHOT_MERGE_SQL = f"""
SELECT * FROM (
    SELECT {cover_key("sinistre")}, row_id, {known_date("date_dernier_acte")} AS last_action, {present("etape")} AS etape,
           {amount("mnt_reglement_p")} AS paid, {amount("montant_reserve_p")} AS reserve
    FROM claim_openings
)
WHERE claim IS NOT NULL AND codegara IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim, codegara ORDER BY last_action DESC NULLS LAST, row_id) = 1
"""

_HAS_BAD_AMOUNT = " OR ".join(
    f"{present(name)} IS NOT NULL AND {amount(name)} IS NULL"
    for name in ("mnt_reserve", "mnt_reglement")
)

DELIVERY_WITHDRAWAL_SQL = f"""
WITH facts AS (
    SELECT bool_or({_HAS_BAD_AMOUNT}) OVER (PARTITION BY source_table, received_at::DATE) AS withdrawn, {natural_fact()}
    FROM {ALL_EXTRACTS}
), pointers AS (
    SELECT withdrawn, unnest([
        ['dim_date', date_survenance::TEXT], ['dim_date', date_ouverture::TEXT], ['dim_date', date_cloture::TEXT],
        ['dim_assure', nom_assure, immatriculation], ['dim_intermediaire', code_intermediaire],
        ['dim_lieu_surv', code_lieusini], ['dim_police', numero_police], ['dim_canal', libelle_canal],
        ['dim_garantie', code_garantie]
    ]) AS member FROM facts
)
SELECT member[1] AS dimension, member[2] AS member_key, member[3] AS member_key_2,
       count(*) FILTER (withdrawn) AS refs_removed, count(*) FILTER (NOT withdrawn) AS refs_left,
       refs_left = 0 AND member != ['dim_date', '1900-01-01'] AND member[2:] NOT IN (['UNKNOWN'], ['UNKNOWN', 'UNK'])
           AS deleted
FROM pointers GROUP BY member HAVING refs_removed > 0
"""

INSURED_MEMBER_MERGE_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT immatriculation, unnest([name_a, name_b]) AS one, unnest([name_b, name_a]) AS other
    FROM ({INSURED_NEAR_DUPLICATES_SQL})
), reached AS (
    SELECT immatriculation, one AS nom_assure, one FROM links
    UNION SELECT immatriculation, nom_assure, other FROM reached JOIN links USING (immatriculation, one)
), counted AS (
    SELECT immatriculation_assure AS immatriculation, assure AS one, count(*) AS facts FROM {ALL_EXTRACTS} GROUP BY ALL
)
SELECT immatriculation, nom_assure, first(one ORDER BY facts DESC, one) AS survivor_name,
       max(facts) FILTER (one = nom_assure) AS facts_before,
       if(survivor_name = nom_assure, sum(facts), 0)::BIGINT AS facts_after
FROM reached JOIN counted USING (immatriculation, one) GROUP BY immatriculation, nom_assure
"""
