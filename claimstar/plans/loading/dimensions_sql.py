"""DuckDB reference queries for the dimension jobs."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    select_non_null,
    day,
    known,
    present,
)

FOREIGN_KEY_LOOKUP_SQL = f"""
WITH found AS (
    SELECT row_id,
           (SELECT min(date_id) FROM stored_date WHERE date_valeur = {day("datesurv")}) AS lost,
           (SELECT min(date_id) FROM stored_date WHERE date_valeur = {day("date_ouverture")}) AS opened,
           (SELECT min(date_id) FROM stored_date WHERE date_valeur = {day("date_cloture")}) AS closed,
           (SELECT min(id) FROM stored_assure
            WHERE nom_assure = {present("assure")} AND immatriculation = {present("immatriculation_assure")})
               AS insured,
           (SELECT min(id) FROM stored_intermediaire WHERE code_intermediaire = {present("codeinte")}) AS agent,
           (SELECT min(id) FROM stored_police WHERE numero_police = {present("numpolice")}) AS policy
    FROM claim_closures
), no_day AS (SELECT min(date_id) FROM stored_date WHERE date_valeur = DATE '1900-01-01')
SELECT row_id,
       coalesce(lost, (FROM no_day)) AS fk_date_survenance,
       coalesce(opened, (FROM no_day)) AS fk_date_ouverture,
       coalesce(closed, (FROM no_day)) AS fk_date_cloture,
       coalesce(insured, (SELECT min(id) FROM stored_assure WHERE nom_assure = 'UNKNOWN' AND immatriculation = 'UNK'))
           AS fk_assure,
       coalesce(agent, (SELECT min(id) FROM stored_intermediaire WHERE code_intermediaire = 'UNKNOWN'))
           AS fk_intermediaire,
       coalesce(policy, (SELECT min(id) FROM stored_police WHERE numero_police = 'UNKNOWN')) AS fk_police,
       (6 - list_count([lost, opened, closed, insured, agent, policy]))::INT AS failed_lookups
FROM found
"""

_AGENT_NAMES = select_non_null(
    f"{known('codeinte')} AS codeinte, {known('intermediaire')} AS agent,"
    " date_trunc('month', received_at)::DATE AS mois",
    ALL_EXTRACTS,
)

AGENT_NAME_HISTORY_SQL = f"""
WITH monthly AS (
    SELECT codeinte, mois, agent FROM {_AGENT_NAMES} GROUP BY codeinte, mois, agent
    QUALIFY row_number() OVER (PARTITION BY codeinte, mois ORDER BY count(*) DESC, agent) = 1
), changes AS (
    FROM monthly QUALIFY agent IS DISTINCT FROM lag(agent) OVER (PARTITION BY codeinte ORDER BY mois)
)
SELECT codeinte, (row_number() OVER w)::INT AS version_no, agent AS nom_intermediaire, mois AS valid_from,
       lead(mois) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY codeinte ORDER BY mois)
"""
