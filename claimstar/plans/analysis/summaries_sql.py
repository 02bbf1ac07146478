"""DuckDB reference queries for the summary reports."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    amount,
    select_non_null,
    known,
    known_date,
    natural_fact,
    deduplicate,
)
from claimstar.plans.covers_sql import PAID_ON, payments_with

_MONEY_SUMS = """
    sum(montant_reserve)::DECIMAL(28, 2) AS montant_reserve, sum(montant_reglement)::DECIMAL(28, 2) AS montant_reglement
"""

CALENDAR_ROLLUP_SQL = f"""
WITH roles AS (
    SELECT *, unnest(['survenance', 'ouverture', 'cloture']) AS date_role,
           unnest([date_survenance, date_ouverture, date_cloture]) AS d
    FROM (SELECT source_table, {natural_fact()} FROM {ALL_EXTRACTS})
), periods AS (
    SELECT *, unnest([strftime(d, '%Y-%m'), year(d) || '-Q' || quarter(d), year(d)::VARCHAR, 'all']) AS period_label
    FROM roles
)
SELECT source_table, date_role, period_label, count(*) AS facts, {_MONEY_SUMS} FROM periods GROUP BY ALL
"""

COVER_CHANNEL_CUBE_SQL = f"""
WITH closures AS (SELECT {natural_fact()}, {known("numpolice")} AS policy FROM {deduplicate("claim_closures")})
SELECT code_garantie, libelle_canal, annee, count(*) AS facts, count(DISTINCT policy) AS policies, {_MONEY_SUMS}
FROM (SELECT *, year(date_cloture)::INT AS annee FROM closures)
GROUP BY CUBE (code_garantie, libelle_canal, annee) HAVING count(*) > 0
"""

TOP_AGENTS_BY_YEAR_SQL = f"""
WITH sums AS (
    SELECT year(paid_on)::INT AS annee, codeinte, count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS paid
    FROM {payments_with(f"{known('codeinte')} AS codeinte, {PAID_ON}")} GROUP BY ALL
)
SELECT annee, codeinte, (rank() OVER (PARTITION BY annee ORDER BY paid DESC))::INT AS agent_rank, payments, paid,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY annee), 0)::DOUBLE AS share,
       (SELECT paid FROM sums AS b WHERE b.codeinte = s.codeinte AND b.annee = s.annee - 1) AS paid_before
FROM sums AS s QUALIFY agent_rank <= 10
"""

_LOSSES = select_non_null(
    f"""{known("coalesce(numesini, sinistre)")} AS claim, {known("lieusini")} AS lieusini,
    {known_date("coalesce(datesurv, date_survenance)")} AS lost_on""",
    ALL_EXTRACTS,
)

PLACE_WEEKDAY_PROFILE_SQL = f"""
SELECT lieusini, count(*) AS claims, {", ".join(f"count(*) FILTER (d = {n}) AS day_{n}" for n in range(1, 8))}
FROM (SELECT lieusini, claim, isodow(min(lost_on)) AS d FROM {_LOSSES} GROUP BY ALL) GROUP BY ALL
"""

POLICY_COST_CONCENTRATION_SQL = f"""
WITH costs AS (
    SELECT police, sum(amount)::DECIMAL(28, 2) AS paid FROM {payments_with(f"{known('police')} AS police")}
    GROUP BY ALL HAVING paid > 0
)
SELECT police, paid, row_number() OVER w AS cost_rank, (sum(paid) OVER w)::DECIMAL(28, 2) AS running_paid,
       (sum(paid) OVER w)::DOUBLE / (sum(paid) OVER ())::DOUBLE AS running_share
FROM costs WINDOW w AS (ORDER BY paid DESC, police)
"""

CLOSURE_REASON_SHARES_SQL = f"""
WITH pairs AS (
    SELECT coalesce({known("user_cloture")}, 'UNKNOWN') AS user_cloture,
           coalesce({known("motif")}, 'UNKNOWN') AS motif_cloture,
           count(*) AS closures, count(*) FILTER ({amount("mnt_reglement")} = 0) AS unpaid
    FROM {deduplicate("claim_closures")} GROUP BY ALL
)
SELECT *, closures / sum(closures) OVER (PARTITION BY user_cloture) AS user_share,
       sum(closures) OVER (PARTITION BY motif_cloture) / sum(closures) OVER () AS overall_share
FROM pairs
"""
