"""DuckDB reference queries for the consistency checks."""

from claimstar.functions.rules_sql import (
    ALL_EXTRACTS,
    amount,
    select_non_null,
    cover_key,
    known,
    known_date,
)
from claimstar.plans.covers_sql import COVER_PAYMENTS, closures_with

_CLAIM = "coalesce(numesini, sinistre)"

CLAIM_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH attributes AS (
    SELECT {known(_CLAIM)} AS claim, {known("coalesce(numpolice, police)")} AS policy, {known("codeinte")} AS agent,
           {known("immatriculation_assure")} AS plate,
           {known_date("coalesce(datesurv, date_survenance)")}::VARCHAR AS loss_date
    FROM {ALL_EXTRACTS}
), counted AS (
    SELECT *, count(*) AS n FROM attributes UNPIVOT (given FOR attribute_name IN (policy, agent, plate, loss_date))
    WHERE claim IS NOT NULL GROUP BY ALL
)
SELECT claim, attribute_name, count(*) AS variants, first(given ORDER BY n DESC, given) AS majority_value,
       max(n) AS majority_rows, (sum(n) - max(n))::BIGINT AS other_rows
FROM counted GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_COVERS_SQL = f"""
SELECT claim, codegara, count(*) FILTER (source_table = 'claim_payments') AS payments,
       count(*) FILTER (source_table = 'claim_closures') AS closures,
       count(*) FILTER (source_table = 'claim_reopenings') AS reopenings,
       EXISTS (FROM claim_openings WHERE sinistre = claim) AS claim_opened, min(received_at)::DATE AS first_day
FROM {select_non_null(f"source_table, received_at, {cover_key(_CLAIM)}", ALL_EXTRACTS)}
GROUP BY claim, codegara HAVING NOT bool_or(source_table = 'claim_openings')
"""

CLAIM_DATE_CHECKS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, row_id, '{first}' AS first_column, '{second}' AS second_column,
           ({known_date(first)} - {known_date(second)})::INT AS days_off
    FROM {table} WHERE days_off > 0
    """
    for table, first, second in (
        ("claim_closures", "datesurv", "date_ouverture"),
        ("claim_closures", "date_ouverture", "date_cloture"),
        ("claim_reopenings", "datesurv", "date_ouverture"),
        ("claim_reopenings", "date_ouverture", "date_cloture"),
        ("claim_reopenings", "date_cloture", "date_reouverture"),
        ("claim_payments", "date_survenance", "date_ouverture"),
        ("claim_payments", "date_ouverture", "datesais"),
        ("claim_payments", "datesais", "datevali"),
        ("claim_payments", "datevali", "datesign"),
        ("claim_openings", "date_effet_police", "date_survenance"),
        ("claim_openings", "date_survenance", "date_fin_police"),
    )
)

_REPORTED_SETTLEMENTS = closures_with(
    f"{cover_key('numesini')}, {known_date('date_cloture')} AS closed_on, {amount('mnt_reglement')} AS stated"
)

PAYMENT_RECONCILIATION_SQL = f"""
WITH latest AS (
    FROM {_REPORTED_SETTLEMENTS} QUALIFY row_number() OVER (PARTITION BY claim, codegara ORDER BY closed_on DESC, row_id DESC) = 1
)
SELECT c.claim, c.codegara, closed_on, stated, count(amount) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid,
       (stated - coalesce(sum(amount), 0))::DECIMAL(28, 2) AS difference
FROM latest AS c
LEFT JOIN {COVER_PAYMENTS} AS p ON p.claim = c.claim AND p.codegara = c.codegara AND paid_on <= closed_on
GROUP BY c.claim, c.codegara, closed_on, stated
"""
