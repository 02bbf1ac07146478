"""DuckDB reference queries for the reserving reports."""

from claimstar.functions.rules_sql import (
    amount,
    select_non_null,
    cover_key,
    known,
    known_date,
)
from claimstar.plans.covers_sql import COVER_PAYMENTS, PAID_ON, payments_with

_DEVELOPMENT_PAYMENTS = f"""(
    FROM {payments_with(f"{known('codegara')} AS codegara, {known_date('date_survenance')} AS lost_on, {PAID_ON}")}
    WHERE paid_on >= lost_on
)"""

PAYMENT_TRIANGLE_SQL = f"""
WITH used AS (
    SELECT *, date_trunc('quarter', lost_on)::DATE AS loss_quarter,
           date_diff('quarter', lost_on, paid_on) AS quarters_after
    FROM {_DEVELOPMENT_PAYMENTS}
), origins AS (
    SELECT DISTINCT codegara, loss_quarter, date_diff('quarter', loss_quarter, max(paid_on) OVER ()) AS age FROM used
), grid AS (SELECT codegara, loss_quarter, unnest(range(age + 1))::INT AS quarters_after FROM origins),
cells AS (
    SELECT grid.*, count(amount) AS payments, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
    FROM grid LEFT JOIN used USING (codegara, loss_quarter, quarters_after) GROUP BY ALL
)
SELECT *, (sum(paid) OVER (PARTITION BY codegara, loss_quarter ORDER BY quarters_after))::DECIMAL(28, 2) AS paid_to_date
FROM cells
"""

CHAIN_LADDER_ULTIMATES_SQL = f"""
WITH used AS (
    SELECT codegara, year(lost_on) AS y, year(paid_on) AS p, max(year(paid_on)) OVER () AS v, amount FROM {_DEVELOPMENT_PAYMENTS}
),
sums AS (
    SELECT codegara, d, sum(amount) FILTER (p <= y + d + 1) AS later, sum(amount) FILTER (p <= y + d) AS earlier
    FROM (SELECT *, unnest(range(v - y)) AS d FROM used) GROUP BY ALL
), loss_years AS (SELECT codegara, y, v, sum(amount)::DECIMAL(28, 2) AS paid FROM used GROUP BY ALL),
developed AS (
    SELECT l.codegara, y::INT AS loss_year, paid,
           product(if(later > 0 AND earlier > 0, later::DOUBLE / earlier::DOUBLE, 1)) AS development
    FROM loss_years AS l LEFT JOIN sums AS s ON s.codegara = l.codegara AND d >= v - y GROUP BY ALL
)
SELECT *, paid::DOUBLE * development AS ultimate FROM developed
"""

_INITIAL_RESERVE = f"{amount('montant_reserve_debut_p')}::DECIMAL(28, 2) + {amount('montant_reserve_debut_h')}"

RESERVE_OVERRUNS_SQL = f"""
WITH reserves AS (
    SELECT claim, codegara, arg_min(reserve, row_id)::DECIMAL(28, 2) AS reserve
    FROM {select_non_null(f"row_id, {cover_key('sinistre')}, {_INITIAL_RESERVE} AS reserve", "claim_openings")} GROUP BY ALL
), totals AS (
    SELECT claim, codegara, paid_on, sum(amount) OVER (PARTITION BY claim, codegara ORDER BY paid_on) AS so_far,
           sum(amount) OVER (PARTITION BY claim, codegara) AS in_all
    FROM {COVER_PAYMENTS}
)
SELECT claim, codegara, reserve, paid_on AS overrun_on, so_far::DECIMAL(28, 2) AS paid_then,
       in_all::DECIMAL(28, 2) AS paid_now
FROM totals JOIN reserves USING (claim, codegara) WHERE so_far > reserve
QUALIFY row_number() OVER (PARTITION BY claim, codegara ORDER BY paid_on) = 1
"""
