"""DuckDB reference queries for the payment controls."""

from claimstar.functions.rules_sql import cover_key, known
from claimstar.plans.covers_sql import PAID_ON, payments_with

DOUBLE_PAYMENTS_SQL = f"""
SELECT row_id, claim, codegara, nom_bene, amount, paid_on, lag(row_id) OVER alike AS earlier_row_id,
       (paid_on - lag(paid_on) OVER alike)::INT AS days_apart
FROM {payments_with(f"{cover_key('sinistre')}, {known('nom_bene')} AS nom_bene, {PAID_ON}")} WHERE amount > 0
WINDOW alike AS (PARTITION BY claim, codegara, nom_bene, amount ORDER BY paid_on, row_id)
QUALIFY days_apart <= 7
"""

PAYMENT_OUTLIERS_SQL = f"""
WITH used AS (
    FROM {payments_with(f"{known('codegara')} AS codegara, {known('rubrique')} AS rubrique")} WHERE amount > 0
), quartiles AS (
    SELECT codegara, rubrique, (list(amount ORDER BY amount))[(count(*) + 3) // 4] AS q1,
           (list(amount ORDER BY amount))[(3 * count(*) + 3) // 4] AS q3
    FROM used GROUP BY codegara, rubrique
)
SELECT row_id, codegara, rubrique, amount, q1, q3 FROM used JOIN quartiles USING (codegara, rubrique)
WHERE amount - q3 > 3 * (q3 - q1)::DECIMAL(28, 2)
"""
