"""DuckDB SQL for the expected final results of the weekly payments streaming job."""

from claimstar.functions.rules_sql import known
from claimstar.plans.covers_sql import PAID_ON, payments_with

STREAM_AGENT_WEEKLY_PAYMENTS_SQL = f"""
SELECT codeinte, date_trunc('week', paid_on)::DATE AS week_start, count(*) AS payments,
       sum(amount)::DECIMAL(28, 2) AS paid, max(amount) AS largest
FROM {payments_with(f"coalesce({known('codeinte')}, 'UNKNOWN') AS codeinte, {PAID_ON}")} GROUP BY ALL
"""
