"""DuckDB SQL for the expected final results of the cover streaming jobs."""

from claimstar.plans.covers_sql import CLOSED, COVER_EVENTS, COVER_PAYMENTS

STREAM_COVER_STATUS_SQL = f"""
SELECT claim, codegara, ['open', 'closed', 'reopened'][last(kind ORDER BY on_day, kind)] AS status,
       max(on_day) AS since, count(*) FILTER (kind = 2) AS times_closed, count(*) FILTER (kind = 3) AS times_reopened
FROM {COVER_EVENTS} GROUP BY claim, codegara
"""

STREAM_PAYMENTS_AFTER_CLOSURE_SQL = f"""
SELECT DISTINCT claim, codegara, on_day AS closed_on, paid_on, amount
FROM {COVER_PAYMENTS} JOIN {CLOSED} USING (claim, codegara) WHERE amount > 0 AND paid_on - on_day BETWEEN 1 AND 30
"""
