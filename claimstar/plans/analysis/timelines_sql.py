"""DuckDB reference queries for the timeline reports."""

from claimstar.functions.rules_sql import (
    amount,
    select_non_null,
    cover_key,
    known,
    known_date,
    present,
    deduplicate,
)
from claimstar.plans.covers_sql import CLOSED, COVER_EVENTS, OPENED, closures_with

_DATED_CLOSURES = closures_with(
    f"""{known("codegara")} AS codegara, {known_date("datesurv")} AS lost, {known_date("date_ouverture")} AS opened,
    {known_date("date_cloture")} AS closed"""
)

SETTLEMENT_DELAYS_SQL = f"""
SELECT codegara, annee, stage, count(*) AS closures, avg(delay) AS mean_days,
       (list(delay ORDER BY delay))[(count(*) + 1) // 2] AS median_days,
       (list(delay ORDER BY delay))[(9 * count(*) + 9) // 10] AS p90_days, max(delay) AS max_days
FROM (
    SELECT codegara, year(closed)::INT AS annee, unnest(['to_open', 'to_close']) AS stage,
           unnest([opened - lost, closed - opened])::INT AS delay
    FROM {_DATED_CLOSURES} WHERE opened BETWEEN lost AND closed
)
GROUP BY codegara, annee, stage
"""

_DATED_CLAIMS = select_non_null(
    f"row_id, {known('sinistre')} AS claim, {known('police')} AS police, {known_date('date_survenance')} AS loss_date",
    "claim_openings",
)

POLICY_CLAIM_HISTORY_SQL = f"""
WITH claims AS (FROM {_DATED_CLAIMS} QUALIFY row_id = min(row_id) OVER (PARTITION BY claim))
SELECT c.claim, c.police, c.loss_date, count(*) FILTER (c.loss_date - o.loss_date BETWEEN 1 AND 365) AS claims_before,
       count(*) FILTER (c.loss_date = o.loss_date) - 1 AS claims_same_day,
       (min(c.loss_date - o.loss_date) FILTER (o.loss_date < c.loss_date))::INT AS days_since
FROM claims AS c JOIN claims AS o USING (police) GROUP BY ALL
"""

CLAIM_LIFECYCLE_SQL = f"""
WITH entries AS (
    SELECT {cover_key("sinistre")}, {known_date("date_creation_ouverture")} AS opened FROM claim_openings
    UNION ALL BY NAME
    SELECT {cover_key("sinistre")}, 1 AS payment, {known_date("datesais")} AS entered, {amount("mnt_reglement")} AS amount
    FROM {deduplicate("claim_payments")}
    UNION ALL BY NAME
    SELECT {cover_key("numesini")}, 1 AS closure, {known_date("date_cloture")} AS closed
    FROM {deduplicate("claim_closures")}
    UNION ALL BY NAME
    SELECT {cover_key("numesini")}, 1 AS reopening, {known_date("date_reouverture")} AS reopened
    FROM {deduplicate("claim_reopenings")}
)
SELECT claim, count(DISTINCT codegara) AS covers, count(payment) AS payments, count(closure) AS closures,
       count(reopening) AS reopenings, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid, min(opened) AS opened_on,
       min(entered) AS first_paid_on, max(entered) AS last_paid_on, max(closed) AS last_closed_on,
       max(reopened) AS last_reopened_on
FROM entries WHERE claim IS NOT NULL GROUP BY claim
"""

_REOPENINGS = select_non_null(
    f"row_id, {cover_key('numesini')}, {known_date('date_reouverture')} AS reopened_on",
    deduplicate("claim_reopenings"),
)

REOPENING_LAST_CLOSURE_SQL = f"""
WITH closures AS (
    SELECT row_id AS closure_row_id, {cover_key("numesini")}, {known_date("date_cloture")} AS closed_on,
           {present("user_cloture")} AS user_cloture, {present("motif")} AS motif_cloture
    FROM {deduplicate("claim_closures")}
)
SELECT r.*, closure_row_id, closed_on, user_cloture, motif_cloture, (reopened_on - closed_on)::INT AS days_closed
FROM {_REOPENINGS} AS r
LEFT JOIN closures AS c ON c.claim = r.claim AND c.codegara = r.codegara AND closed_on <= reopened_on
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY closed_on DESC, closure_row_id DESC) = 1
"""

OPEN_BACKLOG_DAILY_SQL = f"""
WITH spans AS (
    SELECT codegara, kind, on_day AS since,
           coalesce(lead(on_day) OVER (PARTITION BY claim, codegara ORDER BY on_day, kind), max(on_day) OVER () + 1)
               AS upto
    FROM {COVER_EVENTS}
)
SELECT codegara, on_day, count(*) AS open_covers, count(*) FILTER (kind = 3) AS reopened_covers
FROM (SELECT codegara, kind, since + unnest(range(upto - since))::INT AS on_day FROM spans WHERE kind != 2)
GROUP BY ALL
"""

TIME_TO_CLOSE_CURVE_SQL = f"""
WITH starts AS (SELECT claim, codegara, min(on_day) AS started FROM {OPENED} GROUP BY ALL),
spans AS (
    SELECT s.claim, s.codegara, started, min(on_day) AS ended
    FROM starts AS s LEFT JOIN {CLOSED} AS c ON c.claim = s.claim AND c.codegara = s.codegara AND on_day >= started
    GROUP BY ALL
), durations AS (
    SELECT codegara, ended, (coalesce(ended, max(greatest(started, ended)) OVER ()) - started)::INT AS days_open
    FROM spans
), steps AS (
    SELECT codegara, days_open,
           (SELECT count(*) FROM durations AS o WHERE o.codegara = d.codegara AND o.days_open >= d.days_open)
               AS at_risk,
           count(*) AS closed
    FROM durations AS d WHERE ended IS NOT NULL GROUP BY codegara, days_open
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY codegara ORDER BY days_open) AS still_open FROM steps
"""
