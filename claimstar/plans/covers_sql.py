"""DuckDB SQL fragments for cover events and payments."""

from claimstar.functions.rules_sql import (
    amount,
    select_non_null,
    cover_key,
    known_date,
    deduplicate,
)

OPENED = select_non_null(
    f"{cover_key('sinistre')}, {known_date('date_creation_ouverture')} AS on_day",
    "claim_openings",
)
CLOSED = select_non_null(
    f"{cover_key('numesini')}, {known_date('date_cloture')} AS on_day", "claim_closures"
)
REOPENED = select_non_null(
    f"{cover_key('numesini')}, {known_date('date_reouverture')} AS on_day",
    "claim_reopenings",
)

# The `kind` values define the assumed order of same-day events.
COVER_EVENTS = f"(SELECT *, 1 AS kind FROM {OPENED} UNION SELECT *, 2 FROM {CLOSED} UNION SELECT *, 3 FROM {REOPENED})"

PAID_ON = f"{known_date('datesais')} AS paid_on"


def payments_with(columns: str) -> str:
    """Return SQL for deduplicated payments where the amount and all given columns are non-null."""
    return select_non_null(
        f"row_id, {columns}, {amount('mnt_reglement')} AS amount",
        deduplicate("claim_payments"),
    )


def closures_with(columns: str) -> str:
    """Return SQL for deduplicated closures where all given columns are non-null."""
    return select_non_null(f"row_id, {columns}", deduplicate("claim_closures"))


COVER_PAYMENTS = payments_with(f"{cover_key('sinistre')}, {PAID_ON}")
