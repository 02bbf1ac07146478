"""Cover lifecycle views shared by several jobs. A cover is one guarantee of one claim."""

from __future__ import annotations

from collections.abc import Mapping
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.values import amount, total
from claimstar.operators.repeats import select_deduplicated
from claimstar.sources.extracts import cover_key_columns, select_non_null, union_by_name
from claimstar.sources.layouts import CLOSURES, OPENINGS, REOPENINGS

COVER_KEY = ["claim", "codegara"]


class Event(IntEnum):
    """Cover lifecycle event types. The values define the assumed order of same-day events."""

    OPEN = 1
    CLOSED = 2
    REOPENED = 3


EVENT_SOURCES = {
    OPENINGS: (Event.OPEN, "date_creation_ouverture"),
    CLOSURES: (Event.CLOSED, "date_cloture"),
    REOPENINGS: (Event.REOPENED, "date_reouverture"),
}


def cover_events(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the cover key, ``day`` and ``event`` of each extract row where all are non-null. Supports streaming."""

    def select_events(name: str, extract: DataFrame) -> DataFrame:
        event, date_column = EVENT_SOURCES[name]
        return select_non_null(
            extract,
            {**cover_key_columns(extract), "day": known_day(date_column)},
            F.lit(event.value).alias("event"),
        )

    return union_by_name(
        select_events(name, extract) for name, extract in extracts.items()
    )


def daily_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments and return the count (``payments``) and sum (``paid``) per cover and entry date (``paid_on``).

    Each cover has at most one row per day, so the result can be joined and sorted regardless of payment volume.
    """
    valid_payments = select_deduplicated(
        payments,
        {
            **cover_key_columns(payments),
            "paid_on": known_day("datesais"),
            "amount": amount("mnt_reglement"),
        },
    )
    return valid_payments.groupBy(*COVER_KEY, "paid_on").agg(
        F.count("*").alias("payments"), total("amount").alias("paid")
    )
