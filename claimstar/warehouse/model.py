"""Declarative star schema definition: seven dimensions and the nine roles they play in the fact table."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from claimstar.functions.dates import UNKNOWN_DATE
from claimstar.functions.values import UNKNOWN, UNKNOWN_LABEL


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table.

    ``unknown_key`` maps each natural key column to its value for the unknown member.
    ``label`` is an attribute that is set by the first row for a key and never updated (SCD Type 0).
    """

    table: str
    unknown_key: Mapping[str, str | datetime.date]
    label: str | None = None
    id: str = "id"

    @property
    def keys(self) -> list[str]:
        return list(self.unknown_key)

    @property
    def labels(self) -> list[str]:
        return [self.label] if self.label else []

    @property
    def roles(self) -> list[Role]:
        return [role for role in ROLES if role.dimension is self]


@dataclass(frozen=True, eq=False)
class Role:
    """A foreign key of the fact table.

    ``sources`` maps the role's natural key column names to their source columns in the extracts.
    ``label_source`` is the source column for the dimension's label.
    """

    foreign_key: str
    dimension: Dimension
    sources: Mapping[str, str]
    label_source: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.sources)


DATE = Dimension("dim_date", {"date_valeur": UNKNOWN_DATE}, id="date_id")
INSURED = Dimension(
    "dim_assure", {"nom_assure": UNKNOWN, "immatriculation": UNKNOWN_LABEL}
)
AGENT = Dimension(
    "dim_intermediaire", {"code_intermediaire": UNKNOWN}, label="nom_intermediaire"
)
PLACE = Dimension("dim_lieu_surv", {"code_lieusini": UNKNOWN}, label="libelle_lieu")
POLICY = Dimension("dim_police", {"numero_police": UNKNOWN})
CHANNEL = Dimension("dim_canal", {"libelle_canal": UNKNOWN})
COVER = Dimension("dim_garantie", {"code_garantie": UNKNOWN})

DIMENSIONS = (DATE, INSURED, AGENT, PLACE, POLICY, CHANNEL, COVER)

ROLES = (
    Role("fk_date_survenance", DATE, {"date_survenance": "datesurv"}),
    Role("fk_date_ouverture", DATE, {"date_ouverture": "date_ouverture"}),
    Role("fk_date_cloture", DATE, {"date_cloture": "date_cloture"}),
    Role(
        "fk_assure",
        INSURED,
        {"nom_assure": "assure", "immatriculation": "immatriculation_assure"},
    ),
    Role(
        "fk_intermediaire",
        AGENT,
        {"code_intermediaire": "codeinte"},
        label_source="intermediaire",
    ),
    Role(
        "fk_lieu_survenance",
        PLACE,
        {"code_lieusini": "lieusini"},
        label_source="lieusini",
    ),
    Role("fk_police", POLICY, {"numero_police": "numpolice"}),
    # The channel dimension holds the nature of the loss; the extracts' own "canal" column is not loaded.
    Role("fk_canal", CHANNEL, {"libelle_canal": "codnatsi"}),
    Role("fk_garantie", COVER, {"code_garantie": "codegara"}),
)

FACT_TABLE = "fait_sinistre"

# Fact columns mapped to their source columns in the extracts.
MEASURES = {"montant_reserve": "mnt_reserve", "montant_reglement": "mnt_reglement"}
TEXTS = {"motif_cloture": "motif", "user_cloture": "user_cloture"}

FOREIGN_KEYS = [role.foreign_key for role in ROLES]
FACT_COLUMNS = [*FOREIGN_KEYS, *MEASURES, *TEXTS]

# Columns of a denormalized fact, with natural keys in place of foreign keys.
NATURAL_COLUMNS = [
    *(column for role in ROLES for column in role.columns),
    *MEASURES,
    *TEXTS,
]

# Lineage identifies a fact's source (extract, file or workbook), section (sheet or delivery date) and row.
LINEAGE = {
    "source": "string",
    "section": "string",
    "row_no": "bigint",
    "received_on": "date",
    "claim": "string",
}

DATE_SOURCE_COLUMNS = [
    source for role in DATE.roles for source in role.sources.values()
]

# The reopening date is validated like the other dates, although it is not stored in the fact table.
CHECKED_DATES = [*DATE_SOURCE_COLUMNS, "date_reouverture"]

# Every extract column that the load reads.
SOURCE_COLUMNS = sorted(
    {
        source
        for role in ROLES
        for source in (*role.sources.values(), role.label_source)
        if source
    }
    | {*MEASURES.values(), *TEXTS.values()},
    key=str.upper,
)
