"""Accent folding and the two header normalization rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimstar.functions.values import quoted

# The French letters that the converter folds, and their replacements. Other accented letters are left unchanged.
ACCENTED = "éÉàÀèÈçÇôÔ"
FOLDED = "EEAAEECCOO"

_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def fold_accents_expr(text: str) -> str:
    """Return SQL for :func:`fold_accents`."""
    # Fast path for ASCII: translate works character by character, and most values are plain ASCII.
    return f"IF(octet_length({text}) = length({text}), {text}, translate({text}, '{ACCENTED}', '{FOLDED}'))"


def fold_accents(column: str) -> Column:
    """Replace the :data:`ACCENTED` letters with uppercase ASCII: ``né`` becomes ``nE``."""
    return F.expr(fold_accents_expr(quoted(column)))


def fold_text_columns(df: DataFrame) -> DataFrame:
    """Fold accents in every string column, leaving other columns unchanged."""
    return df.withColumns(
        {
            f.name: fold_accents(f.name)
            for f in df.schema
            if isinstance(f.dataType, StringType)
        }
    )


def normalize_name(column: str) -> Column:
    """Normalize a person's name for fuzzy matching by folding accents and uppercasing ASCII letters."""
    return F.translate(
        column, string.ascii_lowercase + ACCENTED, string.ascii_uppercase + FOLDED
    )


def normalize_header_expr(text: str) -> str:
    """Return SQL that normalizes a header for the converter: ``Mnt Réserve`` becomes ``MNTRSERVE``."""
    return f"upper(regexp_replace(coalesce({text}, ''), '[^a-zA-Z0-9_]', ''))"


def loaded_name_expr(text: str) -> str:
    """Return SQL that normalizes a header for the folder load: ``Mnt Réserve`` becomes ``MNT_RÉSERVE``."""
    trimmed = rf"regexp_replace(coalesce({text}, ''), r'^{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z', '')"
    return f"replace(upper({trimmed}), ' ', '_')"
