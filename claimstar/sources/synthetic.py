"""Generate synthetic extracts of any size for testing the loads without real data.

Each value is a deterministic function of the seed, extract, column and row number. Rows can therefore be
generated in any order on any cluster, and duplicates are produced by recomputing the original row, without a join.
"""

from __future__ import annotations

import datetime
import zlib
from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatchcase
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.operators.sampling import uniform_int_below
from claimstar.session import run_concurrently
from claimstar.sources.csv_tables import ROWS_PER_FILE, write_csv
from claimstar.sources.layouts import EXTRACT_COLUMNS, header_name
from claimstar.storage import commits

# Extracts are generated in batches of 200 rows: 160 originals and 40 duplicates.
ORIGINALS_PER_BATCH = 160
DUPLICATES_PER_BATCH = 40

# Each task writes a file, so limit parallelism for small extracts to avoid many small files.
MIN_ROWS_PER_TASK = 25_000

FIRST_DAY = datetime.date(2020, 1, 1)
LAST_DAY = datetime.date(2029, 12, 31)

_STEMS = "bel cor dan fer gal hal jol kel lor mar nov pel quin ros sal tor val ver yl zan".split()
_INFIXES = "a e i o u an el in or ul ad ev is om ur".split()
_PREFIXES = [stem + infix for stem in _STEMS for infix in _INFIXES]
_WORD_SUFFIXES = "ble ce do fin ge la me ne que re sse te tion ve x".split()
_FIRST_NAME_SUFFIXES = "line mir na ric sie than vin".split()
_LAST_NAME_SUFFIXES = "bert det gnon lier mond nard quet reau sson vier".split()
_TOWN_SUFFIXES = "bourg court gny lac mont pont val ville".split()
_FIRMS = ("Agence", "Assurances", "Bureau", "Cabinet", "Courtage")
_PLATE_LETTERS = "ABCDEFGHJKLMNPQRSTVWXYZ"


class _RandomExprBuilder:
    """Builds SQL expressions that draw independent pseudorandom values for one column by hashing ``original``."""

    def __init__(self, seed: int, extract: str, column: str):
        self._salts = (
            zlib.crc32(f"{seed}/{extract}/{column}/{draw_index}".encode()) >> 1
            for draw_index in count()
        )

    def below(self, bound: int) -> str:
        return f"pmod(hash({next(self._salts)}, original), {bound})"

    def number(self, low: int, high: int) -> str:
        return f"({low} + {self.below(high - low + 1)})"

    def text(self, *choices: Sequence[str]) -> str:
        choice_exprs = (
            f"get(split('{' '.join(options)}', ' '), {self.below(len(options))})"
            for options in choices
        )
        return " || ".join(choice_exprs)

    def word(self, suffixes: Sequence[str]) -> str:
        return self.text(_PREFIXES, suffixes)

    def name(self, suffixes: Sequence[str]) -> str:
        return self.text([prefix.capitalize() for prefix in _PREFIXES], suffixes)

    def letters(self) -> str:
        positions = ", ".join(self.number(1, len(_PLATE_LETTERS)) for _ in range(2))
        # The lambda also stops codegen from compiling all columns into one method, which would exceed JVM size limits.
        return f"array_join(transform(array({positions}), place -> substr('{_PLATE_LETTERS}', place, 1)), '')"


# Value generators by column name pattern. The first matching pattern is used.
_VALUE_GENERATORS: dict[str, Callable[[_RandomExprBuilder], str]] = {
    "numesini": lambda rng: rng.number(100_000, 999_999),
    "code*": lambda rng: rng.number(1000, 9999),
    "*ville*": lambda rng: rng.name(_TOWN_SUFFIXES),
    "*intermediaire*": lambda rng: f"{rng.text(_FIRMS)} || ' ' || {rng.name(_LAST_NAME_SUFFIXES)}",
    "*date*": lambda rng: f"date_add(DATE '{FIRST_DAY}', {rng.number(0, (LAST_DAY - FIRST_DAY).days)})",
    "*immatriculation*": lambda rng: f"{rng.letters()} || '-' || {rng.number(100, 999)} || '-' || {rng.letters()}",
    "*assure*": lambda rng: f"{rng.name(_FIRST_NAME_SUFFIXES)} || ' ' || {rng.name(_LAST_NAME_SUFFIXES)}",
    "type_vehicule": lambda rng: rng.number(1, 5),
    "*mnt*": lambda rng: rng.number(0, 99_999),
    "*": lambda rng: rng.word(_WORD_SUFFIXES),
}


def generate_synthetic_extract(
    spark: SparkSession, extract: str, min_rows: int, seed: int = 0
) -> DataFrame:
    """Generate at least ``min_rows`` rows, in whole batches, with ``row_no``, ``is_copy`` and the extract's columns.

    Duplicates come last and are sampled with replacement from all original rows.
    """
    num_batches = -(-min_rows // (ORIGINALS_PER_BATCH + DUPLICATES_PER_BATCH))
    num_originals = num_batches * ORIGINALS_PER_BATCH
    num_rows = num_batches * (ORIGINALS_PER_BATCH + DUPLICATES_PER_BATCH)
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // MIN_ROWS_PER_TASK + 1
    )
    num_partitions = max(-(-num_rows // ROWS_PER_FILE), parallelism)
    is_duplicate = F.col("id") > num_originals
    original_id = F.when(
        is_duplicate,
        uniform_int_below(max(num_originals, 1), seed, F.lit(extract), "id") + 1,
    ).otherwise(F.col("id"))
    ids_df = spark.range(1, num_rows + 1, numPartitions=num_partitions).withColumns(
        {"is_copy": is_duplicate, "original": original_id}
    )

    def build_column_expr(column: str) -> str:
        generator = next(
            generator
            for pattern, generator in _VALUE_GENERATORS.items()
            if fnmatchcase(column, pattern)
        )
        return f"CAST({generator(_RandomExprBuilder(seed, extract, column))} AS STRING) AS {column}"

    return ids_df.selectExpr(
        "id AS row_no", "is_copy", *map(build_column_expr, EXTRACT_COLUMNS[extract])
    )


def write_synthetic_extracts(
    spark: SparkSession, location: str, min_rows: int | Mapping[str, int], seed: int = 0
) -> str:
    """Write one folder of CSV files per extract, replacing the previous output at the location.

    ``min_rows`` is a row count for each of the four extracts, or a mapping by extract. Returns the parent folder.
    """
    row_counts = (
        dict.fromkeys(EXTRACT_COLUMNS, min_rows)
        if isinstance(min_rows, int)
        else min_rows
    )
    with commits.replacing(spark, location) as folder:

        def write_extract(extract: str) -> None:
            alias_exprs = (
                f"{column} AS {header_name(column)}"
                for column in EXTRACT_COLUMNS[extract]
            )
            write_csv(
                generate_synthetic_extract(
                    spark, extract, row_counts[extract], seed
                ).selectExpr(*alias_exprs),
                f"{folder}/{extract}",
            )

        run_concurrently(spark, write_extract, row_counts)
    return folder
