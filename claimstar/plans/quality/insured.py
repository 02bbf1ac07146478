"""Detect likely duplicate members of the insured dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.text import normalize_name, fold_accents
from claimstar.functions.values import known, present
from claimstar.operators.similarity import similar_pairs
from claimstar.sources.extracts import select_non_null, read_extracts, union_extracts
from claimstar.sources.layouts import CLOSURES, OPENINGS, REOPENINGS


def _read_insured_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_extracts(
        read_extracts(spark, data_dir, [CLOSURES, OPENINGS, REOPENINGS]),
        ["assure", "immatriculation_assure"],
    )


def accent_fold_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insured members that are distinct in a direct load but merge after the converter's accent folding."""
    insured_df = select_non_null(
        _read_insured_rows(spark, data_dir),
        {"name": present("assure"), "plate": present("immatriculation_assure")},
    )
    members_df = insured_df.groupBy("name", "plate").count()
    merged_df = members_df.groupBy(
        fold_accents("name").alias("nom_assure"),
        fold_accents("plate").alias("immatriculation"),
    ).agg(
        F.count("*").alias("members"),
        F.sum("count").alias("source_rows"),
        F.sort_array(F.collect_set("name")).alias("spellings"),
    )
    return merged_df.filter("members > 1")


def insured_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with the same license plate and an edit distance of at most 2, ignoring case and common accents."""
    names_df = select_non_null(
        _read_insured_rows(spark, data_dir),
        {"immatriculation": known("immatriculation_assure"), "name": known("assure")},
    )
    return similar_pairs(names_df, "immatriculation", "name", normalize_name("name"))
