"""Read CSV files that each have their own header.

The readers return one row per data record:

``file_path``  the file's path, relative to the folder
``record_no``  the 1-based position among the file's data records
``names``      the distinct header names or, if ``wanted`` is given, the header name of each requested column
``places``     the positions of each of these names in the header, computed once per file
``fields``     the record's fields, as strings
``problem``    the parse error that invalidates the record's file, or null

A malformed header also produces a row, with ``record_no`` 0 and only its parse error. Files of any
size are read in parallel by input split (:mod:`claimstar.sources.csv_splits`).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions import csv_text
from claimstar.functions.text import loaded_name_expr
from claimstar.functions.values import MISSING_TOKENS
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.session import configured
from claimstar.sources.csv_splits import records_from_lines
from claimstar.sources.named_files import (
    copy_escaped,
    percent_decoded_expr,
    unescaped_path_expr,
)
from claimstar.storage import commits, paths
from claimstar.storage.scratch import materialize, new_scratch_location

CSV_GLOB = "*.[cC][sS][vV]"
_HIDDEN_FILE_PREFIXES = ("_", ".")

TOO_MANY_FIELDS = "more fields than the header"
BROKEN_QUOTING = "broken quoting"
NOT_UTF8 = "bytes that are not UTF-8"

# Spark's default would prevent splits below 4 MB and limit each task to a few dozen files, however small.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": str(1 << 17)}
# By default, Spark would launch one listing task per file.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

HeaderNormalizer = Callable[[str], str]

# Maps each column to read to its accepted header names, in order of preference. None selects all columns.
ColumnSelection = Mapping[str, Sequence[str]] | None


def is_landing_file(column: str = "file_path") -> Column:
    """Check whether a relative path is a top-level ``.csv`` file, ignoring case."""
    return F.col(column).rlike(r"^[^/]*\.[cC][sS][vV]\z")


def as_written(title: str) -> str:
    """Return the header name unchanged (the identity header normalizer)."""
    return title


def parse_texts(files_df: DataFrame) -> DataFrame:
    """Parse (``file_path``, ``file_text``) rows into data records, with trimmed upper-case header names."""
    lines_df = files_df.selectExpr(
        "file_path",
        "0L AS split",
        f"explode({csv_text.lines_expr('file_text')}) AS line",
    )
    return _parse_lines(lines_df, None, loaded_name_expr)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    wanted: ColumnSelection = None,
    subfolders: bool = False,
    escaped_names: bool = False,
    header_rule: HeaderNormalizer = loaded_name_expr,
) -> DataFrame:
    """Read the data records of a folder's ``.csv`` files, by default with trimmed upper-case header names.

    ``escaped_names`` unescapes the names of files written by this library. If the folder is an output location
    of the converter or the generator, the latest output is read recursively. Subfolders whose names
    start with an underscore or a dot are never read. Raises FileNotFoundError if there is no CSV file.
    """
    if (latest_output := commits.get_current_folder(spark, folder)) != folder:
        folder = latest_output
        subfolders = True
        escaped_names = True
    folder = paths.qualify_path(spark, folder)
    if not paths.exists(spark, folder):
        raise FileNotFoundError(f"no folder {folder}")
    if not subfolders and not paths.has_match(spark, folder, CSV_GLOB):
        raise FileNotFoundError(f"no CSV file in {folder}")
    scan_df = _scan_text_files(
        spark,
        [paths.escape_glob(folder) + ("" if subfolders else f"/{CSV_GLOB}")],
        CSV_GLOB,
    )
    hidden_paths = hidden_files(spark, folder, subfolders)
    if subfolders and not hidden_paths and not scan_df.inputFiles():
        raise FileNotFoundError(f"no CSV file in {folder}")
    lines_df = _select_lines(scan_df, folder, escaped_names).filter(
        F.lit(subfolders) | is_landing_file()
    )
    return _parse_lines(
        _union_hidden_files(lines_df, folder, hidden_paths), wanted, header_rule
    )


def read_csv_files(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str],
    wanted: ColumnSelection = None,
    header_rule: HeaderNormalizer = loaded_name_expr,
) -> DataFrame:
    """Read the data records of the given files in a folder."""
    folder = paths.qualify_path(spark, folder)
    visible_paths = [
        paths.escape_glob(f"{folder}/{name}")
        for name in file_names
        if not name.startswith(_HIDDEN_FILE_PREFIXES)
    ]
    lines_df = _select_lines(
        _scan_text_files(spark, visible_paths), folder, escaped_names=False
    )
    hidden_paths = [
        name for name in file_names if name.startswith(_HIDDEN_FILE_PREFIXES)
    ]
    return _parse_lines(
        _union_hidden_files(lines_df, folder, hidden_paths), wanted, header_rule
    )


def read_csv_file(
    spark: SparkSession, path: str, wanted: ColumnSelection = None
) -> DataFrame:
    """Read the data records of one file without normalizing its header."""
    if not paths.exists(spark, path):
        raise FileNotFoundError(f"no file {path}")
    folder, _, file_name = paths.qualify_path(spark, path).rpartition("/")
    return read_csv_files(spark, folder, [file_name], wanted, as_written)


def hidden_files(
    spark: SparkSession, folder: str, subfolders: bool = False
) -> list[str]:
    """List the relative paths of CSV files that Spark skips because their names start with an underscore or a dot."""
    prefixes = "".join(_HIDDEN_FILE_PREFIXES)
    subfolder_glob = ""
    hidden_paths = []
    while (
        not subfolder_glob
        or subfolders
        and paths.has_match(spark, folder, f"{subfolder_glob}*")
    ):
        hidden_paths += paths.list_matching_files(
            spark, folder, f"{subfolder_glob}[{prefixes}]{CSV_GLOB}"
        )
        hidden_paths += paths.list_matching_files(
            spark, folder, subfolder_glob + CSV_GLOB.removeprefix("*")
        )
        subfolder_glob += f"[^{prefixes}]*/"
    return hidden_paths


def select_columns(
    records_df: DataFrame,
    wanted: Iterable[str],
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Select the columns requested with ``wanted`` at read time. Missing values and absent columns are null.

    For duplicate header names, the leftmost non-missing value is used.
    """
    metadata_columns = ["file_path", "record_no", "problem"]
    selected_df = records_df.selectExpr(
        *metadata_columns,
        f"{csv_text.values_expr('fields', 'places', missing_tokens)} AS picked",
    )
    return selected_df.selectExpr(
        *metadata_columns, *csv_text.as_columns("picked", wanted)
    )


def cells() -> Column:
    """Return a record's non-missing values as a map from header name to string value."""
    map_expr = f"map_from_arrays(names, {csv_text.values_expr('fields', 'places')})"
    return F.expr(f"map_filter({map_expr}, (name, text) -> text IS NOT NULL)")


def reject_malformed_files(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records of valid files, and the rejected files with their first parse error.

    The records are staged as Parquet so that the text is parsed only once, however often they are used.
    """
    staged_df = materialize(records_df, "csv-records")
    errors_by_file = staged_df.filter(F.col("problem").isNotNull()).groupBy("file_path")
    first_errors_df = errors_by_file.agg(
        F.min(F.struct("record_no", "problem")).alias("first")
    ).select("file_path", "first.*")
    rejected_df = materialize_if_large(first_errors_df, "rejected-files")
    return (
        skew_join(
            staged_df.drop("problem"),
            rejected_df.select("file_path"),
            ["file_path"],
            "left_anti",
        ),
        rejected_df,
    )


def _relative_path_expr(folder: str) -> str:
    """Build SQL for a file's path relative to a qualified folder. Counts segments because Spark URL-encodes paths."""
    depth = len(re.findall(r"/[^/]+", re.sub(r"^[^/]*(//[^/]*)?", "", folder)))
    prefix_pattern = f"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{depth}}}/"
    return percent_decoded_expr(
        f"regexp_replace(_metadata.file_path, '{prefix_pattern}', '')"
    )


def _scan_text_files(
    spark: SparkSession, patterns: Sequence[str], file_glob: str = "*"
) -> DataFrame:
    listing_settings = {
        _LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    with configured(spark, listing_settings):
        return spark.read.load(
            list(patterns),
            "text",
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=file_glob,
        )


def _select_lines(scan_df: DataFrame, folder: str, escaped_names: bool) -> DataFrame:
    path_expr = (
        unescaped_path_expr(_relative_path_expr(folder))
        if escaped_names
        else _relative_path_expr(folder)
    )
    return scan_df.selectExpr(
        f"{path_expr} AS file_path",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def _union_hidden_files(
    lines_df: DataFrame, folder: str, hidden_paths: Sequence[str]
) -> DataFrame:
    """Append the lines of hidden files, which Spark skips, by reading copies with escaped names."""
    if not hidden_paths:
        return lines_df
    spark = lines_df.sparkSession
    scratch_dir = new_scratch_location(spark, "hidden-files")
    copy_escaped(spark, folder, hidden_paths, scratch_dir)
    return lines_df.union(
        _select_lines(
            _scan_text_files(spark, [paths.escape_glob(scratch_dir)]),
            scratch_dir,
            escaped_names=True,
        )
    )


def _parse_lines(
    lines_df: DataFrame, wanted: ColumnSelection, header_rule: HeaderNormalizer
) -> DataFrame:
    with configured(lines_df.sparkSession, _SMALL_SPLIT_SETTINGS):
        raw_records_df = records_from_lines(lines_df)
    headers_df = raw_records_df.filter("record_no = 0").selectExpr(
        "file_path", "record AS header"
    )
    layouts_df = materialize(
        _with_header_layout(headers_df, wanted, header_rule), "csv-headers"
    )
    joined_df = skew_join(
        raw_records_df.filter("record_no > 0"),
        layouts_df,
        ["file_path"],
        spread_by=["record_no"],
    )
    error_expr = f"coalesce({_parse_error_expr('record')}, IF(size(fields) > width, '{TOO_MANY_FIELDS}', NULL)) AS problem"
    records_df = joined_df.withColumn("fields", F.expr(csv_text.fields_expr("record")))
    records_df = records_df.selectExpr(
        "file_path", "record_no", "names", "places", "fields", error_expr
    )
    header_errors_df = layouts_df.selectExpr(
        "file_path", "0L AS record_no", "header_fault AS problem"
    ).filter("problem IS NOT NULL")
    return records_df.unionByName(header_errors_df, allowMissingColumns=True)


def _with_header_layout(
    headers_df: DataFrame, wanted: ColumnSelection, header_rule: HeaderNormalizer
) -> DataFrame:
    header_expr = (
        f"transform({csv_text.fields_expr('header')}, title -> {header_rule('title')})"
    )
    names_expr = (
        "array_distinct(titles)"
        if wanted is None
        else csv_text.resolve_column_names_expr("titles", wanted.values())
    )
    return (
        headers_df.selectExpr("*", f"{header_expr} AS titles")
        .selectExpr("*", f"{names_expr} AS names")
        .selectExpr(
            "* EXCEPT (header, titles)",
            f"{csv_text.header_positions_expr('titles', 'names')} AS places",
            "size(titles) AS width",
            f"{_parse_error_expr('header')} AS header_fault",
        )
    )


def _parse_error_expr(record: str) -> str:
    """Build SQL that returns a record's encoding or quoting error, or null if there is none."""
    return f"""
        CASE WHEN NOT is_valid_utf8({record}) THEN '{NOT_UTF8}'
             WHEN NOT {csv_text.well_quoted_expr(record)} THEN '{BROKEN_QUOTING}' END
    """
