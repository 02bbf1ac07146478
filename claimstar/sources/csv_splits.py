"""Detect record boundaries in parallel in CSV files of any size, including those with multiline fields.

Spark's built-in reader uses a single task for such a file, because a split cannot know whether it starts inside
quotes. Here each split tracks the quote state for both initial states, and the end states of the file's preceding
splits determine which one applies. Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions import csv_text
from claimstar.operators.lookup import materialize_if_large
from claimstar.storage.scratch import materialize

# A longer record would not fit in a single value, so the read fails with an error that names the file.
MAX_RECORD_BYTES = 1 << 30

_RECORD = ["file_path", "record_no"]
_SPLIT = ["file_path", "split"]
# For a split starting outside (0) or inside (1) quotes: each line's start and end quote state and running record count.
_FOLLOWED = ", ".join(
    f"continues_{case} boolean, open_{case} boolean, records_{case} bigint"
    for case in (0, 1)
)


def records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Assemble (``file_path``, ``split``, ``line``) rows into (``file_path``, ``record_no``, ``record``) rows.

    A split's lines must be consecutive within one partition. Records are numbered from 0 in each file. If a file
    ends inside quotes, its last record is truncated to its first line, whose unclosed quote gets the file rejected.
    """
    quote_state_udf = F.arrow_udf(_track_quote_states, _FOLLOWED).asNondeterministic()
    is_non_empty = F.expr("line NOT IN ('', chr(13))")
    end_states = (
        F.expr(csv_text.ends_in_quotes_expr("line", starts_in_quotes))
        for starts_in_quotes in (False, True)
    )
    line_states_df = lines_df.withColumns(
        {
            "line_no": F.monotonically_increasing_id(),
            "followed": quote_state_udf(F.xxhash64(*_SPLIT), is_non_empty, *end_states),
        }
    )
    line_states_df = materialize(
        line_states_df.select(*_SPLIT, "line_no", "line", "followed.*"), "csv-lines"
    )

    numbered_df = line_states_df.join(
        materialize_if_large(_resolve_split_offsets(line_states_df), "csv-splits"),
        _SPLIT,
    ).selectExpr(
        "*",
        f"{_select_by_quote_state_expr('records')} + shift AS record_no",
        f"{_select_by_quote_state_expr('continues')} AS continues",
        f"{_select_by_quote_state_expr('open')} AS open",
    )
    is_multiline = F.expr("(continues OR open) AND NOT record_no <=> unclosed")
    lines_by_record = numbered_df.filter(is_multiline).groupBy(*_RECORD)
    multiline_df = lines_by_record.agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(split, line_no, line))).line, chr(10))"
        )
    )
    records_df = (
        numbered_df.filter(is_non_empty & ~is_multiline & ~F.col("continues"))
        .select(*_RECORD, "line")
        .union(multiline_df)
    )
    strip_cr_expr = "string(substr(binary(line), 1, octet_length(line) - 1))"
    return records_df.selectExpr(
        *_RECORD, f"IF(endswith(line, chr(13)), {strip_cr_expr}, line) AS record"
    )


def _resolve_split_offsets(followed: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``begins_inside``), record number offset (``shift``) and ``unclosed``.

    A split either ends in a fixed quote state regardless of its initial state, preserves that state, or toggles it.
    ``unclosed`` is the number of the file's last record if that record has an unclosed quote.
    """
    running_window = "OVER (PARTITION BY file_path ORDER BY split)"
    file_window = "OVER (PARTITION BY file_path)"
    last_fixed_state = (
        f"last(IF(open_0 = open_1, int(open_0) + turns, NULL), true) {running_window}"
    )
    spanned_bytes = "sum(IF(records = 0 AND begins_inside, bytes, 0)) OVER (PARTITION BY file_path, shift)"
    size_error_expr = "raise_error(format_string('record %d of %s is too long to be held', shift, file_path))"
    return (
        followed.groupBy(*_SPLIT)
        .agg(
            *(
                F.max_by(f"open_{case}", "line_no").alias(f"open_{case}")
                for case in (0, 1)
            ),
            *(F.max(f"records_{case}").alias(f"records_{case}") for case in (0, 1)),
            F.sum(F.octet_length("line")).alias("bytes"),
        )
        .selectExpr("*", f"sum(int(open_0 AND NOT open_1)) {running_window} AS turns")
        .selectExpr(
            "*", f"(coalesce({last_fixed_state}, 0) + turns) % 2 = 1 AS ends_inside"
        )
        .selectExpr(
            "*", f"lag(ends_inside, 1, false) {running_window} AS begins_inside"
        )
        .selectExpr("*", f"{_select_by_quote_state_expr('records')} AS records")
        .selectExpr(
            "*",
            f"sum(records) {running_window} - records - 1 AS shift",
            f"IF(max_by(ends_inside, split) {file_window}, sum(records) {file_window} - 1, NULL) AS unclosed",
        )
        .selectExpr(
            *_SPLIT,
            "begins_inside",
            "unclosed",
            f"IF({spanned_bytes} > {MAX_RECORD_BYTES} AND NOT shift <=> unclosed, {size_error_expr}, shift) AS shift",
        )
    )


def _select_by_quote_state_expr(column: str) -> str:
    return f"IF(begins_inside, {column}_1, {column}_0)"


def _track_quote_states(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Yield quote states and record counts from each line's split ID, non-empty flag and end state per start state."""
    field_names = [column.split()[0] for column in _FOLLOWED.split(", ")]
    current_split = None
    for batch in batches:
        split_ids, is_non_empty, opens_quote, stays_quoted = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        chunks = []
        for start, stop in pairwise(
            [0, *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1), len(split_ids)]
        ):
            if split_ids[start] != current_split:
                current_split, state, record_counts = (
                    split_ids[start],
                    np.array([[False], [True]]),
                    np.zeros((2, 1), np.int64),
                )
            end_states = _compute_quote_states(
                state, opens_quote[start:stop], stays_quoted[start:stop]
            )
            start_states = np.hstack((state, end_states[:, :-1]))
            state, record_counts = end_states[:, -1:], record_counts[
                :, -1:
            ] + np.cumsum(is_non_empty[start:stop] & ~start_states, axis=1)
            columns = [
                column[case]
                for case in (0, 1)
                for column in (start_states, end_states, record_counts)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, field_names))
        yield pa.concat_arrays(chunks)


def _compute_quote_states(
    initial_state: np.ndarray, opens_quote: np.ndarray, stays_quoted: np.ndarray
) -> np.ndarray:
    is_toggled = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_fixed_index = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), -1)
    )
    return (
        np.where(
            last_fixed_index < 0,
            initial_state,
            (opens_quote ^ is_toggled)[last_fixed_index],
        )
        ^ is_toggled
    )
