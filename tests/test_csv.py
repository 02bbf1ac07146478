"""Test CSV reads and writes against Python's ``csv`` reader. All files are synthetic, some deliberately malformed."""

import csv
import io
import random
from pathlib import Path

import pytest

from claimstar.functions import csv_text
from claimstar.functions.values import MISSING_TOKENS
from claimstar.plans.loading.files import StrictLoadError, read_flat_file
from claimstar.plans.quality.files import CombinedFiles
from claimstar.session import configured
from claimstar.sources import csv_splits
from claimstar.sources.csv_files import (
    BROKEN_QUOTING,
    NOT_UTF8,
    TOO_MANY_FIELDS,
    read_csv_file,
    read_csv_folder,
)
from claimstar.sources.csv_tables import export_csv, read_csv_export
from claimstar.sources.named_files import restore_folder, write_large_files
from tests.support import csv_records, create_df, sort_rows, collect_rows, write_files

FIELDS = [
    "",
    "007",
    " x ",
    'a "b"',
    '"',
    "a,b",
    "a\\",
    "one\ntwo",
    "\r\n\r\n",
    '"\n",\n',
    "é📎",
    "NA",
    "\n" * 40,
]
BARE_QUOTES = ['jante 17" avant\n', 'a","b\nc",d"\r\n', '"x\n",y","\n"\n', 'a""b,c"\n']


def random_file(seed: int, num_records: int) -> str:
    rng = random.Random(seed)
    buffer = io.StringIO()
    for record in [
        ["A", "b\nc", "D"],
        *(rng.choices(FIELDS, k=rng.randrange(4)) for _ in range(num_records)),
    ]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerow(record)
        buffer.write(rng.choice(["", "", "", *BARE_QUOTES]))
    return rng.choice(["", "\ufeff", "\ufeff\r\n", "\n\n"]) + buffer.getvalue()


@pytest.fixture(params=["128m", "200", "7"], ids=["whole", "split", "shredded"])
def split_size(request, spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.files.maxPartitionNum": "9",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="module")
def files() -> dict[str, str]:
    texts = {
        f"{seed}.csv": random_file(seed, num_records)
        for seed, num_records in enumerate([0, 3, 60, 60, 60, 200, 9, 30])
    }
    multiline_csv = 'A\n"' + "x,\n" * 400 + '"\n2'
    return texts | {
        "unended.csv": 'A,B\n1,"x\ny"',
        "return.csv": "A,B\n1,y\r",
        "tall.csv": multiline_csv,
    }


def test_records_match_python_reader_regardless_of_split_boundaries(
    spark, tmp_path, files, split_size
):
    records_df = read_csv_folder(spark, write_files(tmp_path, files))
    assert collect_rows(
        records_df.select("file_path", "record_no", "fields", "problem")
    ) == sort_rows(
        (name, record_no, record, None)
        for name, text in files.items()
        for record_no, record in enumerate(csv_records(text)[1:], 1)
    )


def test_parsing_csv_string_column_matches_python_reader(spark, files):
    parse_expr = f"transform({csv_text.records_expr('text')}, record -> {csv_text.fields_expr('record')})"
    parsed_df = create_df(spark, "name string, text string", files.items()).selectExpr(
        "name", parse_expr
    )
    assert collect_rows(parsed_df) == sort_rows(
        (name, csv_records(text)) for name, text in files.items()
    )


def test_maps_values_to_columns_using_per_file_headers(spark, tmp_path):
    files = {
        "a.csv": "ID,X\n1,a\n",
        "b.CSV": " x ,Id,Date clôture,X\nNA,02,d,second\nfirst\n",
        "c.csv": "ID\n",
    }
    ignored_files = {
        "notes.txt": "ID\n9\n",
        "a.csv.bak": "ID\n9\n",
        "old/a.csv": "ID\n9\n",
        "k=v/a.csv": "ID\n9\n",
    }
    wide_df = CombinedFiles(
        read_csv_folder(spark, write_files(tmp_path / "in [1]*", files | ignored_files))
    ).wide()
    assert wide_df.columns == ["file_path", "record_no", "ID", "X", "DATE_CLÔTURE"]
    assert collect_rows(wide_df) == [
        ("a.csv", 1, "1", "a", None),
        ("b.CSV", 1, "02", "second", "d"),
        ("b.CSV", 2, None, "first", None),
    ]


def test_every_missing_token_reads_as_null(spark, tmp_path):
    text = "A,B\n" + "".join(f"{token},kept\n" for token in MISSING_TOKENS)
    long_df = CombinedFiles(
        read_csv_folder(spark, write_files(tmp_path, {"a.csv": text}))
    ).long()
    assert collect_rows(long_df.groupBy("column_name", "cell").count()) == [
        ("B", "kept", len(MISSING_TOKENS))
    ]


def test_malformed_record_rejects_entire_file(spark, tmp_path, split_size):
    files = {
        "good.csv": "A,B\n1\n",
        "long.csv": "A,B\n1,2\n7,8,\n",
        "open.csv": 'A,B\n1,2\n3,"x\n4,5\n',
    }
    files |= {"title.csv": 'A,"B\n1,2\n', "trailing.csv": 'A\n"x"y\n'}
    combined = CombinedFiles(read_csv_folder(spark, write_files(tmp_path, files)))
    assert collect_rows(combined.long()) == [("good.csv", 1, "A", "1")]
    quoting_errors = [
        ("open.csv", 2, BROKEN_QUOTING),
        ("title.csv", 0, BROKEN_QUOTING),
        ("trailing.csv", 1, BROKEN_QUOTING),
    ]
    assert collect_rows(combined.rejected) == [
        ("long.csv", 2, TOO_MANY_FIELDS),
        *quoting_errors,
    ]


def test_rejects_non_utf8_files(spark, tmp_path, split_size):
    folder = write_files(tmp_path, {"good.csv": "A\nré\ufffd\n"})
    (tmp_path / "cell.csv").write_bytes("A\r\nplain\r\nréglé\r\n".encode("latin-1"))
    (tmp_path / "title.csv").write_bytes("Clôture\nplain\n".encode("latin-1"))
    combined = CombinedFiles(read_csv_folder(spark, folder))
    assert collect_rows(combined.long()) == [("good.csv", 1, "A", "ré\ufffd")]
    assert collect_rows(combined.rejected) == [
        ("cell.csv", 2, NOT_UTF8),
        ("title.csv", 0, NOT_UTF8),
    ]


def test_oversized_record_raises_but_unterminated_record_is_not_reassembled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 100)
    text = 'A,B\n1,"x\n' + "2,3\n" * 500
    write_files(tmp_path, {"unclosed.csv": text, "closed.csv": text + '"'})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records_df = read_csv_file(spark, f"{tmp_path}/unclosed.csv")
        assert collect_rows(records_df.selectExpr("size(fields)", "problem")) == [
            (2, BROKEN_QUOTING)
        ]
        with pytest.raises(Exception, match="record 1 of closed.csv is too long"):
            read_csv_file(spark, f"{tmp_path}/closed.csv").collect()


def test_strict_reader_prefers_exact_column_name_and_rejects_malformed_header(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "a.csv": "numpolice,NUMPOLICE,Motif\nlow,NA,\n,P2,x\n",
            "b.csv": 'NUMPOLICE,"MOTIF\nP3,x\n',
        },
    )
    df = read_flat_file(spark, f"{tmp_path}/a.csv", ["numpolice", "motif"])
    assert collect_rows(df) == [("a.csv", 1, "NA", None), ("a.csv", 2, "P2", "x")]
    with pytest.raises(StrictLoadError, match="b.csv: the header has broken quoting"):
        read_flat_file(spark, f"{tmp_path}/b.csv", ["numpolice"])


def test_raises_when_folder_is_missing_or_has_no_csv_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        read_csv_folder(spark, f"{tmp_path}/absent")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        read_csv_folder(
            spark, write_files(tmp_path, {"a.txt": "A\n1\n", "old/a.csv": "A\n1\n"})
        )
    assert read_csv_folder(spark, write_files(tmp_path, {"empty.csv": ""})).isEmpty()


def test_reads_hidden_files_that_spark_skips(spark, tmp_path):
    top_level_files = ["a.csv", "_b.csv", ".b.CSV", ".csv"]
    nested_files = ["old/deep/_c%41.csv"]
    folder = write_files(
        tmp_path / "in [1]",
        dict.fromkeys([*top_level_files, *nested_files, "_temporary/d.csv"], "A\n1\n"),
    )
    for subfolders, names in (
        (False, top_level_files),
        (True, top_level_files + nested_files),
    ):
        records_df = read_csv_folder(spark, folder, subfolders=subfolders)
        assert collect_rows(records_df.select("file_path", "fields")) == sort_rows(
            (name, ["1"]) for name in names
        )
    assert collect_rows(
        read_csv_file(spark, f"{folder}/_b.csv").select("file_path")
    ) == [("_b.csv",)]


def test_restore_folder_prevents_path_traversal(spark, tmp_path):
    names = ["../up.csv", "/root.csv", "a/../../b.csv", "_x.csv", "50%25 +.csv"]
    archive_df = create_df(
        spark,
        "file_path string, file_text string",
        [(name, "A\n1\n") for name in names],
    )
    assert restore_folder(archive_df, f"{tmp_path}/drop") == len(names)
    assert [path.name for path in tmp_path.iterdir()] == ["drop"]
    records_df = read_csv_folder(
        spark, f"{tmp_path}/drop", subfolders=True, escaped_names=True
    )
    assert collect_rows(records_df.select("file_path")) == sort_rows(
        (name,) for name in names
    )


def test_export_writes_standard_csv_and_replaces_previous_export(spark, tmp_path):
    texts = [*FIELDS[1:], "x\r", "#x", "\x00", 'a\x00"b', "long " * 9000]
    rows = [(str(i), text) for i, text in enumerate(texts)]
    write_files(tmp_path, {"run-notes/mine.txt": "the caller's own"})
    export_csv(
        create_df(spark, "id string, text string", [("old", "row")]), str(tmp_path)
    )
    export_csv(create_df(spark, "id string, text string", rows), str(tmp_path))
    assert collect_rows(read_csv_export(spark, str(tmp_path))) == sort_rows(rows)

    parsed_files = [
        csv_records(path.read_bytes().decode()) for path in tmp_path.rglob("*.csv")
    ]
    assert (tmp_path / "run-notes/mine.txt").exists()
    assert any(
        "old,row" in path.read_text() for path in tmp_path.glob("_replaced/*/*.csv.old")
    )
    assert {tuple(records[0]) for records in parsed_files} == {("id", "text")}
    assert sort_rows(
        record for records in parsed_files for record in records[1:]
    ) == sort_rows(rows)


def test_file_written_by_multiple_tasks_preserves_chunk_order(spark, at_scale):
    rng = random.Random(0)
    chunks_by_file = {
        "large.csv": rng.choices(FIELDS, k=5000),
        "100% é/small.csv": ["A\n", "1\n"],
        "empty.csv": [""],
    }
    rows = [
        (name, 3 * i, chunk)
        for name, chunks in chunks_by_file.items()
        for i, chunk in enumerate(chunks)
    ]
    rng.shuffle(rows)
    location = write_large_files(
        create_df(spark, "file_path string, number bigint, content string", rows),
        "files",
    )
    folder = Path(location.removeprefix("file:"))
    written_files = {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert written_files == {
        name: "".join(chunks).encode() for name, chunks in chunks_by_file.items()
    }
