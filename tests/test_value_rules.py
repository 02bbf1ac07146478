"""Tests for parsing and normalizing raw strings. All inputs are synthetic, and many are deliberately malformed."""

import datetime
import itertools
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from claimstar.functions import dates, text, values
from claimstar.sources.extracts import union_extracts, union_by_name
from tests.support import day, create_df, collect_rows


def read(spark, rule, raw_values) -> dict:
    df = spark.createDataFrame([(raw,) for raw in raw_values], "text string")
    return dict(collect_rows(df.select("text", rule("text"))))


def assert_parses(spark, rule, expected: dict) -> None:
    assert read(spark, rule, expected) == expected


def test_missing_tokens_require_exact_match(spark):
    preserved = ["none", "Null", "0", " ", "NA ", "na", "007"]
    assert_parses(
        spark,
        values.present,
        dict.fromkeys([None, *values.MISSING_TOKENS]) | {raw: raw for raw in preserved},
    )


def test_known_maps_placeholders_to_null(spark):
    assert_parses(
        spark,
        values.known,
        dict.fromkeys([*values.PLACEHOLDERS, "NA", None]) | {"00": "00", "unk": "unk"},
    )


def test_amount_parsing_matches_python_decimal(spark):
    def expected_amount(raw: str) -> Decimal | None:
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *", raw, re.ASCII
        ):
            return None
        rounded = Decimal(raw).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
        )
        return rounded if abs(rounded) < 10**16 else None

    mantissas = [
        "12.345",
        "0.005",
        "0.004999",
        ".5",
        "7.",
        ".",
        "",
        "0",
        "0.000",
        "1,234",
        "١٢",
        "NaN",
        "1 2",
        "1d",
    ]
    mantissas += [
        "9999999999999999.994",
        "9999999999999999.995",
        "0" * 50 + "1",
        "1." + "4" * 60,
        "1" * 60,
    ]
    mantissas += ["0." + "0" * 50 + "15"]
    exponents = [
        "",
        "e3",
        "E-02",
        "e+15",
        "e52",
        "e-50",
        "e99",
        "e-99",
        "e100",
        "e",
        " ",
        "\n",
    ]
    raw_values = map(
        "".join, itertools.product(["", "-", " +", "\t", "--"], mantissas, exponents)
    )
    assert_parses(
        spark, values.amount, {raw: expected_amount(raw) for raw in raw_values}
    )


def test_lenient_date_parser_accepts_only_year_month_day(spark):
    invalid = [
        "05/01/2024",
        "20240105",
        "2024-01",
        "2024",
        "2024-01-05 10:11:12",
        " 2024-01-05",
        "2024-01-05\n",
    ]
    invalid += [
        "2023-02-29",
        "2024-13-01",
        "abc",
        "",
        None,
        "9999-12-31",
        "1677-09-21",
        "2262-04-12",
        "٢٠٢٤-01-05",
    ]
    valid = {
        raw: day(raw)
        for raw in ["2024-02-29", "1677-09-22", "2262-04-11", "1900-01-01"]
    }
    assert_parses(
        spark,
        dates.iso_day,
        dict.fromkeys(invalid) | valid | {"2024-1-5": day("2024-01-05")},
    )


def test_unknown_date_sentinel_maps_to_null(spark):
    assert_parses(
        spark,
        dates.known_day,
        {"1900-01-01": None, "1900-1-1": None, "1900-1-2": day("1900-01-02")},
    )


def test_strict_date_parser_accepts_additional_formats(spark):
    january_fifth_cases = dict.fromkeys(
        ["2024-1-5", "  2024-01-05 ", "2024-01-05 23:59:59", "20240105", "01/05/2024"],
        day("2024-01-05"),
    )
    other_cases = {
        "2024-02": day("2024-02-01"),
        "05/01/2024": day("2024-05-01"),
        "13/01/2024": day("2024-01-13"),
    }
    invalid = [
        "2024-01-05 24:00:00",
        "2024-01-05T10:00:00",
        "20240230",
        "2024-13",
        "2024",
        "13/13/2024",
        "02/30/2024",
    ]
    invalid += ["1/5/2024", "00/05/2024", "9999-12-31", "31/12/9999", "1677-09", "NA"]
    assert_parses(
        spark, dates.any_day, january_fifth_cases | other_cases | dict.fromkeys(invalid)
    )


def test_inferred_date_format_rejects_other_formats(spark):
    cases = [
        ("13/01/2024", "DD/MM/YYYY", "05/01/2024", "2024-01-05"),
        ("13/01/2024", "DD/MM/YYYY", "2024-01-05", None),
        ("5/1/2024", "MM/DD/YYYY", "05/02/2024", "2024-05-02"),
        ("05-01-2024", "MM-DD-YYYY", "12-31-2024", "2024-12-31"),
        ("2024/01/05", "YYYY/MM/DD", "2024/2/29", "2024-02-29"),
        (
            "2024-01-05T10:11:12",
            "YYYY-MM-DDThh:mm:ss",
            "2024-01-06T23:59:59",
            "2024-01-06",
        ),
        ("2024-1-5", dates.ISO, "2024-01-05 10:11:12", None),
        (" 31.1.2024", "padded DD.MM.YYYY", "1.2.2024 ", "2024-02-01"),
        ("2024-01", "YYYY-MM", "2024-03", "2024-03-01"),
        ("9999-12-31", dates.ISO, "9999-12-31", None),
        ("soon", None, "05/01/2024", "2024-05-01"),
    ]
    raw_df = create_df(
        spark,
        "first string, text string",
        [(sample, raw) for sample, _, raw, _ in cases],
    )
    inferred_df = raw_df.withColumn("spelling", dates.infer_date_format("first"))
    parsed_df = inferred_df.select(
        "first",
        "spelling.name",
        "text",
        dates.parse_date_with_format("text", "spelling").cast("string"),
    )
    assert set(collect_rows(parsed_df)) == set(cases)


def test_calendar_attributes_match_python_datetime(spark):
    days = [
        dates.UNKNOWN_DATE,
        *(day("2023-12-25") + datetime.timedelta(offset) for offset in range(380)),
    ]
    df = create_df(spark, "day date", [(d,) for d in days]).withColumns(
        dates.calendar_attributes("day")
    )
    assert set(collect_rows(df)) == {
        (d, d.year, (d.month + 2) // 3, d.month, d.day, d.isoweekday()) for d in days
    }


def test_accent_folding_replaces_ten_letters_in_string_columns_only(spark):
    df = create_df(
        spark, "`a.b` string, n int", [("né À l'Élève çà ô ù ê e\u0301", 1), (None, 2)]
    )
    assert set(collect_rows(text.fold_text_columns(df))) == {
        ("nE A l'ElEve CA O ù ê e\u0301", 1),
        (None, 2),
    }


def test_converter_strips_accented_letters_and_spaces_from_headers(spark):
    expected = {
        "Numéro Police": "NUMROPOLICE",
        "FLAG / HP": "FLAGHP",
        "date_decl.": "DATE_DECL",
        None: "",
    }
    assert_parses(
        spark, lambda name: F.expr(text.normalize_header_expr(name)), expected
    )


def test_load_header_normalization_matches_python_strip_and_upper(spark):
    headers = [
        " Date Ouverture ",
        "Numéro",
        "a  b",
        "\xa0x\t",
        "straße",
        "a\tb",
        "\u3000",
        "\x1fa\x85",
        "\u200ba",
        "ǆ",
    ]
    expected = {header: header.strip().upper().replace(" ", "_") for header in headers}
    assert_parses(spark, lambda name: F.expr(text.loaded_name_expr(name)), expected)


def test_digest_distinguishes_rows_with_identical_concatenation(spark):
    rows = list(itertools.product([None, "", "a", "aa", "\xfe", "\xff", ","], repeat=3))
    digests_df = create_df(spark, "a string, b string, c string", rows * 2).select(
        values.digest(["a", "b", "c"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_union_matches_columns_by_name_not_position(spark):
    first_df = create_df(spark, "id string, x string", [("1", "a")])
    second_df = create_df(spark, "x string, key string, z string", [("b", "2", "c")])
    assert collect_rows(union_by_name([first_df, second_df])) == [
        ("1", "a", None, None),
        (None, "b", "2", "c"),
    ]
    union_df = union_extracts(
        {"one": first_df, "two": second_df},
        ["id", "x", "y"],
        aliases={"key": "id", "z": "x"},
    )
    assert collect_rows(union_df) == [("one", "1", "a", None), ("two", "2", "b", None)]
