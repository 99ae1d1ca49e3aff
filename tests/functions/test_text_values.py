import csv
import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tests.support import assert_rows, create_df
from tierforge.functions.basic import parse_flag, seconds_between, split_list
from tierforge.functions.paths import archive_folder, config_time
from tierforge.functions.text_values import count_or_zero, csv_fields, parse_text


def check(spark, column_fn, expected: dict) -> None:
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert_rows(df.select("text", column_fn(F.col("text"))), expected.items())


@pytest.mark.parametrize(
    ("type_name", "fitting", "misfits"),
    [
        (
            "int",
            {"-7": -7, "007": 7},
            [" 1", "1\n", "+1", "1.0", "2147483648", "١", ""],
        ),
        (
            "decimal(5,2)",
            {"-1.5": Decimal("-1.5"), "999": Decimal(999)},
            ["1.005", "1000", "1.", "5-", "1e1"],
        ),
        ("double", {"1e3": 1000.0, "-0.25": -0.25}, ["NaN", "1d", "1,5"]),
        ("boolean", {"TRUE": True, "false": False}, ["t", "1"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "0000-01-01", "2024", "2024-1-1"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)},
            ["2024-01-01", "2024-01-01 24:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2024-01-01T00:00:00.5": datetime(2024, 1, 1, 0, 0, 0, 500_000)},
            ["2024-01-01T00:00:00+02:00"],
        ),
    ],
)
def test_parse_text_requires_exact_format(spark, type_name, fitting, misfits):
    check(
        spark,
        lambda text: parse_text(text, DataType.fromDDL(type_name)),
        fitting | dict.fromkeys([*misfits, None]),
    )


def test_invalid_counts_default_to_zero(spark):
    check(
        spark,
        count_or_zero,
        {"5000000000": 5_000_000_000, "1.5": 0, "n/a": 0, "9" * 20: 0, None: 0},
    )


def test_csv_fields_matches_stdlib(spark):
    field_values = ["", "a", " b ", '""', '"x,y"', '"say ""hi"""', '""""', "é\\"]
    lines = [",".join(fields) for fields in itertools.product(field_values, repeat=3)]
    check(spark, csv_fields, dict(zip(lines, csv.reader(lines), strict=True)))


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    check(spark, csv_fields, dict.fromkeys(['a"b,c', '"open,c', '"a"b,c', 'a, "b"']))


def test_csv_fields_parses_very_long_quoted_field(spark):
    field = 'x"",' * 100_000
    check(spark, csv_fields, {f'"{field}",end': [field.replace('""', '"'), "end"]})


def test_split_list_trims_and_drops_empty_items_preserving_order_and_duplicates(spark):
    check(
        spark,
        split_list,
        {" b , a,,b ,\tc": ["b", "a", "b", "\tc"], " , ": [], None: []},
    )


def test_parse_flag_converts_text_to_boolean(spark):
    check(
        spark,
        parse_flag,
        {" Yes ": True, "1": True, "FALSE": False, "n": False, "maybe": None, "": None},
    )


def test_archive_root_is_sibling_of_table_folder(spark):
    expected = dict.fromkeys(
        ["/in/T", "/in/T/", "/in/T/delta/", "/in/T/initial"], "/in/_archive/T/"
    )
    check(spark, archive_folder, expected | {"/in/T/Delta": "/in/T/_archive/Delta/"})


def test_config_time_parses_only_valid_filename_timestamps(spark):
    expected = {"p_qa_20240229_235959_config.json": datetime(2024, 2, 29, 23, 59, 59)}
    check(
        spark,
        config_time,
        expected | dict.fromkeys(["p_qa_20230229_000000_config.json", "notes.json"]),
    )


def test_seconds_between_truncates_toward_zero(spark):
    df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime.min, datetime(1, 1, 1, 0, 0, 1, 999_999))],
    )
    assert_rows(
        df.select(seconds_between("a", "b"), seconds_between("b", "a")), [(1, -1)]
    )
