import pytest

from tests.support import assert_rows, create_df
from tierforge import ColumnRule, ConfigError
from tierforge.operators.columns import (
    align_text_columns,
    apply_rules,
    conform,
    drop_nested_columns,
)


def test_column_rules_are_applied_sequentially(spark):
    rules = [
        ColumnRule("/X/NET", "`/X/NET` * 2"),
        ColumnRule("gross.total", "`/X/NET` + 1"),
    ]
    assert_rows(
        apply_rules(create_df(spark, "`/X/NET` int", [(5,)]), rules), [(10, 11)]
    )


def test_nested_columns_are_dropped_by_type(spark):
    df = create_df(
        spark,
        "a array<int>, `b.c` binary, `d.e` map<int,int>, f struct<g: int>, h date",
        [],
    )
    assert drop_nested_columns(df).columns == ["b.c", "h"]


def test_conform_reorders_casts_adds_and_drops_columns(spark):
    conformed_df = conform(
        create_df(spark, "extra int, b int", [(1, 2)]), "a date, b string"
    )
    assert conformed_df.dtypes == [("a", "date"), ("b", "string")]
    assert_rows(conformed_df, [(None, "2")])


def test_alignment_ignores_column_case_and_order_and_fills_nulls(spark):
    df = create_df(
        spark, "SIZE int, Name string, ID int", [(3, None, 1), (None, " b ", 2)]
    )
    aligned_df = align_text_columns(
        df, ["name", "size", "absent"], required=["name"], keep=["id"]
    )
    assert aligned_df.columns == ["id", "name", "size", "absent"]
    assert_rows(aligned_df, [(1, "", "3", ""), (2, " b ", "", "")])


def test_alignment_reports_all_missing_required_columns(spark):
    with pytest.raises(ConfigError, match="missing: a, c"):
        align_text_columns(
            create_df(spark, "B int", []), ["a", "b", "c"], required=["a", "b", "c"]
        )
