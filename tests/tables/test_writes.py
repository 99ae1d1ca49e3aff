import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, final_plan, create_df
from tierforge import WriteRefused
from tierforge.operators.merge import upsert
from tierforge.tables import writes
from tierforge.tables.scratch import materialize

SCHEMA = "key string, mark int"


def test_only_rows_strictly_above_high_water_mark_are_appended_after_initial_load(
    spark, table
):
    writes.append_incremental(
        table, create_df(spark, SCHEMA, [("a", 5), ("b", None)]), "mark"
    )
    writes.append_incremental(
        table,
        create_df(spark, SCHEMA, [("c", 4), ("d", 5), ("e", 6), ("f", None)]),
        "mark",
    )
    assert_rows(table.read(), [("a", 5), ("b", None), ("e", 6)])


def test_high_water_mark_filter_is_pushed_down_to_scan(spark, table, capsys):
    table.append(create_df(spark, SCHEMA, [("a", 5)]))
    assert "GreaterThan(mark,5)" in final_plan(
        writes.filter_above_high_water_mark(table, table.read(), "mark"), capsys
    )


def test_high_water_mark_is_exact_during_dst_overlap(spark, table, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_overlap_df = spark.sql("SELECT TIMESTAMP '2024-10-27 01:30:00.000001Z' AS mark")
    for _ in range(2):
        writes.append_incremental(table, dst_overlap_df, "mark")
    assert table.read().count() == 1


def test_merge_upserts_latest_row_per_key_and_never_matches_null_keys(spark, table):
    writes.merge_incremental(
        table,
        create_df(spark, SCHEMA, [("a", 1), ("b", 2), (None, 2)]),
        "mark",
        ["key"],
    )
    updates_df = create_df(
        spark, SCHEMA, [("a", 3), ("a", 4), ("b", 1), ("c", 3), (None, 3)]
    )
    writes.merge_incremental(table, updates_df, "mark", ["key"])
    assert +table.metrics_since(1) == {
        "numTargetRowsInserted": 2,
        "numTargetRowsUpdated": 1,
    }

    writes.merge_incremental(table, updates_df, "mark", ["key"])
    assert_rows(table.read(), [("a", 4), ("b", 2), ("c", 3), (None, 2), (None, 3)])


def test_delete_keeps_rows_where_condition_is_null(spark, table):
    table.append(
        create_df(spark, SCHEMA, [("a", 1), ("a", None), (None, 1), ("b", 1), ("b", 1)])
    )
    for _ in range(2):
        writes.delete_where(table, F.expr("key = 'a' AND mark = 1"))

    assert_rows(table.read(), [("a", None), (None, 1), ("b", 1), ("b", 1)])
    assert +table.metrics_since(1) == {"numTargetRowsDeleted": 1}


def test_small_upsert_does_not_shuffle_unmatched_target_rows(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": 20_000})
    target_df = materialize(
        spark.range(50_000).selectExpr("string(id) AS key", "1 AS mark")
    )
    merged_df = upsert(
        target_df,
        materialize(create_df(spark, SCHEMA, [("7", 2), ("new", 2)])),
        ["key"],
    )

    plan = final_plan(merged_df, capsys)
    anti_join_plan = plan[plan.rindex("BroadcastHashJoin") :]
    assert (
        "LeftAnti" in anti_join_plan
        and "Exchange hashpartitioning" not in anti_join_plan
    )
    assert_rows(
        merged_df.groupBy("_action").count(),
        [(None, 49_999), ("updated", 1), ("inserted", 1)],
    )


def test_successive_deletes_do_not_restore_deleted_rows(spark, table):
    table.append(spark.range(4, numPartitions=4))
    for ids_to_delete, remaining_ids in (
        ([0], [1, 2, 3]),
        ([9], [1, 2, 3]),
        ([1], [2, 3]),
        ([2, 3], []),
    ):
        writes.delete_where(table, F.col("id").isin(ids_to_delete))
        assert_rows(table.read(), [(row_id,) for row_id in remaining_ids])


def test_update_applies_only_to_rows_matching_condition_and_join_key(spark, table):
    table.append(create_df(spark, SCHEMA, [("a", 1), ("a", 9), ("b", 1), (None, 1)]))
    source_df = create_df(spark, "key string, bonus int", [("a", 10), (None, 20)])
    writes.update_where(
        table,
        F.col("mark") < 5,
        {"mark": F.expr("mark + bonus")},
        source_df,
        on=["key"],
    )
    assert_rows(table.read(), [("a", 11), ("a", 9), ("b", 1), (None, 1)])


def test_replacing_non_empty_scope_requires_overwrite_flag(spark, table):
    writes.replace_scopes(
        table, create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1)]), ["key"]
    )
    source_df = create_df(spark, SCHEMA, [("a", 3), ("c", 1)])

    with pytest.raises(WriteRefused, match="already has rows"):
        writes.replace_scopes(table, source_df, ["key"])
    assert table.last_commit().number == 1

    assert_rows(
        writes.replace_scopes(table, source_df, ["key"], overwrite=True), [("a", 2)]
    )
    writes.replace_scopes(table, source_df, ["key"], overwrite=True)
    assert_rows(table.read(), [("a", 3), ("b", 1), ("c", 1)])
