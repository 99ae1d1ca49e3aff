import pytest

from tests.support import assert_rows, create_df
from tierforge import ChangeSpec, Warehouse, WriteRefused
from tierforge.streaming.capture import upsert_changes
from tierforge.tables.warehouse import BoundSql

SPEC = ChangeSpec(("key",), ("at",), delete_condition="`/X/op` = 'D'")
SCHEMA = "key int, at int, `/X/op` string"


def read_from_catalog(warehouse, table_name):
    return warehouse.spark.newSession().table(warehouse.catalog.name_of(table_name))


def test_catalog_exposes_current_rows_to_other_sessions_after_each_write_mode(
    spark, warehouse
):
    table = warehouse.table("lake.raw.t")
    table.append(create_df(spark, "a int", [(1,)]))
    table.append(create_df(spark, "a int, b string", [(2, "x")]))
    assert_rows(read_from_catalog(warehouse, "lake.raw.t"), [(1, None), (2, "x")])

    for year in (2023, 2024):
        table.overwrite(
            create_df(spark, "a int, year int", [(3, year)]), partition_by=["year"]
        )
    assert_rows(read_from_catalog(warehouse, "lake.raw.t"), [(3, 2024)])

    warehouse.retire("lake.raw.t")
    assert not warehouse.catalog.has("lake.raw.t")


def test_persistent_view_reflects_merges_and_excludes_tombstones(spark, warehouse):
    upsert_changes(
        warehouse.table("silver"),
        SPEC,
        create_df(spark, SCHEMA, [(1, 1, "I"), (2, 1, "I")]),
    )
    warehouse.create_view(
        "keys", BoundSql("SELECT key FROM source", {"source": "silver"})
    )
    upsert_changes(
        warehouse.table("silver"),
        SPEC,
        create_df(spark, SCHEMA, [(1, 2, "D"), (3, 1, "I")]),
    )

    assert_rows(read_from_catalog(warehouse, "silver"), [(2, 1, "I"), (3, 1, "I")])
    assert_rows(read_from_catalog(warehouse, "keys"), [(2,), (3,)])


def test_catalog_entry_owned_by_another_warehouse_is_not_overwritten(spark, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / name), "contested")
        for name in ("first", "second")
    )
    first.table("t").append(spark.range(1))
    with pytest.raises(WriteRefused, match="use a namespace"):
        second.table("t").append(spark.range(5))
    assert read_from_catalog(first, "t").count() == 1
