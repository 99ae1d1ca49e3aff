from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df
from tierforge import (
    ColumnRule,
    ConfigError,
    CustomTransform,
    GoldLayer,
    SqlStep,
    Warehouse,
    WriteRefused,
    build_gold,
)
from tierforge.tables.writes import delete_where

SILVER = "lake.silver.sales"
NAMES = "lake.silver.names"


@pytest.fixture(autouse=True)
def silver(spark, warehouse):
    warehouse.table(NAMES).append(create_df(spark, "id int, name string", [(1, "one")]))
    append_sales(warehouse, (1, 10), (2, 20))


def append_sales(warehouse, *rows):
    warehouse.table(SILVER).append(
        create_df(warehouse.spark, "id int, amount int", rows)
    )


def build_and_read_gold(warehouse, query=None, registered=None, **options):
    build_gold(GoldLayer("gold", SILVER, query, **options), warehouse, registered)
    return warehouse.read("gold")


def doubled(df):
    return df.withColumn("amount", F.col("amount") * 2)


def test_sql_resolves_aliases_and_qualified_names_outside_literals_and_comments(
    warehouse,
):
    query = f"""
        SELECT sales.id, a.name, b.name AS again, '{{silver_table}} FROM {NAMES}' AS text -- isn't {{silver_table}}
        FROM {{silver_table}} JOIN labels a USING (id) JOIN {NAMES} b USING (id) ;
    """
    assert_rows(
        build_and_read_gold(warehouse, query, joins={"labels": NAMES}),
        [(1, "one", "one", f"{{silver_table}} FROM {NAMES}")],
    )


@pytest.mark.parametrize("materialization", ["table", "view", "materialized_view"])
def test_sql_supports_recursive_cte(warehouse, materialization):
    query = """
        WITH RECURSIVE steps (n) AS (SELECT max(id) FROM {silver_table} UNION ALL SELECT n - 1 FROM steps WHERE n > 1)
        SELECT n, name FROM steps LEFT JOIN labels ON id = n
    """
    gold_df = build_and_read_gold(
        warehouse, query, joins={"labels": NAMES}, materialization=materialization
    )
    assert_rows(gold_df, [(2, None), (1, "one")])


def test_cte_with_same_name_does_not_shadow_source_table(warehouse):
    query = "WITH Sales AS (SELECT 1 AS id) SELECT amount FROM sales JOIN {silver_table} USING (id)"
    assert_rows(build_and_read_gold(warehouse, query), [(10,)])


def test_warns_when_sql_does_not_reference_source(warehouse, caplog):
    build_and_read_gold(warehouse, "SELECT 1 AS one")
    assert "lacks {silver_table}" in caplog.text


def test_steps_mappings_and_transforms_run_in_order_without_storing_intermediates(
    warehouse,
):
    gold_df = build_and_read_gold(
        warehouse,
        steps=(
            SqlStep("SELECT sum(amount) AS amount FROM amounts", order=2),
            SqlStep(
                "SELECT amount FROM {silver_table}", output_view="amounts", order=1
            ),
        ),
        mappings=(ColumnRule("amount", "amount + 1"),),
        transforms=(
            CustomTransform("less", order=20),
            CustomTransform("doubled", order=10, module=__name__),
        ),
        registered={"less": lambda df: df.selectExpr("amount - 2 AS amount")},
    )
    assert_rows(gold_df, [(60,)])
    assert not warehouse.has("amounts")


def test_rejects_unknown_transform(warehouse):
    with pytest.raises(ConfigError, match="'absent' is unknown"):
        build_and_read_gold(warehouse, transforms=(CustomTransform("absent"),))


def test_appending_twice_doubles_row_count(warehouse):
    build_and_read_gold(warehouse, load_type="append")
    assert build_and_read_gold(warehouse, load_type="append").count() == 4


def test_view_is_not_materialized_and_reflects_silver_across_sessions(spark, warehouse):
    build_and_read_gold(
        warehouse, "SELECT id FROM {silver_table}", materialization="view"
    )
    append_sales(warehouse, (3, 30))

    assert not warehouse.is_stored("gold")
    assert_rows(spark.table(warehouse.catalog.name_of("gold")), [(1,), (2,), (3,)])
    assert_rows(
        Warehouse(spark.newSession(), warehouse.root).read("gold"), [(1,), (2,), (3,)]
    )


def test_materialized_view_is_replaced_only_when_definition_changes(warehouse):
    layer = GoldLayer(
        "gold",
        SILVER,
        "SELECT id, amount FROM {silver_table}",
        materialization="materialized_view",
    )
    variants = [
        layer,
        replace(layer, query=f" {layer.query};\n"),
        replace(layer, partition_by=("id",)),
    ]
    assert [build_gold(variant, warehouse) for variant in variants] == [
        "create",
        "refresh",
        "replace",
    ]


def test_passthrough_view_refreshes_incrementally_while_silver_is_append_only(
    warehouse,
):
    build_and_read_gold(warehouse, materialization="materialized_view")
    append_sales(warehouse, (3, 30))
    assert_rows(
        build_and_read_gold(warehouse, materialization="materialized_view"),
        [(1, 10), (2, 20), (3, 30)],
    )
    assert warehouse.table("gold").last_commit().metrics == {"numOutputRows": 1}

    delete_where(warehouse.table(SILVER), F.col("id") < 3)
    assert_rows(
        build_and_read_gold(warehouse, materialization="materialized_view"), [(3, 30)]
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [("table", "materialized_view"), ("table", "view"), ("view", "table")],
)
def test_rejects_changing_materialization_of_existing_target(warehouse, first, second):
    build_and_read_gold(warehouse, materialization=first)
    with pytest.raises(WriteRefused):
        build_and_read_gold(warehouse, materialization=second)
