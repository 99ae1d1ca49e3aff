"""Test that incrementally refreshed materialized views match a full recompute."""

from dataclasses import replace

import pytest

from tests.operators.feeds import SCHEMA, SPEC, random_feed
from tests.support import assert_rows, create_df
from tierforge import ConfigError, GoldLayer, build_gold
from tierforge.plans.gold import build_gold_dataframe
from tierforge.streaming.capture import extend_history, upsert_changes

PASSTHROUGH_VIEW = GoldLayer("gold", "silver", materialization="materialized_view")
RENAMED_VIEW = replace(
    PASSTHROUGH_VIEW,
    query="SELECT nullif(key, 0) AS code, at AS changed_at FROM {silver_table} WHERE amount IS DISTINCT FROM 1",
    row_by_row=True,
)
NARROW_SCHEMA = "key int, at int, amount int"


@pytest.mark.parametrize(
    ("layer", "apply"),
    [
        (PASSTHROUGH_VIEW, upsert_changes),
        (PASSTHROUGH_VIEW, extend_history),
        (RENAMED_VIEW, upsert_changes),
    ],
    ids=["current", "history", "renamed"],
)
def test_refresh_propagates_source_updates_and_deletes(spark, warehouse, layer, apply):
    feed = random_feed(5, count=40)
    for batch in (feed[:30], feed[30:]):
        apply(
            warehouse.table("silver"),
            SPEC,
            create_df(spark, SCHEMA, batch).repartition(4),
        )
        build_gold(layer, warehouse)
        assert_rows(
            warehouse.read("gold"), build_gold_dataframe(layer, warehouse).collect()
        )


def test_refresh_processes_appended_rows_once_without_affecting_other_views(
    spark, warehouse
):
    silver = warehouse.table("silver")
    silver.append(create_df(spark, NARROW_SCHEMA, [(1, 1, 0)]))
    build_gold(GoldLayer("everything", "silver", materialization="view"), warehouse)
    for rows in ([(1, 1, 0)], [(2, 1, 1), (3, 1, 0)]):
        silver.append(create_df(spark, NARROW_SCHEMA, rows))
        build_gold(RENAMED_VIEW, warehouse)

    assert_rows(warehouse.read("gold"), [(1, 1), (1, 1), (3, 1)])
    assert warehouse.table("gold").metrics_since(0) == {"numOutputRows": 3}
    assert spark.table(warehouse.catalog.name_of("everything")).count() == 4


def test_recreated_source_triggers_full_refresh(spark, warehouse):
    for key in (1, 2):
        warehouse.retire("silver")
        warehouse.table("silver").append(create_df(spark, "key int", [(key,)]))
        build_gold(PASSTHROUGH_VIEW, warehouse)
    assert_rows(warehouse.read("gold"), [(2,)])


@pytest.mark.parametrize(
    "change",
    [
        {"materialization": "table"},
        {"joins": {"b": "silver"}},
        {"partition_by": ("a",)},
    ],
)
def test_rejects_row_by_row_with_incompatible_settings(change):
    with pytest.raises(ConfigError, match="row by row"):
        replace(RENAMED_VIEW, **change).validate()
