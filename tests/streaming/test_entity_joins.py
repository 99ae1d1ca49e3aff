from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.operators.feeds import (
    SCHEMA,
    SPEC,
    current,
    random_feed,
    deduplicate_changes_by_key,
)
from tests.support import assert_rows, create_df
from tierforge import ConfigError, Entity, EntityJoin, SilverLayer, load_silver
from tierforge.tables.writes import delete_where

ENTITIES = (
    Entity("lines", "l"),
    Entity("heads", "h", "l.key = h.key", keys=("key",)),
    Entity("rates", "r", "l.amount = r.key", keys=("key",)),
)
FEEDS = {
    entity.table: random_feed(seed, count=40) for seed, entity in enumerate(ENTITIES)
}
JOIN = EntityJoin(ENTITIES, columns=("l.id AS line", "h.id AS head", "r.id AS rate"))
TWO_ENTITY_LAYER = SilverLayer("pairs", EntityJoin(ENTITIES[:2]))


def append_to_table(warehouse, table_name, rows, schema="key int"):
    warehouse.table(table_name).append(create_df(warehouse.spark, schema, rows))


def load_incrementally(layer, warehouse):
    """Run five loads, with new rows in all source tables (twice), then in two, then in the third, then in none."""
    for run, table_names in [
        (0, FEEDS),
        (1, FEEDS),
        (2, ["lines", "rates"]),
        (2, ["heads"]),
        (3, []),
    ]:
        for name in table_names:
            append_to_table(
                warehouse,
                name,
                [change for change in FEEDS[name] if change.run == run],
                SCHEMA,
            )
        silver = load_silver(layer, warehouse)
    return silver


@pytest.mark.parametrize("mode", ["snapshot", "delta"])
def test_inner_join_writes_each_match_once_regardless_of_arrival_order(warehouse, mode):
    silver = load_incrementally(SilverLayer("joined", JOIN, mode, SPEC), warehouse)

    expected = [
        (line.id, header.id, rate.id)
        for line in FEEDS["lines"]
        if None not in (line.key, line.amount) and (line.at or mode == "snapshot")
        for header in FEEDS["heads"]
        for rate in FEEDS["rates"]
        if (header.key, rate.key) == (line.key, line.amount)
    ]
    assert_rows(silver.read(), expected)
    assert silver.metrics_since(0) == {"numOutputRows": len(expected)}


def test_upsert_join_uses_latest_change_per_key_across_runs(warehouse):
    silver = load_incrementally(
        SilverLayer("joined", JOIN._replace(join_type="left"), "upsert", SPEC),
        warehouse,
    )

    headers, rates = (
        {
            latest.key: latest.id
            for *_, latest in deduplicate_changes_by_key(FEEDS[name])
        }
        for name in ("heads", "rates")
    )
    expected = [
        (line.id, headers.get(line.key), rates.get(line.amount))
        for line in current(FEEDS["lines"])
    ]
    assert_rows(silver.read(), expected)


def test_join_is_recomputed_when_existing_rows_schema_or_definition_change(warehouse):
    append_to_table(warehouse, "lines", [(1,), (2,)])
    append_to_table(warehouse, "heads", [(1,), (2,)])
    load_silver(TWO_ENTITY_LAYER, warehouse)

    delete_where(warehouse.table("heads"), F.col("key") == 1)
    assert_rows(load_silver(TWO_ENTITY_LAYER, warehouse).read(), [(2, 2)])

    append_to_table(warehouse, "heads", [(2, "red")], "key int, colour string")
    assert_rows(
        load_silver(TWO_ENTITY_LAYER, warehouse).read(), [(2, 2, None), (2, 2, "red")]
    )

    projected_layer = replace(
        TWO_ENTITY_LAYER, source=TWO_ENTITY_LAYER.source._replace(columns=("colour",))
    )
    assert_rows(load_silver(projected_layer, warehouse).read(), [(None,), ("red",)])


def test_left_join_replaces_unmatched_row_when_match_arrives(warehouse):
    layer = replace(
        TWO_ENTITY_LAYER, source=TWO_ENTITY_LAYER.source._replace(join_type="left")
    )
    append_to_table(warehouse, "lines", [(1,)])
    for headers, expected in (([], (1, None)), ([(1,)], (1, 1))):
        append_to_table(warehouse, "heads", headers)
        assert_rows(load_silver(layer, warehouse).read(), [expected])


def test_duplicate_entity_alias_is_rejected(warehouse):
    with pytest.raises(ConfigError, match="ambiguous alias"):
        load_silver(
            SilverLayer(
                "pairs", EntityJoin((ENTITIES[0], Entity("heads", "l", "l.key > 0")))
            ),
            warehouse,
        )
