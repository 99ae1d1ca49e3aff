import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df
from tierforge import (
    ChangeSpec,
    ColumnRule,
    ConfigError,
    Entity,
    EntityJoin,
    SilverLayer,
    Warehouse,
    WriteRefused,
    load_silver,
)
from tierforge.tables.writes import delete_where

SCHEMA = "key int, at int, op string"
SPEC = ChangeSpec(("key",), ("at",), delete_condition="op = 'D'")
FIRST_BATCH = [(1, 5, "D"), (2, 1, "I"), (2, None, "U")]
SECOND_BATCH = [(1, 3, "U"), (2, 2, None), (None, 9, "I")]
EXPECTED_ROWS_BY_MODE = {
    "snapshot": FIRST_BATCH + SECOND_BATCH,
    "delta": [row for row in FIRST_BATCH + SECOND_BATCH if row[1]],
    "upsert": [(2, 2, None)],
    "history": [(1, 3, "U", 3, 5), (2, 1, "I", 1, 2), (2, 2, None, 2, None)],
}


def append_to_table(warehouse, rows, table_name="bronze", schema=SCHEMA):
    warehouse.table(table_name).append(create_df(warehouse.spark, schema, rows))


def test_bronze_rewrite_does_not_reprocess_rows(warehouse):
    append_to_table(warehouse, FIRST_BATCH)
    load_silver(SilverLayer("silver", "bronze"), warehouse)
    delete_where(warehouse.table("bronze"), F.col("key") == 1)
    append_to_table(warehouse, SECOND_BATCH)
    assert_rows(
        load_silver(SilverLayer("silver", "bronze"), warehouse).read(),
        FIRST_BATCH + SECOND_BATCH,
    )


def test_initial_load_reads_current_bronze_snapshot(warehouse):
    append_to_table(warehouse, FIRST_BATCH)
    delete_where(warehouse.table("bronze"), F.col("key") == 1)
    append_to_table(warehouse, SECOND_BATCH)
    assert_rows(
        load_silver(SilverLayer("silver", "bronze"), warehouse).read(),
        FIRST_BATCH[1:] + SECOND_BATCH,
    )


@pytest.mark.parametrize("mode", ["upsert", "history"])
def test_schema_evolves_when_column_is_added_to_bronze(warehouse, mode):
    layer = SilverLayer("silver", "bronze", mode, SPEC)
    append_to_table(warehouse, [(1, 1, "I")])
    load_silver(layer, warehouse)
    append_to_table(warehouse, [(2, 1, "I", "red")], schema=f"{SCHEMA}, colour string")
    assert_rows(
        load_silver(layer, warehouse).read().select("key", "colour"),
        [(1, None), (2, "red")],
    )


def test_mappings_apply_before_sequencing_and_delete_detection(warehouse):
    append_to_table(
        warehouse, [(1, 1, "I"), (1, None, "d"), (2, 1, "d"), (2, None, "i")]
    )
    mappings = (ColumnRule("op", "upper(op)"), ColumnRule("at", "coalesce(at, 9)"))
    assert_rows(
        load_silver(
            SilverLayer("silver", "bronze", "upsert", SPEC, mappings), warehouse
        ).read(),
        [(2, 9, "I")],
    )


def test_mappings_apply_before_sequencing_and_delete_detection_in_joins(warehouse):
    append_to_table(
        warehouse, [(1, 1, "I"), (1, None, "d"), (2, 1, "d"), (2, None, "i")], "lines"
    )
    append_to_table(warehouse, [(2, 4, "I")], "heads")
    join = EntityJoin(
        (Entity("lines", "l"), Entity("heads", "h", "l.key = h.key", keys=("key",)))
    )
    mappings = (
        ColumnRule("op", "upper(op)"),
        ColumnRule("at", "coalesce(at, 9)"),
        ColumnRule("lag", "at - h_at"),
    )
    silver = load_silver(
        SilverLayer("joined", join, "upsert", SPEC, mappings), warehouse
    )
    assert_rows(silver.read(), [(2, 9, "I", 2, 4, "I", 5)])


def test_late_arriving_match_updates_previously_joined_rows(warehouse):
    entities = (
        Entity("lines", "l"),
        Entity("heads", "h", "l.key = h.key", keys=("key",)),
    )
    layer = SilverLayer(
        "joined", EntityJoin(entities, "left", ("l.key", "h.at")), "upsert", SPEC
    )
    append_to_table(warehouse, [(1, 1, "I"), (1, 2, "U"), (2, 1, "D")], "lines")
    append_to_table(warehouse, [], "heads")
    assert_rows(load_silver(layer, warehouse).read(), [(1, None)])

    append_to_table(warehouse, [(1, 7, "I"), (1, 8, "D")], "heads")
    assert_rows(load_silver(layer, warehouse).read(), [(1, 8)])

    append_to_table(warehouse, [(3, 1, "I")], "lines")
    assert_rows(load_silver(layer, warehouse).read(), [(1, 8), (3, None)])
    assert +warehouse.table("joined").metrics_since(2) == {"numTargetRowsInserted": 1}


@pytest.mark.parametrize(
    "change",
    [{"mode": "history"}, {"changes": replace(SPEC, keys=("op",))}],
    ids=["mode", "key"],
)
def test_changing_mode_or_keys_after_initial_load_is_rejected(warehouse, change):
    layer = SilverLayer("silver", "bronze", "upsert", SPEC)
    append_to_table(warehouse, FIRST_BATCH)
    load_silver(layer, warehouse)
    with pytest.raises(WriteRefused, match="new name"):
        load_silver(replace(layer, **change), warehouse)


def test_load_cannot_resume_on_table_copied_without_checkpoint(
    spark, warehouse, tmp_path
):
    append_to_table(warehouse, FIRST_BATCH)
    load_silver(SilverLayer("silver", "bronze"), warehouse)
    copied_root = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(WriteRefused, match="is gone"):
        load_silver(SilverLayer("silver", "bronze"), Warehouse(spark, str(copied_root)))


@pytest.mark.parametrize(
    ("lacking", "problem"),
    [("keys", "needs keys"), ("sequence_by", "needs a sequence column")],
)
def test_cdc_requires_keys_and_sequence_column(warehouse, lacking, problem):
    with pytest.raises(ConfigError, match=problem):
        load_silver(
            SilverLayer("silver", "bronze", "upsert", replace(SPEC, **{lacking: ()})),
            warehouse,
        )
