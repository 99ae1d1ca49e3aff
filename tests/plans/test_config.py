import json
from datetime import timedelta

import pytest

from tierforge import (
    ChangeSpec,
    ConfigError,
    DatabaseSource,
    Entity,
    Expectation,
    parse_config,
)

BRONZE = {
    "name": "raw",
    "layer_type": "dlt",
    "dlt_mode": "bronze",
    "source": {"path": "T/initial/, s3a://bucket/T/delta/"},
    "target": {"table_name": "lake.bronze.t"},
    "keys": ["id"],
    "sequence_by": "__Timestamp",
    "sequence_col": "__SEQUENCE_NUMBER",
}
SILVER = {
    "name": "clean",
    "layer_type": "dlt",
    "source": {"table_name": "raw"},
    "keys": "id",
}
GOLD = {"name": "report", "layer_type": "spark", "source": {"table_name": "raw"}}


def parse_test_config(*layers, **overrides):
    config_json = json.dumps(
        {"pipeline_id": "p", "environment": "qa", "layers": layers} | overrides
    )
    return parse_config(config_json, "p", "qa", landing_root="/in")


def problems(*layers, **overrides) -> list[str]:
    with pytest.raises(ConfigError) as exc_info:
        parse_test_config(*layers, **overrides)
    return exc_info.value.problems


def test_relative_paths_resolve_against_landing_root_and_expectations_default_to_warn():
    (bronze,) = parse_test_config(
        BRONZE
        | {"expect_rules": [{"name": "set", "constraint": "id > 0", "action": None}]}
    ).layers
    assert bronze.source.paths == ("/in/T/initial/", "s3a://bucket/T/delta/")
    assert bronze.expectations == (Expectation("set", "id > 0", "warn"),)


def test_silver_inherits_sequence_columns_from_bronze():
    _, silver = parse_test_config(BRONZE, SILVER | {"dlt_mode": "upsert"}).layers
    assert silver.source == "lake.bronze.t"
    assert silver.changes == ChangeSpec(("id",), ("__timestamp", "__sequence_number"))


@pytest.mark.parametrize(
    ("settings", "mode"),
    [
        ({}, "snapshot"),
        ({"dlt_mode": "full"}, "snapshot"),
        ({"dlt_mode": "snapshot", "load_type": "scd1"}, "upsert"),
        ({"load_type": "delta_merge"}, "upsert"),
        ({"load_type": "scd2"}, "history"),
        ({"dlt_mode": "delta"}, "delta"),
    ],
)
def test_silver_mode_is_resolved_from_dlt_mode_and_load_type(settings, mode):
    assert parse_test_config(BRONZE, SILVER | settings).layers[1].mode == mode


def test_parses_database_sources_and_entity_joins():
    strategy = {"watermark_column": "changed", "lookback_window": "1"}
    jdbc_source = {
        "type": "jdbc",
        "dbtable": "heads",
        "connection": {"url": "jdbc:x"},
        "incremental_strategy": strategy,
    }
    heads_config = {
        "name": "heads",
        "layer_type": "dlt",
        "dlt_mode": "bronze",
        "source": jdbc_source,
        "keys": ["no"],
    }
    join_source = {
        "type": "bronze_join",
        "tables": ["lake.bronze.t", "heads"],
        "join_on": "t.no = heads.no",
    }

    _, jdbc_layer, join_layer = parse_test_config(
        BRONZE,
        heads_config,
        SILVER | {"dlt_mode": "bronze_join", "source": join_source},
    ).layers

    assert jdbc_layer.source == DatabaseSource(
        "heads", "jdbc:x", "changed", timedelta(days=1)
    )
    assert join_layer.source.entities[1] == Entity(
        "heads", "heads", "t.no = heads.no", ("no",)
    )


@pytest.mark.parametrize("owner", [{"pipeline_id": "other"}, {"environment": "prod"}])
def test_rejects_config_for_different_pipeline_or_environment(owner):
    assert "not to p in qa" in problems(BRONZE, **owner)[0]


@pytest.mark.parametrize("text", ['{"pipeline_id": "p"', "[]"])
def test_rejects_malformed_or_non_object_json(text):
    with pytest.raises(ConfigError):
        parse_config(text, "p", "qa")


def test_all_validation_errors_are_reported_together():
    layers = [
        BRONZE,
        SILVER | {"dlt_mode": "weekly"},
        SILVER | {"name": "keyless", "dlt_mode": "history", "keys": []},
    ]
    assert problems(*layers) == [
        "'clean' has the unknown mode 'weekly'",
        "'keyless' needs keys",
    ]


@pytest.mark.parametrize(
    ("layer", "problem"),
    [
        (BRONZE, "written by several layers"),
        (
            BRONZE | {"target": {}, "source": {"format": "avro", "path": "x"}},
            "unknown format 'avro'",
        ),
        (
            BRONZE
            | {
                "target": {},
                "expect_rules": [{"name": "r", "constraint": "a", "action": "skip"}],
            },
            "'skip'",
        ),
        (SILVER | {"source": {"table_name": "absent"}}, "unknown bronze 'absent'"),
        (
            SILVER | {"source": {"type": "bronze_join", "tables": ["raw", "raw"]}},
            "without a join condition",
        ),
        (SILVER | {"source": "raw"}, "'clean' is malformed"),
        (SILVER | {"layer_type": "notebook"}, "unknown layer type 'notebook'"),
        (GOLD | {"name": "../report"}, "invalid name"),
        (GOLD | {"materialization": "cube"}, "unknown materialization"),
        (GOLD | {"materialization": "view", "load_type": "append"}, "must be full"),
        (
            GOLD | {"materialization": "materialized_view", "load_type": "append"},
            "must be full",
        ),
        (GOLD | {"load_type": "delta"}, "needs a watermark"),
        (GOLD | {"load_type": "delta_merge", "sequence_by": "at"}, "needs merge keys"),
        (
            GOLD | {"join_sources": [{"alias": "a b", "entity": "raw"}]},
            "invalid alias 'a b'",
        ),
        (
            GOLD | {"join_sources": [{"alias": "a", "entity": "absent"}]},
            "unknown layer 'absent'",
        ),
        (
            GOLD
            | {
                "join_sources": [
                    {"alias": "a", "entity": "raw"},
                    {"alias": "a", "entity": "b"},
                ]
            },
            "two tables",
        ),
        (GOLD | {"sql_transform": {"file": "absent.sql"}}, "missing SQL file"),
        (
            GOLD | {"expect_rules": [{"name": "r", "constraint": "false"}]},
            "cannot honour the setting 'expect_rules'",
        ),
        (
            SILVER | {"custom_transforms": [{"fn": "tidy"}]},
            "cannot honour the setting 'custom_transforms'",
        ),
        (
            SILVER | {"delete_condition": "true"},
            "cannot honour the setting 'delete_condition'",
        ),
        (
            BRONZE | {"target": {}, "source": {"path": "x", "heder": False}},
            "cannot honour the setting 'heder'",
        ),
        (
            BRONZE | {"target": {}, "source": {"path": "x", "options": {"quote": "'"}}},
            "the option 'quote'",
        ),
    ],
)
def test_rejects_invalid_layers(layer, problem):
    (error_message,) = problems(BRONZE, layer)
    assert problem in error_message


def test_metric_source_must_be_gold_layer():
    metric = {"metric_name": "m", "source_gold": "raw", "expression": "count(*)"}
    assert problems(BRONZE, metrics=[metric]) == [
        "'m' reads the unknown gold layer 'lake.bronze.t'"
    ]
