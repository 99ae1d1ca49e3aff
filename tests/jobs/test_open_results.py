"""Tests for jobs with no exact SQL reference: check estimates against error bounds and round-trip config documents."""

import json
from collections import defaultdict
from itertools import product

from tests.support import assert_same_rows, run_sql
from tierforge import parse_config
from tierforge.jobs import metrics, registry, registry_sql
from tierforge.jobs.estate_sql import CURRENT_ITEMS, CURRENT_ORDERS


def test_distinct_counts_are_within_five_percent(estate):
    sql = f"""SELECT sales_org, order_id, customer_id, material_id
              FROM {CURRENT_ITEMS} JOIN {CURRENT_ORDERS} USING (order_id)"""
    items_by_org = defaultdict(list)
    for item in run_sql(sql, estate.path).to_pylist():
        items_by_org[item["sales_org"]].append(item)

    estimates = metrics.reach_metrics(estate.spark, estate.path).collect()

    assert_same_rows(
        [(row.sales_org, row.item_count) for row in estimates],
        [(k, len(v)) for k, v in items_by_org.items()],
    )
    for row in estimates:
        for entity in ("order", "customer", "material"):
            exact_count = len(
                {item[f"{entity}_id"] for item in items_by_org[row.sales_org]} - {None}
            )
            assert abs(row[f"{entity}s_estimate"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_percentiles_are_input_values_within_rank_tolerance(estate):
    sql = f"""SELECT plant, currency, list(net_value ORDER BY net_value) AS ordered
              FROM {CURRENT_ITEMS} WHERE net_value IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["plant"], row["currency"]): row["ordered"]
        for row in run_sql(sql, estate.path).to_pylist()
    }

    percentiles = metrics.item_value_percentiles(estate.spark, estate.path).collect()

    assert_same_rows(
        [row[:3] for row in percentiles],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in percentiles:
        values = groups[row.plant, row.currency]
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


def test_written_configs_include_all_layers_and_increment_version(estate):
    layers = run_sql(registry_sql.ASSEMBLED_LAYERS, estate.path).to_pylist()
    sql = "SELECT pipeline_id, environment, max(version_number) AS last FROM config_files GROUP BY ALL"
    version_rows = run_sql(sql, estate.path).to_pylist()
    latest_versions = {
        (row["pipeline_id"], row["environment"]): row["last"] for row in version_rows
    }

    files = registry.write_config_documents(estate.spark, estate.path).collect()

    configs = {
        (file.pipeline_id, file.environment): json.loads(file.config_json)
        for file in files
    }
    assert (
        len(configs)
        == len(files)
        == len({(layer["pipeline_id"], layer["environment"]) for layer in layers})
    )
    for config_key, config in configs.items():
        expected_layers = [
            layer
            for layer in layers
            if (layer["pipeline_id"], layer["environment"]) == config_key
        ]
        expected_layers.sort(
            key=lambda layer: (layer["layer_order"], layer["layer_name"])
        )
        assert (config["pipeline_id"], config["environment"]) == config_key
        assert config["version_number"] == (latest_versions.get(config_key) or 0) + 1
        for layer_config, layer in zip(config["layers"], expected_layers, strict=True):
            assert _to_assembled_layer(layer_config).items() <= layer.items()

    for file in files:
        if not file.error_count:
            parse_config(file.config_json, file.pipeline_id, file.environment)
    if estate.name == "sample":
        assert 0 < sum(file.error_count > 0 for file in files) < len(files)
        _assert_configs_preserve_definitions(configs, estate.path)


def _assert_configs_preserve_definitions(configs: dict, data_dir: str) -> None:
    sql = """SELECT * FROM config_files WHERE version_status = 'current' QUALIFY json_valid(config_json) AND
             row_number() OVER (PARTITION BY pipeline_id, environment ORDER BY version_number DESC) = 1"""
    preserved_settings = set()
    for old_file in run_sql(sql, data_dir).to_pylist():
        config = configs.get(
            (old_file["pipeline_id"], old_file["environment"]), {"layers": []}
        )
        for old_layer, new_layer in product(
            json.loads(old_file["config_json"])["layers"], config["layers"]
        ):
            for setting in ("expect_rules", "partition_cols"):
                if old_layer["name"] == new_layer["name"] and old_layer.get(setting):
                    assert len(new_layer[setting]) == len(old_layer[setting])
                    preserved_settings.add(setting)
    assert len(preserved_settings) == 2
    assert any(
        "schema" in layer for config in configs.values() for layer in config["layers"]
    )


def _to_assembled_layer(layer_config: dict) -> dict:
    mappings = layer_config.get("clean_rules") or layer_config.get(
        "transformations", {}
    ).get("mappings", [])
    return {
        "layer_name": layer_config["name"],
        "target_table": layer_config["target"]["table_name"],
        "key_columns": layer_config.get("keys", []),
        "depends_on": layer_config.get("depends_on", []),
        "sql_transform": layer_config.get("sql_transform", {}).get("query"),
        "sql_steps": [
            step.get("step_name") for step in layer_config.get("sql_steps", [])
        ],
        "mappings": [
            {"target_column": None, "transform_rule": None} | mapping
            for mapping in mappings
        ],
        "custom_transforms": [
            step.get("fn") for step in layer_config.get("custom_transforms", [])
        ],
    }
