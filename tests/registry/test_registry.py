import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, list_relative_files, create_df
from tierforge import ConfigError
from tierforge.registry.dictionaries import parse_exports
from tierforge.registry.documents import with_inherited_settings

REQUEST_SCHEMA = """
    request_id bigint, submitted_at timestamp_ntz, pipeline_name string, table_name string, source_path string,
    load_type string, silver_table string
"""
EXPORT_SCHEMA = "export_id bigint, exported_at timestamp_ntz, table_name string, dictionary_json string"
DICTIONARY = json.dumps(
    {"columns": [{"name": "ID", "dataType": "INT4", "primaryKey": True}]}
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_config_json(source_path: str) -> str:
    bronze = {
        "name": "raw",
        "layer_type": "dlt",
        "dlt_mode": "bronze",
        "source": {"path": source_path},
    }
    return json.dumps({"pipeline_id": "p", "environment": "qa", "layers": [bronze]})


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "the registry"


def test_schema_uses_data_dictionary_and_falls_back_to_previous_config(spark):
    scope_schema = "pipeline_id string, environment string"
    layer_names = ("p_erp_t_bronze", "p_u_bronze")
    layers = [
        {"name": name, "schema": {"fields": [{"name": "OLD", "type": "int"}]}}
        for name in layer_names
    ]
    result_df = with_inherited_settings(
        create_df(
            spark,
            f"{scope_schema}, layer_name string, watermark_col string",
            [("p", "qa", name, None) for name in layer_names],
        ),
        create_df(
            spark,
            f"{scope_schema}, config_json string",
            [("p", "qa", json.dumps({"layers": layers}))],
        ),
        parse_exports(
            create_df(spark, EXPORT_SCHEMA, [(1, day(1), "ERP.T", DICTIONARY)])
        ),
    )
    assert_rows(
        result_df.selectExpr("layer_name", "hints[0].column_name"),
        zip(layer_names, ["ID", "OLD"], strict=True),
    )
