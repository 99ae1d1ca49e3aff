"""End-to-end CLI tests for a new source table, from onboarding request to gold table."""

import json
import re
from datetime import datetime

import pytest

from tests.support import assert_rows, write_parquet
from tierforge.cli import main

CHANGE_MODE_ATTRIBUTES = [
    {"namespace": "com.erp.rms", "name": "semanticType", "value": "_change_mode"}
]
COLUMNS = [
    {"name": "ID", "dataType": "INT4", "primaryKey": True},
    {"name": "/X/NAME", "dataType": "NVARCHAR"},
    {
        "name": "__Timestamp",
        "dataType": "TIMESTAMP",
        "properties": CHANGE_MODE_ATTRIBUTES,
    },
    {
        "name": "__operation_type",
        "dataType": "NVARCHAR",
        "length": 1,
        "properties": CHANGE_MODE_ATTRIBUTES,
    },
    {
        "name": "__sequence_number",
        "dataType": "DECIMAL",
        "properties": CHANGE_MODE_ATTRIBUTES,
    },
]
NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def cli(spark, warehouse, landing, tmp_path):
    global_args = [
        "--warehouse",
        warehouse.root,
        "--registry",
        tmp_path / "registry",
        "--landing-root",
        landing,
    ]
    global_args += ["--namespace", f"cli_{tmp_path.name}"]
    return lambda *command: main([*map(str, global_args), *map(str, command)], spark)


def write_changes(path, *changes):
    ids, names, operations, sequences = zip(*changes, strict=True)
    tracking_cols = {
        "__Timestamp": [NOON] * len(ids),
        "__operation_type": operations,
        "__sequence_number": sequences,
    }
    write_parquet(path, ID=ids, **{"/X/NAME": names}, **tracking_cols)


def test_onboard_register_and_run(cli, warehouse, landing, tmp_path, caplog, capsys):
    write_parquet(
        tmp_path / "requests.parquet",
        request_id=[1, 2],
        submitted_at=[NOON, NOON],
        Pipeline_Name=["sales", "sales"],
        table_name=["ERP.ITEMS", "ERP.TEXTS"],
        source_path=["ITEMS/initial/, ITEMS/delta/", "TEXTS/"],
        load_type=["scd1", "scd2"],
        silver_table=["items", "item_texts"],
        gold_sql_file=["report.sql", None],
        gold_view=["report", None],
        join_silvers=["item_texts", None],
    )
    write_parquet(
        tmp_path / "dictionaries.parquet",
        export_id=[1, 2],
        exported_at=[NOON, NOON],
        table_name=["ERP.ITEMS", "ERP.TEXTS"],
        dictionary_json=[json.dumps({"format": "PARQUET", "columns": COLUMNS})] * 2,
    )
    assert cli("onboard", tmp_path / "requests.parquet") == 0
    assert (
        cli("register", "qa", tmp_path / "dictionaries.parquet", "--pipeline", "sales")
        == 0
    )

    assert cli("check", "sales", "qa") == 1
    assert "missing SQL file 'report.sql'" in caplog.text
    (tmp_path / "registry/sql_files").mkdir()
    (tmp_path / "registry/sql_files/report.sql").write_text(
        """SELECT items.`/X/NAME` AS name, count(*) AS texts
           FROM {silver_table} items JOIN item_texts USING (ID) GROUP BY ALL"""
    )
    assert cli("check", "sales", "qa") == 0

    write_changes(
        landing / "ITEMS/initial/1.parquet", (1, "bolt", "I", 1), (2, "nut", "I", 1)
    )
    write_changes(
        landing / "TEXTS/1.parquet",
        (1, "first", "I", 1),
        (1, "second", "U", 2),
        (2, "only", "I", 1),
    )
    assert cli("run", "sales", "QA") == 0
    gold_table = "lake_qa.demo_gold.sales_report_gold"
    assert_rows(warehouse.read(gold_table), [("bolt", 2), ("nut", 1)])

    write_changes(
        landing / "ITEMS/delta/2.parquet", (1, "screw", "U", 2), (2, None, "D", 2)
    )
    assert (
        cli("run", "sales", "qa", "--stage", "silver")
        == cli("run", "sales", "qa", "--stage", "gold")
        == 0
    )
    assert_rows(warehouse.read(gold_table), [("screw", 2)])

    assert (
        cli(
            "run",
            "sales",
            "qa",
            "--reload",
            "lake_qa.demo_silver.sales_item_texts_silver",
        )
        == 0
    )
    assert warehouse.table(gold_table).last_commit().number == 1
    assert_rows(warehouse.read(gold_table), [("screw", 2)])

    assert (
        cli("show", gold_table)
        == cli("show", f"SELECT upper(name) FROM {gold_table}")
        == cli("purge-configs")
        == 0
    )
    assert re.search("screw.*SCREW", capsys.readouterr().out, re.DOTALL)


def test_invalid_config_is_not_published(cli, tmp_path, caplog):
    (tmp_path / "config.json").write_text(
        '{"pipeline_id": "sales", "environment": "qa", "layers": []}'
    )

    assert cli("add-config", "sales", "qa", tmp_path / "config.json") == 1
    assert "has no layers" in caplog.text
    assert cli("run", "sales", "qa") == 1
