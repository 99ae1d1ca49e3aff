import os
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tests.support import (
    assert_rows,
    list_relative_files,
    create_df,
    write_lines,
    write_parquet,
)
from tierforge import (
    BronzeLayer,
    ColumnRule,
    ConfigError,
    Expectation,
    ExpectationFailed,
    FileLedger,
    FileSource,
    load_bronze,
    schema_hints,
)
from tierforge.operators.expectations import summarize_expectations
from tierforge.session import utc_now
from tierforge.sources.archive import LAYER_DEFINITIONS

NOON = datetime(2024, 1, 1, 12)


def make_bronze_layer(*paths, **source_options) -> BronzeLayer:
    return BronzeLayer("bronze", FileSource(tuple(map(str, paths)), **source_options))


def test_files_are_ingested_exactly_once_regardless_of_modification_time(
    warehouse, landing
):
    write_parquet(landing / "first.parquet", n=[1, 1])
    load_bronze(make_bronze_layer(landing), warehouse)
    write_parquet(landing / "deep/er/late.parquet", n=[2])
    os.utime(landing / "deep/er/late.parquet", (1e9, 1e9))
    for _ in range(2):
        bronze = load_bronze(make_bronze_layer(landing), warehouse)

    assert_rows(
        bronze.read().selectExpr("n", "_ingestion_time IS NOT NULL"),
        [(1, True), (1, True), (2, True)],
    )
    assert bronze.last_commit().number == 2


def test_unlisted_sibling_directories_are_ignored(warehouse, tmp_path):
    parent = tmp_path / "odd [name], {really}"
    for subdir in ("initial", "delta", "deltas", "resend"):
        write_parquet(parent / subdir / "part.parquet", folder=[subdir])

    load_bronze(make_bronze_layer(parent / "initial", f"{parent}/delta/"), warehouse)
    bronze = load_bronze(
        make_bronze_layer(parent / "delta", parent / "initial"), warehouse
    )
    assert_rows(bronze.read().select("folder"), [("initial",), ("delta",)])


def test_flow_globs_support_top_level_directories():
    flows = FileSource(("/T/", "T", "s3a://bucket/T")).flows()
    assert [flow.glob for flow in flows] == ["/{T}", "{T}", "s3a://bucket/{T}"]


def test_paths_with_different_parents_are_checkpointed_separately(warehouse, landing):
    paths = [landing / "main/T", landing / "branch/T", landing / "never/T"]
    write_parquet(paths[0] / "a.parquet", n=[1])
    load_bronze(make_bronze_layer(*paths), warehouse)
    write_parquet(paths[1] / "a.parquet", n=[1])

    assert_rows(
        load_bronze(make_bronze_layer(*paths[::-1]), warehouse).read().select("n"),
        [(1,), (1,)],
    )
    with pytest.raises(ConfigError, match="cannot switch"):
        load_bronze(make_bronze_layer(paths[0]), warehouse)


def test_new_columns_are_rescued_until_added_to_schema_hints(warehouse, landing):
    write_parquet(landing / "1.parquet", n=[1], nested=[[1]])
    load_bronze(make_bronze_layer(landing), warehouse)
    write_parquet(landing / "2.parquet", n=[2], colour=["red"])
    assert load_bronze(make_bronze_layer(landing), warehouse).read().columns == [
        "n",
        "_rescued_data",
        "_ingestion_time",
    ]

    write_parquet(landing / "3.parquet", n=[3], colour=["blue"])
    bronze = load_bronze(
        make_bronze_layer(landing, hints=schema_hints({"colour": "string"})), warehouse
    )
    expected = [(1, None, None), (2, None, '{"colour":"red"}'), (3, "blue", None)]
    assert_rows(bronze.read().select("n", "colour", "_rescued_data"), expected)


def test_incremental_load_does_not_reopen_ingested_files(warehouse, landing):
    write_parquet(landing / "1.parquet", n=[1])
    load_bronze(make_bronze_layer(landing), warehouse)
    write_lines(
        landing / "1.parquet",
        "made-up damage, which any attempt to read the footer would meet",
    )
    write_parquet(landing / "2.parquet", n=[2])
    assert_rows(
        load_bronze(make_bronze_layer(landing), warehouse).read().select("n"),
        [(1,), (2,)],
    )


def test_values_are_cast_or_rescued_when_column_type_changes(warehouse, tmp_path):
    landing = tmp_path / "with space [x]"
    write_parquet(landing / "1.parquet", n=[1])
    load_bronze(make_bronze_layer(landing), warehouse)
    write_parquet(landing / "2.parquet", n=[2])
    write_parquet(landing / "3.parquet", n=["3", "four"])

    bronze_df = load_bronze(make_bronze_layer(landing), warehouse).read()
    assert_rows(
        bronze_df.select("n", "_rescued_data"),
        [(1, None), (2, None), (3, None), (None, '{"n":"four"}')],
    )


@pytest.mark.parametrize(
    "spellings",
    [
        {"__timestamp": [NOON, NOON]},
        {"__timestamp": [NOON, None], "__TIMESTAMP": [None, NOON]},
    ],
    ids=["between files", "within a file"],
)
def test_tracking_column_case_variants_are_coalesced(warehouse, landing, spellings):
    write_parquet(
        landing / "1.parquet", n=[1], __Timestamp=[NOON], __SEQUENCE_NUMBER=[7]
    )
    write_parquet(landing / "2.parquet", n=[2, 3], **spellings)

    bronze_df = (
        load_bronze(make_bronze_layer(landing), warehouse)
        .read()
        .drop("_ingestion_time")
    )
    assert bronze_df.dtypes[1:3] == [
        ("__timestamp", "timestamp_ntz"),
        ("__sequence_number", "decimal(20,0)"),
    ]
    assert_rows(
        bronze_df, [(1, NOON, 7, None), (2, NOON, None, None), (3, NOON, None, None)]
    )


def test_csv_schema_uses_header_names_and_hinted_types(warehouse, landing):
    write_lines(
        landing / "1.csv", "id,memo", '1,"a,b"', "x, b \\", "", "#,c", " ", end="\r\n"
    )
    write_lines(landing / "2.csv", "id,memo", '2,"open', "3,d")

    bronze = load_bronze(
        make_bronze_layer(landing, format="csv", hints=schema_hints({"id": "int"})),
        warehouse,
    )
    assert_rows(
        bronze.read().drop("_ingestion_time"),
        [
            (1, "a,b", None, None),
            (None, " b \\", '{"id":"x"}', None),
            (None, "c", '{"id":"#"}', None),
            (None, None, None, '2,"open'),
            (3, "d", None, None),
        ],
    )


def test_json_schema_is_inferred_once_and_reused(warehouse, landing):
    write_lines(landing / "1.json", '{"n": 1}')
    load_bronze(make_bronze_layer(landing, format="json"), warehouse)
    write_lines(landing / "2.json", '{"n": 2.5, "new": true}')

    bronze_df = load_bronze(make_bronze_layer(landing, format="json"), warehouse).read()
    assert_rows(
        bronze_df.drop("_ingestion_time"),
        [(1, None, None), (None, '{"n":2.5,"new":true}', None)],
    )


def test_empty_source_creates_empty_table_only_with_schema_hints(warehouse, landing):
    assert not load_bronze(make_bronze_layer(landing), warehouse).exists()
    assert_rows(
        load_bronze(
            make_bronze_layer(landing, hints=schema_hints({"n": "int"})), warehouse
        ).read(),
        [],
    )


def test_expectations_run_after_cleaning_and_count_each_dropped_row_once(
    warehouse, landing
):
    write_parquet(landing / "1.parquet", n=[-1, 0, 1, 9, None])
    expectations = (
        Expectation("positive", "n > 0", "drop"),
        Expectation("set", "n IS NOT NULL", "drop"),
        Expectation("small", "n < 5"),
    )
    layer = replace(
        make_bronze_layer(landing),
        clean_rules=(ColumnRule("n", "abs(n)"),),
        expectations=expectations,
    )

    bronze = load_bronze(layer, warehouse)
    assert_rows(bronze.read().select("n"), [(1,), (1,), (9,)])
    assert_rows(
        summarize_expectations(bronze.history()),
        [("positive", 3, 2, 3), ("set", 4, 1, 3), ("small", 3, 2, 3)],
    )
    assert bronze.last_commit().metrics["numRejectedRows"] == 2


def test_failed_expectation_writes_nothing_and_input_is_reprocessed(warehouse, landing):
    write_parquet(landing / "1.parquet", n=[1, None, None])
    strict_layer = replace(
        make_bronze_layer(landing),
        expectations=(Expectation("positive", "n > 0", "fail"),),
    )

    with pytest.raises(ExpectationFailed, match="'positive' by 2 row"):
        load_bronze(strict_layer, warehouse)
    assert not warehouse.table("bronze").exists()

    fixed_layer = replace(
        strict_layer, clean_rules=(ColumnRule("n", "coalesce(n, 1)"),)
    )
    assert load_bronze(fixed_layer, warehouse).read().count() == 3


def test_files_are_archived_only_after_ingestion_and_retention_period(
    warehouse, landing
):
    names = ["delta/2024/same name+%.parquet", "initial/same name+%.parquet"]
    for name in names:
        write_parquet(landing / "T" / name, n=[1])
    layer = replace(
        make_bronze_layer(landing / "T/initial", landing / "T/delta"),
        archive_after=timedelta(days=7),
    )

    load_bronze(layer, warehouse)
    assert list_relative_files(landing) == [f"T/{name}" for name in names]

    write_parquet(landing / "T/resend/unread.parquet", n=[1])
    for _ in range(2):
        bronze = load_bronze(layer, warehouse, now=utc_now() + timedelta(days=8))
    assert list_relative_files(landing) == [
        "T/resend/unread.parquet",
        *(f"_archive/T/{name}" for name in names),
    ]
    assert bronze.read().count() == warehouse.count(layer.archive_log_name) == 2


def test_file_is_archived_only_after_all_registered_consumers_ingest_it(
    spark, warehouse, landing
):
    for subdir in ("own", "shared"):
        write_parquet(landing / f"T/{subdir}/1.parquet", n=[1])
    consumers = [("bronze", "other", f"{landing}/T/shared/")]
    schema = "dlt_mode string, target_table string, source_path string"
    warehouse.attach(LAYER_DEFINITIONS, create_df(spark, schema, consumers))
    zero_retention_layer = replace(
        make_bronze_layer(landing / "T"), archive_after=timedelta(0)
    )

    load_bronze(zero_retention_layer, warehouse)
    assert list_relative_files(landing / "T") == ["shared/1.parquet"]

    load_bronze(
        replace(
            make_bronze_layer(landing / "T/shared"), name="other", ledger=FileLedger()
        ),
        warehouse,
    )
    load_bronze(zero_retention_layer, warehouse)
    assert list_relative_files(landing / "T") == []
