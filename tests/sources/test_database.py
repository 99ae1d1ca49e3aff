import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrameReader

from tests.support import assert_rows, create_df
from tierforge import BronzeLayer, ColumnRule, DatabaseSource, load_bronze, parse_config

SCHEMA = "id int, changed timestamp_ntz"


def ingest_rows(warehouse, layer, rows):
    warehouse.attach("source", create_df(warehouse.spark, SCHEMA, rows))
    return load_bronze(layer, warehouse).read().select("id", "changed")


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def test_lookback_window_ingests_late_rows_without_duplicates(warehouse):
    source = DatabaseSource(
        "source", watermark="changed", lookback=timedelta(days=2), row_id=("id",)
    )
    layer = BronzeLayer("pulled", source)
    initial = [(1, day(9)), (2, day(10)), (3, None)]
    in_window = [(4, day(9)), (1, day(11))]
    out_of_window = [(5, day(8)), (6, None)]

    assert_rows(ingest_rows(warehouse, layer, initial + initial), initial)
    for _ in range(2):
        assert_rows(
            ingest_rows(warehouse, layer, initial + in_window + out_of_window),
            initial + in_window,
        )


def test_distinct_changes_with_same_business_key_and_timestamp_are_preserved(warehouse):
    source = {
        "type": "table",
        "table_name": "source",
        "incremental_strategy": {"watermark_column": "changed"},
    }
    entry = {
        "name": "pulled",
        "layer_type": "dlt",
        "dlt_mode": "bronze",
        "source": source,
        "keys": ["id"],
    }
    (layer,) = parse_config(
        json.dumps({"pipeline_id": "p", "environment": "qa", "layers": [entry]}),
        "p",
        "qa",
    ).layers
    changes_df = create_df(
        warehouse.spark,
        f"{SCHEMA}, state string",
        [(1, day(1), state) for state in "aab"],
    )
    warehouse.attach("source", changes_df)
    assert_rows(load_bronze(layer, warehouse).read().select("state"), [("a",), ("b",)])


def test_source_without_watermark_is_fully_read_and_deduplicated(warehouse):
    layer = BronzeLayer(
        "pulled", DatabaseSource("source"), (ColumnRule("load_id", "uuid()"),)
    )
    ingest_rows(warehouse, layer, [(1, None)])
    assert_rows(
        ingest_rows(warehouse, layer, [(1, None), (None, None)]),
        [(1, None), (None, None)],
    )


def test_jdbc_read_partitions_incremental_range_and_uses_session_password(
    warehouse, configure, monkeypatch
):
    # The URL and password are dummy values. A temp view stands in for the database.
    url = "jdbc:postgresql://db.example.invalid/erp"
    configure({"spark.erp.password": "not-a-secret"})
    spark, load_calls = warehouse.spark, []

    def fake_load(_, **options):
        load_calls.append(options)
        return spark.sql(options.get("query") or f"TABLE {options['dbtable']}")

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    source = DatabaseSource(
        "erp_orders",
        url,
        "id",
        options={"user": "etl"},
        password_setting="spark.erp.password",
    )
    for row_count in (0, 40, 100):
        spark.range(row_count).createOrReplaceTempView("erp_orders")
        assert (
            load_bronze(BronzeLayer("pulled", source), warehouse).read().count()
            == row_count
        )

    connection_options = {
        "format": "jdbc",
        "url": url,
        "user": "etl",
        "password": "not-a-secret",
    }
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "39",
        "upperBound": "99",
        "numPartitions": "16",
    }
    assert (
        load_calls[-1]
        == {"dbtable": "erp_orders"} | connection_options | partition_options
    )
