"""Bronze ingestion jobs for landing files and a database table, using schema hints, column rules and expectations."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.errors import ExpectationFailed
from tierforge.functions.basic import quoted
from tierforge.jobs.estate import (
    ITEMS,
    MATERIALS,
    ORDERS,
    PARTNER_HINTS,
    PARTNER_TYPES,
    TIMESTAMP_PATTERNS,
    POSTING_HINTS,
    RUNS,
    SECOND_QUARTER_END,
    SYSTEM_TYPES,
    Feed,
    captured_partner_source,
    land_files_by_quarter,
    read_recorded_lines,
    filter_landed_by_run,
    drop_ingestion_metadata,
    prepare_text_source,
)
from tierforge.jobs.replay import LandingReplay, recorded_file_path
from tierforge.operators.columns import (
    CORRUPT_RECORD,
    LOAD_COLUMNS,
    RESCUED_DATA,
    ColumnRule,
)
from tierforge.operators.expectations import (
    DROP,
    FAIL,
    Expectation,
    summarize_expectations,
)
from tierforge.plans.layers import BronzeLayer
from tierforge.session import (
    run_concurrently,
    create_local_dataframe,
    repartition_small_scan,
)
from tierforge.sources.archive import FileLedger, summarize_files
from tierforge.sources.database import DatabaseSource
from tierforge.sources.decoding import decode_json
from tierforge.sources.files import FLOW_NUMBER, SOURCE_FILE, FileSource
from tierforge.sources.hints import schema_hints
from tierforge.sources.inference import (
    StoredSchema,
    detect_schema_drift,
    profile_json,
    schema_from_profile,
)
from tierforge.sources.landing import LINE
from tierforge.streaming.bronze import load_bronze
from tierforge.tables.warehouse import Warehouse

ITEM_CLEAN_RULES = (
    ColumnRule("plant", "nullif(upper(trim(plant)), '')"),
    ColumnRule("currency", "nullif(upper(trim(currency)), '')"),
    ColumnRule(
        "delivery_date",
        r"""CASE WHEN delivery_date RLIKE r'\A(?!0000)[0-9]{8}\z'
            THEN try_cast(regexp_replace(delivery_date, '(....)(..)(..)', '$1-$2-$3') AS date) END""",
    ),
    # Widen the dividend so the quotient has enough decimal places for the final cast to round correctly.
    ColumnRule(
        "unit_price",
        "try_cast(try_divide(CAST(net_value AS decimal(21,8)), quantity) AS decimal(20,4))",
    ),
    ColumnRule("is_overdue", "delivery_date < to_date(__timestamp)"),
    ColumnRule("price_zone", "concat(plant, '/', currency)"),
)
ITEM_KEY_SET = Expectation("key_set", "order_id IS NOT NULL AND item_no IS NOT NULL")
HAS_WATERMARK = Expectation("has_watermark", "__timestamp IS NOT NULL")
POSITIVE_QUANTITY = Expectation("positive_quantity", "quantity > 0")
KNOWN_CURRENCY = Expectation(
    "known_currency", "currency IN ('EUR', 'USD', 'GBP', 'CHF', 'JPY')"
)
_KEEP_SOURCE_FILE = (ColumnRule("source_file", SOURCE_FILE),)
_FILE_LEDGER = FileLedger("file_path", "landed_at")


def stream_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest item files in three runs, the last of which has no new files. Each row is ingested exactly once."""
    warehouse = Warehouse.temporary(spark)
    for run_number, landing_path in land_files_by_quarter(spark, data_dir, ITEMS):
        load_bronze(
            ITEMS.bronze(landing_path, clean_rules=_run_number_rules(run_number)),
            warehouse,
        )
    return drop_ingestion_metadata(
        load_bronze(
            ITEMS.bronze(landing_path, clean_rules=_run_number_rules(run_number + 1)),
            warehouse,
        ).read()
    )


def read_listed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the items' initial and delta folders as one stream, ignoring unlisted sibling folders."""
    replay = LandingReplay(ITEMS.read(spark, data_dir))
    replay.deliver()
    layer = ITEMS.bronze(
        f"{replay.root}/ORDER_ITEMS/initial/",
        f"{replay.root}/ORDER_ITEMS/delta/",
        clean_rules=(ColumnRule("folder", "split_part(file_path, '/', 2)"),),
    )
    columns = (
        "row_id",
        "folder",
        *ITEMS.keys,
        "material_id",
        "quantity",
        "net_value",
        *SYSTEM_TYPES,
    )
    return _ingest(spark, layer).select(*columns)


def append_from_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to one order table from three folders without a common parent, using one stream per folder."""
    replay = LandingReplay(ORDERS.read(spark, data_dir))
    replay.deliver()
    paths = (
        f"{replay.root}/{folder}"
        for folder in ("ORDERS/initial/", "ORDERS/delta/", "BRANCH/ORDERS/")
    )
    return drop_ingestion_metadata(
        _ingest(
            spark,
            ORDERS.bronze(*paths, clean_rules=(ColumnRule("flow_no", FLOW_NUMBER),)),
        )
    )


def archive_ingested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files, archive those processed over a week ago, and ingest again.

    Returns each file's final location and its row count in bronze.
    """
    warehouse = Warehouse.temporary(spark)
    folders = ("ORDERS/initial/", "ORDERS/delta/")
    in_source_folders = F.col("file_path").rlike(rf"\A(?:{'|'.join(folders)})")
    replay = LandingReplay(
        ORDERS.read(spark, data_dir).filter(in_source_folders), keep_files=True
    )
    replay.deliver()
    layer = ORDERS.bronze(
        *(f"{replay.root}/{folder}" for folder in folders), ledger=_FILE_LEDGER
    )
    load_bronze(
        replace(layer, archive_after=timedelta(days=7)),
        warehouse,
        now=SECOND_QUARTER_END,
    )
    bronze_df = load_bronze(layer, warehouse).read()

    archived_df = warehouse.read(layer.archive_log_name).select(
        "source", F.col("destination").alias("moved_to")
    )
    relative_path = F.substr(
        F.coalesce("moved_to", "source"), F.lit(len(replay.root) + 2)
    )
    part_files_df = warehouse.read(layer.ledger_name).join(
        archived_df, "source", "left"
    )
    files_df = part_files_df.groupBy("file_path").agg(
        F.max("processed_at").alias("processed_at"),
        F.bool_and(F.col("moved_to").isNotNull()).alias("is_archived"),
        F.min(F.concat(F.substring_index(relative_path, "/", 2), F.lit("/"))).alias(
            "location"
        ),
    )
    return files_df.join(
        bronze_df.groupBy("file_path").agg(F.count("*").alias("row_count")), "file_path"
    )


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the posting files with schema hints. ``rescued`` lists each row's invalid values and extra fields."""
    bronze_df = _ingest(
        spark,
        BronzeLayer(
            "postings_bronze",
            prepare_text_source(spark, data_dir, "csv"),
            _KEEP_SOURCE_FILE,
        ),
    )
    rescued_entries = F.transform(
        F.map_entries(
            F.from_json(F.coalesce(RESCUED_DATA, F.lit("{}")), "map<string,string>")
        ),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    file_path = recorded_file_path(F.col("source_file")).alias("file_path")
    return bronze_df.select(
        file_path, *POSTING_HINTS.names, rescued_entries.alias("rescued")
    )


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the partner files with schema hints, listing rescued hinted keys and flagging malformed lines."""
    bronze_df = _ingest(
        spark,
        BronzeLayer(
            "partners_bronze",
            prepare_text_source(spark, data_dir, "json"),
            _KEEP_SOURCE_FILE,
        ),
    )
    rescued_keys = F.json_object_keys(F.coalesce(RESCUED_DATA, F.lit("{}")))
    return bronze_df.select(
        recorded_file_path(F.col("source_file")).alias("file_path"),
        *map(quoted, PARTNER_TYPES),
        F.array_intersect(F.lit(list(PARTNER_TYPES)), rescued_keys).alias(
            "rescued_keys"
        ),
        F.col(CORRUPT_RECORD).isNotNull().alias("is_malformed"),
    ).withColumnRenamed("/EXT/RATING", "ext_rating")


def ingest_parquet_with_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest items, requiring integer quantities and three-letter currency codes. Other values are rescued."""
    hints = schema_hints(
        {"quantity": "int", "currency": "string"}, patterns={"currency": "[A-Z]{3}"}
    )
    bronze_df = _ingest(
        spark,
        BronzeLayer(
            ITEMS.bronze_name, FileSource((ITEMS.path(data_dir),), hints=hints)
        ),
    )
    rescued_data = F.from_json(RESCUED_DATA, "quantity decimal(13,3), currency string")
    return bronze_df.select(
        "row_id",
        *hints.names,
        *(rescued_data[name].alias(f"rescued_{name}") for name in hints.names),
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the partner feed's bronze schema from all its lines and partial schema hints."""
    hints = schema_hints({"partner_id": "bigint", "/EXT/RATING": "int", **SYSTEM_TYPES})
    warehouse = Warehouse.temporary(spark)
    profile_table = warehouse.table("partners_profile")
    profile_table.overwrite(
        profile_json(
            repartition_small_scan(read_recorded_lines(spark, data_dir, "json")),
            LINE,
            hints,
        )
    )
    StoredSchema(warehouse.table("partners_bronze"), hints).save(
        schema_from_profile(profile_table.read(), hints)
    )
    return profile_table.read()


def report_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the partner feed and report fields not in its schema, including when and how often they appeared."""
    bronze_df = _ingest(
        spark, BronzeLayer("partners_bronze", captured_partner_source(data_dir))
    )
    return detect_schema_drift(bronze_df, PARTNER_HINTS, "file_path", "landed_at")


def normalize_system_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the names and types of the partner feed's change-tracking columns, ignoring key case."""
    lines_df = repartition_small_scan(read_recorded_lines(spark, data_dir, "json"))
    decoded_df = decode_json(
        lines_df, LINE, schema_hints(SYSTEM_TYPES, TIMESTAMP_PATTERNS)
    )
    return decoded_df.filter(F.col(CORRUPT_RECORD).isNull()).select(
        "line_id", *SYSTEM_TYPES
    )


def ingest_flat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the material feed using the source files' schema, excluding nested columns."""
    layer = BronzeLayer(MATERIALS.bronze_name, FileSource((MATERIALS.path(data_dir),)))
    return _ingest(spark, layer).drop(*LOAD_COLUMNS)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize item codes and dates during ingestion, and derive columns from the normalized values."""
    bronze_df = _ingest(
        spark, ITEMS.bronze(ITEMS.path(data_dir), clean_rules=ITEM_CLEAN_RULES)
    )
    return bronze_df.select(
        "row_id", *ITEMS.keys, *(rule.target for rule in ITEM_CLEAN_RULES)
    )


def count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all items with warn-only expectations, and return passed and failed row counts per expectation."""
    expectations = (ITEM_KEY_SET, POSITIVE_QUANTITY, KNOWN_CURRENCY, HAS_WATERMARK)
    bronze_table = load_bronze(
        ITEMS.bronze(ITEMS.path(data_dir), expectations=expectations),
        Warehouse.temporary(spark),
    )
    return summarize_expectations(bronze_table.history())


def drop_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the items that have a key, a timestamp and, unless they are deletes, a positive quantity."""
    expectations = (
        ITEM_KEY_SET,
        HAS_WATERMARK,
        Expectation("sound_quantity", "__operation_type = 'D' OR quantity > 0"),
    )
    layer = ITEMS.bronze(
        ITEMS.path(data_dir),
        expectations=tuple(
            expectation._replace(action=DROP) for expectation in expectations
        ),
    )
    return drop_ingestion_metadata(_ingest(spark, layer))


def fail_on_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed with an expectation that fails on any violation, and report the status of each load."""
    warehouse = Warehouse.temporary(spark)
    feed_expectations = [
        (ITEMS, Expectation("order_set", "order_id IS NOT NULL", FAIL)),
        (
            ORDERS,
            Expectation(
                "not_postdated",
                "order_date IS NULL OR order_date <= to_date(landed_at)",
                FAIL,
            ),
        ),
        (
            MATERIALS,
            Expectation(
                "price_not_negative",
                "standard_price IS NULL OR standard_price >= 0",
                FAIL,
            ),
        ),
    ]

    def ingest_feed(feed_expectation: tuple[Feed, Expectation]) -> dict:
        feed, expectation = feed_expectation
        result = {"feed": feed.table, "status": "success", "violation_count": 0}
        try:
            load_bronze(
                feed.bronze(feed.path(data_dir), expectations=(expectation,)), warehouse
            )
        except ExpectationFailed as error:
            result |= {
                "status": "failed",
                "violation_count": error.violations[expectation.name],
            }
        return result | {"rows_written": warehouse.count(feed.bronze_name) or 0}

    schema = "feed string, status string, violation_count bigint, rows_written bigint"
    return create_local_dataframe(
        spark, run_concurrently(spark, ingest_feed, feed_expectations), schema
    )


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest items with drop and warn expectations, and reconcile row counts per source file."""
    warehouse = Warehouse.temporary(spark)
    expectations = (
        ITEM_KEY_SET._replace(action=DROP),
        HAS_WATERMARK._replace(action=DROP),
        POSITIVE_QUANTITY,
        Expectation("plant_code", r"plant RLIKE r'\A[A-Z]{2}[0-9]{2}\z'"),
    )
    layer = ITEMS.bronze(
        ITEMS.path(data_dir), expectations=expectations, ledger=_FILE_LEDGER
    )
    load_bronze(layer, warehouse)
    return summarize_files(warehouse.read(layer.ledger_name)).drop("processed_at")


def ingest_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders incrementally in two runs, using a timestamp watermark and a one-day lookback for late commits."""
    warehouse = Warehouse.temporary(spark)
    source = DatabaseSource(
        ORDERS.table,
        watermark="__timestamp",
        lookback=timedelta(days=1),
        row_id=("row_id",),
    )
    for run_number in RUNS:
        warehouse.attach(
            source.table, filter_landed_by_run(run_number, ORDERS.read(spark, data_dir))
        )
        load_bronze(
            BronzeLayer(ORDERS.bronze_name, source, _run_number_rules(run_number)),
            warehouse,
        )
    return drop_ingestion_metadata(warehouse.read(ORDERS.bronze_name))


def _ingest(spark: SparkSession, layer: BronzeLayer) -> DataFrame:
    return load_bronze(layer, Warehouse.temporary(spark)).read()


def _run_number_rules(run_number: int) -> tuple[ColumnRule, ...]:
    return (ColumnRule("written_in", str(run_number)),)
