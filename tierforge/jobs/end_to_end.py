"""End-to-end pipelines: config-driven runs, and each load type from landing to gold."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierforge.errors import PipelineFailed
from tierforge.jobs.estate import (
    FEEDS,
    ITEMS,
    MATERIALS,
    ORDERS,
    VERSION_VALIDITY_COLUMNS,
    Feed,
    read_bundled_config,
    land_files_by_quarter,
    read_table,
    drop_ingestion_metadata,
    land_text_files,
)
from tierforge.jobs.replay import LandingReplay
from tierforge.monitoring.contents import summarise_layer_contents
from tierforge.operators.history import END_AT
from tierforge.plans.config import parse_config
from tierforge.plans.gold import build_gold
from tierforge.plans.layers import (
    APPEND_ONLY,
    HISTORY,
    MATERIALIZED_VIEW,
    MIRROR,
    UPSERT,
    BronzeLayer,
    GoldLayer,
)
from tierforge.plans.runner import PipelineRun
from tierforge.registry.store import Registry
from tierforge.session import run_concurrently
from tierforge.sources.files import FileSource
from tierforge.streaming.bronze import load_bronze
from tierforge.streaming.capture import upsert_changes
from tierforge.streaming.silver import load_silver
from tierforge.tables.scratch import create_scratch_folder
from tierforge.tables.warehouse import Warehouse


def source_to_gold(
    spark: SparkSession,
    data_dir: str,
    pipeline_id: str = "order_items",
    environment: str = "prod",
) -> DataFrame:
    """Stream items, orders and materials into bronze, upsert them, and rebuild the enriched item table.

    The run is logged and reconciled. Returns the gold table: current items with order and material details.
    """
    warehouse = Warehouse.temporary(spark)
    config = parse_config(
        read_bundled_config("order_items"),
        pipeline_id,
        environment,
        landing_root=data_dir,
    )
    PipelineRun(config, warehouse).run()
    return warehouse.read("enriched_items")


def source_to_silver(
    spark: SparkSession,
    data_dir: str,
    pipeline_id: str = "silver_modes",
    environment: str = "prod",
) -> DataFrame:
    """Run a config's bronze layers and one silver layer per mode, and summarise each layer's contents."""
    warehouse = Warehouse.temporary(spark)
    config = parse_config(
        read_bundled_config("silver_modes"),
        pipeline_id,
        environment,
        landing_root=data_dir,
    )
    run = PipelineRun(config, warehouse)
    run.run_bronze_and_silver()
    keys_by_layer = {
        name: feed.keys
        for name in run.outcomes
        for feed in FEEDS
        if name.startswith(feed.name)
    }
    return summarise_layer_contents(warehouse, keys_by_layer, "__timestamp")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five gold layers, one with deliberately invalid SQL, and return their reconciliation results.

    Layers after the invalid one still run. The pipeline failure is expected and suppressed unless another layer fails.
    """
    warehouse = Warehouse.temporary(spark)
    warehouse.attach(ITEMS.bronze_name, ITEMS.read(spark, data_dir))
    upsert_changes(
        warehouse.table(ITEMS.silver_name),
        ITEMS.changes,
        warehouse.read(ITEMS.bronze_name),
    )
    run = PipelineRun(
        parse_config(
            read_bundled_config("gold_drill"), "gold_drill", "qa", landing_root=data_dir
        ),
        warehouse,
    )
    try:
        run.run_gold()
    except PipelineFailed as exc:
        if set(exc.failures) != {"broken"}:
            raise
    return run.audit.reconciliations().select(
        "gold_table",
        "silver_agg_count",
        "gold_count",
        "count_diff_pct",
        "reconciliation_status",
    )


def run_registered_config(
    spark: SparkSession,
    data_dir: str,
    pipeline_id: str = "order_to_cash",
    environment: str = "prod",
    config_json: str | None = None,
) -> DataFrame:
    """Land all Parquet, CSV and JSON feeds, register a config for them, run it, and return its run log.

    ``config_json`` is the text of the config to run. It defaults to the bundled config named ``pipeline_id``.
    """
    warehouse = Warehouse.temporary(spark)
    registry = Registry(warehouse, landing_root=create_scratch_folder(spark, "landing"))

    def land_source(source: Feed | str) -> None:
        if isinstance(source, Feed):
            LandingReplay(
                read_table(spark, data_dir, source.table), root=registry.landing_root
            ).deliver()
        else:
            land_text_files(spark, data_dir, source, registry.landing_root)

    run_concurrently(spark, land_source, [*FEEDS, "csv", "json"])
    registry.add_config(
        config_json or read_bundled_config(pipeline_id), pipeline_id, environment
    )
    run = PipelineRun(
        registry.current_config(pipeline_id, environment), warehouse
    ).run()
    return run.audit.runs.read().select(
        "layer_name", "stage", "status", "rows_read", "rows_written", "rows_rejected"
    )


def load_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every change in the order feed into gold, including duplicates and deletes."""
    return drop_ingestion_metadata(_load_to_gold(spark, data_dir, ORDERS, MIRROR))


def load_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every timestamped item change, including late arrivals, and pass the result through to gold."""
    return drop_ingestion_metadata(_load_to_gold(spark, data_dir, ITEMS, APPEND_ONLY))


def load_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest change for each non-deleted item into gold (SCD Type 1)."""
    return drop_ingestion_metadata(_load_to_gold(spark, data_dir, ITEMS, UPSERT))


def load_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of each material into gold with its validity interval (SCD Type 2)."""
    history_df = _load_to_gold(spark, data_dir, MATERIALS, HISTORY, infer_schema=True)
    return history_df.selectExpr(
        "row_id",
        *MATERIALS.types,
        *VERSION_VALIDITY_COLUMNS,
        f"{END_AT} IS NULL AS is_current",
    )


def load_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders, keeping deletes as rows, and merge into gold only the rows above its high watermark.

    Late changes therefore reach silver but not gold. ``written_in`` is the run that last wrote a row.
    """
    warehouse = Warehouse.temporary(spark)
    silver = ORDERS.silver(
        UPSERT, changes=replace(ORDERS.changes, delete_condition=None)
    )
    gold = GoldLayer(
        "orders_gold",
        silver.name,
        load_type="delta_merge",
        watermark="__timestamp",
        merge_keys=ORDERS.keys,
    )
    for run_number, landing_dir in land_files_by_quarter(spark, data_dir, ORDERS):
        load_bronze(ORDERS.bronze(landing_dir), warehouse)
        load_silver(silver, warehouse)
        build_gold(
            replace(
                gold,
                query=f"SELECT *, {run_number} AS written_in FROM {{silver_table}}",
            ),
            warehouse,
        )
    return drop_ingestion_metadata(warehouse.read(gold.name))


def _load_to_gold(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    mode: str,
    infer_schema: bool = False,
) -> DataFrame:
    """Run both quarterly loads of a feed and return gold, a pass-through materialized view of silver."""
    warehouse = Warehouse.temporary(spark)
    gold = GoldLayer(
        f"{feed.name}_gold", feed.silver_name, materialization=MATERIALIZED_VIEW
    )
    for _, landing_dir in land_files_by_quarter(spark, data_dir, feed):
        source = FileSource((landing_dir,), hints=feed.hints, infer_schema=infer_schema)
        load_bronze(BronzeLayer(feed.bronze_name, source), warehouse)
        load_silver(feed.silver(mode), warehouse)
        build_gold(gold, warehouse)
    return warehouse.read(gold.name)
