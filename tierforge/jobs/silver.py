"""CDC jobs for the silver layer: upserts, SCD Type 2 history, entity joins and late-arriving changes."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.jobs.estate import (
    FEEDS,
    ITEMS,
    LANDING_TYPES,
    MATERIALS,
    ORDERS,
    RUNS,
    SYSTEM_TYPES,
    VERSION_VALIDITY_COLUMNS,
    Feed,
    captured_partner_source,
    is_new_in_run,
    landing_month,
    land_files_by_month,
    drop_ingestion_metadata,
)
from tierforge.monitoring.commits import upsert_metrics
from tierforge.operators.columns import ColumnRule
from tierforge.operators.history import CHANGE_COUNT, END_AT, FIRST_CHANGE, START_AT
from tierforge.operators.merge import HIDDEN
from tierforge.operators.timelines import classify_arrivals, get_rows_as_of
from tierforge.plans.layers import (
    HISTORY,
    MIRROR,
    UPSERT,
    BronzeLayer,
    Entity,
    EntityJoin,
    SilverLayer,
)
from tierforge.streaming.bronze import load_bronze
from tierforge.streaming.capture import extend_history
from tierforge.streaming.silver import load_silver
from tierforge.tables.warehouse import Warehouse
from tierforge.tables.writes import delete_where

MONTH_STARTS = tuple(datetime(2024, month, 1) for month in range(2, 8))


def upsert_orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders in one streaming run per month and return the latest state per key, including tombstones."""
    warehouse = Warehouse.temporary(spark)
    for changes in land_files_by_month(ORDERS.read(spark, data_dir)):
        silver = load_silver(ORDERS.silver(UPSERT), warehouse, changes)
    columns = (
        "row_id",
        "customer_id",
        "sales_org",
        "order_status",
        "__timestamp",
        "__sequence_number",
    )
    return silver.read(hidden=True).select(
        "order_id", *columns, F.col(HIDDEN).alias("is_deleted")
    )


def build_scd2_history_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 item history in one streaming run per month. Late-arriving changes split closed versions."""
    warehouse = Warehouse.temporary(spark)
    columns = ("row_id", *ITEMS.keys, "quantity", "net_value", "item_status")
    for changes in land_files_by_month(
        ITEMS.read(spark, data_dir).select(*columns, *SYSTEM_TYPES, *LANDING_TYPES)
    ):
        silver = load_silver(ITEMS.silver(HISTORY), warehouse, changes)
    return silver.read().selectExpr(*columns, *VERSION_VALIDITY_COLUMNS)


def build_scd2_history_for_tracked_columns(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build SCD Type 2 item history that tracks only material, plant and status. Amounts are updated in place."""
    tracked_columns = ("material_id", "plant", "item_status")
    columns = (*ITEMS.keys, *tracked_columns, "quantity", "net_value")
    silver = Warehouse.temporary(spark).table(ITEMS.silver_name)
    changes = ITEMS.read(spark, data_dir).select("row_id", *columns, *SYSTEM_TYPES)
    extend_history(
        silver, replace(ITEMS.changes, tracked_columns=tracked_columns), changes
    )
    return silver.read().selectExpr(
        f"{FIRST_CHANGE}.row_id AS first_row_id",
        *columns,
        f"{START_AT}.__timestamp AS start_at",
        f"{END_AT}.__timestamp AS end_at",
        f"{CHANGE_COUNT} AS change_count",
    )


def upsert_with_delete_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert items sequenced by timestamp only, also deleting incomplete items that are flagged for deletion."""
    delete_condition = (
        "__operation_type = 'D' OR (deletion_flag = 'X' AND item_status <> 'C')"
    )
    spec = replace(
        ITEMS.changes, sequence_by=("__timestamp",), delete_condition=delete_condition
    )
    columns = (
        *ITEMS.keys,
        "row_id",
        "quantity",
        "net_value",
        "item_status",
        "deletion_flag",
        "__timestamp",
    )
    changes = ITEMS.stream(spark, ITEMS.path(data_dir)).select(
        *columns, "__operation_type"
    )
    return (
        load_silver(
            ITEMS.silver(UPSERT, changes=spec), Warehouse.temporary(spark), changes
        )
        .read()
        .select(*columns)
    )


def upsert_mapped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert items from bronze to silver, cleaning operation types, timestamps and plants before sequencing."""
    mappings = (
        ColumnRule("__operation_type", "upper(__operation_type)"),
        ColumnRule("__timestamp", "coalesce(__timestamp, landed_at)"),
        ColumnRule("plant", "nullif(upper(trim(plant)), '')"),
    )
    warehouse = Warehouse.temporary(spark)
    load_bronze(ITEMS.bronze(ITEMS.path(data_dir)), warehouse)
    silver = load_silver(ITEMS.silver(UPSERT, mappings=mappings), warehouse).read()
    return silver.select(
        *ITEMS.keys,
        "row_id",
        "plant",
        "quantity",
        "net_value",
        "__timestamp",
        "__operation_type",
    )


def upsert_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw partner JSON into bronze, then upsert each partner's current row into silver."""
    warehouse = Warehouse.temporary(spark)
    bronze = BronzeLayer("partners_bronze", captured_partner_source(data_dir))
    load_bronze(bronze, warehouse)
    spec = replace(ITEMS.changes, keys=("partner_id",), tie_breakers=("line_id",))
    silver = load_silver(
        SilverLayer("partners_silver", bronze.name, UPSERT, spec), warehouse
    )
    return silver.read().select(
        "partner_id", "name", "country", "credit_limit", *spec.sequence_by
    )


def join_item_and_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every item change to every change of its order and mirror the result into silver."""
    return _load_joined(spark, data_dir, _build_item_order_changes_layer())


def append_joined_changes_incrementally(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join item and order changes over two runs. The second appends only pairs with a new row on either side."""
    warehouse = Warehouse.temporary(spark)
    for run in RUNS:
        for feed, columns in (
            (ITEMS, ("net_value",)),
            (ORDERS, ("customer_id", "order_status")),
        ):
            new_changes = feed.read(spark, data_dir).filter(is_new_in_run(run))
            warehouse.table(feed.bronze_name).append(
                new_changes.select("row_id", *feed.keys, *columns, "__timestamp")
            )
        silver = load_silver(_build_item_order_changes_layer(), warehouse)
    return silver.read()


def upsert_joined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each non-deleted item into silver, left-joined to the latest change of its order and material."""
    join = EntityJoin(
        (
            _build_entity(ITEMS),
            _build_entity(ORDERS, on="items.order_id = orders.order_id"),
            _build_entity(MATERIALS, on="items.material_id = materials.material_id"),
        ),
        join_type="left",
        columns=(
            "items.order_id",
            "items.item_no",
            "items.row_id AS item_row_id",
            "items.material_id",
            "items.net_value",
            "orders.row_id AS order_row_id",
            "orders.sales_org",
            "orders.__operation_type AS order_operation",
            "materials.row_id AS material_row_id",
            "materials.material_group",
        ),
    )
    return _load_joined(
        spark, data_dir, SilverLayer("joined_items", join, UPSERT, ITEMS.changes)
    )


def delete_order_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all order changes to a table, then delete the standard orders of one sales organisation."""
    table = Warehouse.temporary(spark).table(ORDERS.table)
    table.append(drop_ingestion_metadata(ORDERS.read(spark, data_dir)))
    delete_where(table, F.expr("sales_org = 'S100' AND order_type = 'STD'"))
    return table.read()


def record_monthly_upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the number of silver rows inserted, updated and deleted by each monthly item upsert."""
    items = ITEMS.read(spark, data_dir).withColumn("run_month", landing_month())
    metrics = Warehouse.temporary(spark).table("control.upsert_metrics")
    metrics.append(upsert_metrics(items, ITEMS.changes, "run_month"))
    return metrics.read()


def compute_month_start_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count and net value by status and currency as of the start of each month."""
    items = get_rows_as_of(ITEMS.read(spark, data_dir), ITEMS.changes, MONTH_STARTS)
    totals = F.count("*").alias("item_count"), F.sum("net_value").alias("net_value")
    return items.groupBy("as_of", "item_status", "currency").agg(*totals)


def count_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, late, resent and fresh item changes per landing date."""
    arrivals = classify_arrivals(
        ITEMS.read(spark, data_dir), ITEMS.changes, "landed_at"
    )
    categories = ("rejected", "late", "resent", "fresh")
    counts = (
        F.count_if(F.col("arrival") == category).alias(f"{category}_count")
        for category in categories
    )
    return arrivals.groupBy(F.to_date("landed_at").alias("landing_date")).agg(*counts)


def _build_item_order_changes_layer() -> SilverLayer:
    join = EntityJoin(
        (
            _build_entity(ITEMS),
            _build_entity(ORDERS, on="items.order_id = orders.order_id"),
        ),
        columns=(
            "items.row_id AS item_row_id",
            "orders.row_id AS order_row_id",
            "items.order_id",
            "items.item_no",
            "items.net_value",
            "orders.customer_id",
            "orders.order_status",
            "items.__timestamp AS item_changed_at",
            "orders.__timestamp AS order_changed_at",
        ),
    )
    return SilverLayer("item_order_changes", join, MIRROR)


def _build_entity(feed: Feed, on: str | None = None) -> Entity:
    return Entity(feed.bronze_name, feed.name, on, feed.keys)


def _load_joined(spark: SparkSession, data_dir: str, layer: SilverLayer) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    for feed in FEEDS:
        if feed.bronze_name in layer.sources:
            warehouse.attach(feed.bronze_name, feed.read(spark, data_dir))
    return load_silver(layer, warehouse).read()
