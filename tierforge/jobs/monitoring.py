"""Monitoring jobs: pipeline run logs, alerts and silver-to-gold reconciliation."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tierforge.jobs.estate import ITEMS, read_table, table_path
from tierforge.jobs.gold import build_gold_per_run
from tierforge.monitoring.alerts import build_failed_layer_alerts
from tierforge.monitoring.audit import AuditTables
from tierforge.monitoring.commits import count_writes_since_last_success
from tierforge.monitoring.events import EVENT_SCHEMA, get_flow_outcomes
from tierforge.monitoring.reconciliation import (
    compare_counts,
    compare_keys,
    build_pending_checks,
)
from tierforge.monitoring.run_log import (
    add_run_metrics,
    build_run_log_from_events,
    get_last_successful_runs,
)
from tierforge.plans.layers import GoldLayer
from tierforge.registry.definitions import trace_gold_tables
from tierforge.sources.files import stream_parquet
from tierforge.streaming.flow_status import update_flow_status
from tierforge.tables.scratch import materialize
from tierforge.tables.warehouse import Warehouse

# A watermark-based merge misses late-arriving changes and all deletes, so this layer drifts from silver.
MERGED_ITEMS = GoldLayer(
    "merged_items",
    ITEMS.silver_name,
    "SELECT order_id, item_no, row_id, plant, __timestamp FROM {silver_table}",
    load_type="delta_merge",
    watermark="__timestamp",
    merge_keys=ITEMS.keys,
)


def collect_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the finished flows of each pipeline's latest update with their row counts, and alert on failures."""
    tables = _read(
        spark,
        data_dir,
        "flow_events",
        "commit_history",
        "layer_runs",
        "layer_definitions",
    )
    audit = AuditTables(Warehouse.temporary(spark))
    audit.log_runs(build_run_log_from_events(*tables))
    audit.raise_alerts(build_failed_layer_alerts(audit.runs.read()))
    outcome_columns = (
        "status",
        "started_at",
        "completed_at",
        "rows_rejected",
        "rows_written",
        "rows_read",
    )
    return audit.runs.read().selectExpr(
        "pipeline_id",
        "run_group_id AS update_id",
        "layer_name AS flow_name",
        *outcome_columns
    )


def aggregate_flow_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full event log into one outcome per update and flow, with timing and rejected row counts."""
    return get_flow_outcomes(read_table(spark, data_dir, "flow_events"))


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into a table of every flow's latest status."""
    warehouse = Warehouse.temporary(spark)
    status_table = warehouse.table("control.flow_status")
    events = stream_parquet(spark, table_path(data_dir, "flow_events"), EVENT_SCHEMA)
    update_flow_status(events, status_table, warehouse.table("control.counted_events"))
    status_columns = ("status", "update_id", "status_at")
    return status_table.read().select(
        "pipeline_id", "flow_name", *status_columns, "event_count", "failure_count"
    )


def sum_commit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows written and affected in each table since its last successful run."""
    return count_writes_since_last_success(
        *_read(spark, data_dir, "commit_history", "layer_runs", "layer_definitions")
    )


def find_last_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's latest run and, as its baseline, the last success in a different run group."""
    return get_last_successful_runs(read_table(spark, data_dir, "layer_runs"))


def enrich_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log with each run's duration and the number of rows read from its upstream layer."""
    audit = AuditTables(Warehouse.temporary(spark))
    audit.log_runs(
        add_run_metrics(*_read(spark, data_dir, "layer_runs", "layer_definitions"))
    )
    metric_columns = ("rows_read", "rows_written", "duration_seconds")
    return audit.runs.read().select(
        "run_id", "run_group_id", "layer_name", *metric_columns
    )


def alert_on_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a critical alert for every failed run in the log."""
    audit = AuditTables(Warehouse.temporary(spark))
    audit.raise_alerts(
        build_failed_layer_alerts(read_table(spark, data_dir, "layer_runs"))
    )
    return (
        audit.alerts.read()
        .withColumnRenamed("alert_id", "run_id")
        .drop("resolved_at", "resolved_by")
    )


def create_pending_reconciliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a pending reconciliation for every registered gold table, with incremental upstream row counts."""
    history, runs, definitions = _read(
        spark, data_dir, "commit_history", "layer_runs", "layer_definitions"
    )
    write_counts = materialize(
        count_writes_since_last_success(history, runs, definitions)
    )
    checks = build_pending_checks(
        trace_gold_tables(definitions).drop("stage"), write_counts
    )
    audit = AuditTables(Warehouse.temporary(spark))
    audit.record_checks(checks, {"run_group_id": str(uuid.uuid4())})
    return audit.reconciliations().select(checks.columns)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver and merged gold row counts per plant, store the results and alert on mismatches."""
    warehouse = build_gold_per_run(spark, data_dir, ITEMS, [MERGED_ITEMS, MERGED_ITEMS])
    checks = compare_counts(
        warehouse.read(MERGED_ITEMS.source),
        warehouse.read(MERGED_ITEMS.name),
        by=["plant"],
    )
    run_metadata = {
        "run_group_id": str(uuid.uuid4()),
        "pipeline_id": "order_items",
        "environment": "prod",
        "silver_table": MERGED_ITEMS.source,
        "gold_table": MERGED_ITEMS.name,
    }
    audit = AuditTables(warehouse)
    audit.record_checks(checks, run_metadata, by=["plant"])
    stored_checks = audit.reconciliations().selectExpr(
        "*", "from_json(scope, 'plant string').plant AS plant"
    )
    return stored_checks.select(checks.columns)


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that are missing, stale or surplus in the merged gold table compared with silver."""
    warehouse = build_gold_per_run(spark, data_dir, ITEMS, [MERGED_ITEMS, MERGED_ITEMS])
    return compare_keys(
        warehouse.read(MERGED_ITEMS.source),
        warehouse.read(MERGED_ITEMS.name),
        ITEMS.keys,
        "row_id",
    )


def _read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]
