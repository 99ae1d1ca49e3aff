"""Build and enrich run log rows for any number of pipelines at once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.basic import seconds_between
from tierforge.monitoring.commits import (
    ROW_COUNT_COLUMNS,
    extract_commit_counts,
    rows_written,
    sum_after,
)
from tierforge.monitoring.events import get_latest_update_events, get_flow_outcomes
from tierforge.operators.lookups import join_lookup
from tierforge.operators.ordering import get_latest_per_key
from tierforge.registry.definitions import get_layers_by_table
from tierforge.tables.scratch import materialize


def get_last_successful_runs(runs: DataFrame) -> DataFrame:
    """Return each layer's current run and the time of its last success in a different run group."""
    runs_with_group = runs.filter(F.col("run_group_id").isNotNull())
    current_runs = get_latest_per_key(
        runs_with_group, ["layer_name"], ["started_at", "run_id"]
    )
    return current_runs.join(_get_success_baselines(runs), "layer_name", "left").select(
        "layer_name",
        F.col("run_group_id").alias("current_group_id"),
        F.col("status").alias("current_status"),
        _select_from_other_run_group("newest_at", "second_at").alias("last_success_at"),
    )


def add_run_metrics(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add each run's ``duration_seconds`` and ``rows_read``.

    For bronze, ``rows_read`` is rows written plus rows rejected. For other layers, it is the number of rows
    written by the source layer in the same run group.
    """
    attempts = runs.filter(F.col("run_group_id").isNotNull())
    upstream_runs = get_latest_per_key(
        attempts, ["run_group_id", "layer_name"], ["started_at", "run_id"]
    )
    enriched_runs = join_lookup(
        runs,
        get_layers_by_table(definitions, "layer_name").drop("environment"),
        ["layer_name"],
    )
    runs_with_counts = _with_rows_read(enriched_runs, upstream_runs, ["run_group_id"])
    return runs_with_counts.withColumn(
        "duration_seconds", seconds_between("started_at", "completed_at")
    )


def build_run_log_from_events(
    events: DataFrame, history: DataFrame, runs: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Build run log rows for the finished flows in each pipeline's latest update.

    Timestamps and rejected counts come from the events. Written counts come from the table's commits since its last
    success in a different update. ``run_id`` is deterministic, so a flow is never logged twice.
    """
    flows = get_flow_outcomes(
        get_latest_update_events(events), by=("pipeline_id", "update_id", "flow_name")
    )
    flows = flows.withColumnsRenamed(
        {"update_id": "run_group_id", "flow_name": "layer_name"}
    )
    layers = get_layers_by_table(definitions, "layer_name")
    layer_counts = layers.join(
        _count_writes_after_baselines(history, runs), "layer_name", "left"
    )
    written_count = F.when(
        F.col("status") == "success",
        rows_written(_select_from_other_run_group("after_newest", "after_second")),
    )
    enriched_flows = join_lookup(flows, layer_counts, ["layer_name"]).withColumn(
        "rows_written", written_count
    )
    flow_metrics = materialize(
        enriched_flows.drop("newest_group", "after_newest", "after_second")
    )
    natural_key = F.to_json(F.array("pipeline_id", "run_group_id", "layer_name"))
    return _with_rows_read(
        flow_metrics, flow_metrics, ["pipeline_id", "run_group_id"]
    ).withColumns(
        {
            "run_id": F.sha2(natural_key, 256),
            "layer_type": F.lit("dlt"),
            "triggered_by": F.lit("harvest"),
        }
    )


def _count_writes_after_baselines(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Pre-aggregate each table's row counts after both baselines to avoid joining every commit to every flow."""

    def sum_counts_after(baseline_column: str) -> Column:
        return F.struct(
            *(
                sum_after(F.col(name), baseline_column).alias(name)
                for name in ROW_COUNT_COLUMNS
            )
        )

    commits = extract_commit_counts(history).withColumnRenamed(
        "table_name", "layer_name"
    )
    return (
        join_lookup(commits, _get_success_baselines(runs), ["layer_name"])
        .groupBy("layer_name", "newest_group")
        .agg(
            sum_counts_after("newest_at").alias("after_newest"),
            sum_counts_after("second_at").alias("after_second"),
        )
    )


def _get_success_baselines(runs: DataFrame) -> DataFrame:
    """Return the completion times of each layer's two latest successful run groups, and the latest group's ID.

    Two are enough: for any run group, the last success in a different group is one of them.
    """
    successful_runs = runs.filter(
        (F.col("status") == "success") & F.col("run_group_id").isNotNull()
    )
    run_groups = successful_runs.groupBy("layer_name", "run_group_id").agg(
        F.max("completed_at").alias("at")
    )
    rank = F.row_number().over(
        Window.partitionBy("layer_name").orderBy(
            F.desc_nulls_last("at"), "run_group_id"
        )
    )
    is_newest = F.col("rank") == 1
    return (
        run_groups.withColumn("rank", rank)
        .filter("rank <= 2")
        .groupBy("layer_name")
        .agg(
            F.max(F.when(is_newest, F.col("run_group_id"))).alias("newest_group"),
            F.max("at").alias("newest_at"),
            F.max(F.when(~is_newest, F.col("at"))).alias("second_at"),
        )
    )


def _select_from_other_run_group(newest_column: str, second_column: str) -> Column:
    return F.when(
        F.col("run_group_id") == F.col("newest_group"), F.col(second_column)
    ).otherwise(F.col(newest_column))


def _with_rows_read(
    runs: DataFrame, upstream_runs: DataFrame, run_keys: list[str]
) -> DataFrame:
    source_counts = upstream_runs.selectExpr(
        *run_keys, "layer_name AS source_table", "rows_written AS _passed"
    )
    bronze_rows_read = F.col("rows_written") + F.zeroifnull("rows_rejected")
    rows_read = F.when(F.col("dlt_mode") == "bronze", bronze_rows_read).otherwise(
        F.col("_passed")
    )
    joined = join_lookup(runs, source_counts, [*run_keys, "source_table"])
    return joined.withColumn("rows_read", rows_read).drop(
        "_passed", "dlt_mode", "source_table"
    )
