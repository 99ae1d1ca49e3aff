"""Row counts derived from table commit history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.text_values import count_or_zero
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.lookups import join_lookup
from tierforge.operators.merge import ACTION, ACTION_METRICS, DELETED, INSERTED, UPDATED
from tierforge.operators.timelines import classify_upsert_actions
from tierforge.plans.layers import HISTORY, UPSERT
from tierforge.registry.definitions import get_layers_by_table
from tierforge.tables.table import ROWS_OUTPUT

# Append-only operations. Operations other than these and MERGE do not modify data.
APPEND_OPERATIONS = ("WRITE", "STREAMING UPDATE", "APPEND")
ROW_COUNT_COLUMNS = ("rows_inserted", "rows_updated", "rows_deleted", "rows_output")


def extract_commit_counts(history: DataFrame) -> DataFrame:
    """Extract ``ROW_COUNT_COLUMNS`` for each commit, using 0 for inapplicable or unparseable metrics."""
    operation = F.col("operation")

    def get_metric(name: str, condition: Column) -> Column:
        return count_or_zero(F.when(condition, F.col("operation_metrics")[name]))

    merge_counts = (
        get_metric(ACTION_METRICS[action], operation == "MERGE")
        for action in (INSERTED, UPDATED, DELETED)
    )
    counts = [
        *merge_counts,
        get_metric(ROWS_OUTPUT, operation.isin(*APPEND_OPERATIONS)),
    ]
    return history.withColumns(dict(zip(ROW_COUNT_COLUMNS, counts, strict=True))).drop(
        "operation_metrics"
    )


def is_merged_layer() -> Column:
    return F.col("dlt_mode").isin(UPSERT, HISTORY)


def rows_written(counts: Column) -> Column:
    """Given a ``ROW_COUNT_COLUMNS`` struct, return inserts plus updates for merge layers, otherwise appended rows."""
    return F.when(
        is_merged_layer(), counts["rows_inserted"] + counts["rows_updated"]
    ).otherwise(counts["rows_output"])


def sum_after(value: Column, baseline_column: str) -> Column:
    """Sum ``value`` over commits strictly after ``baseline_column``, or over all commits if the baseline is null."""
    return F.sum(
        F.when(F.col("commit_ts") <= F.col(baseline_column), 0).otherwise(value)
    )


def count_writes_since_last_success(
    history: DataFrame, runs: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Count the rows written to each table since its layer's last successful run completed."""
    successful_runs = runs.filter(F.col("status") == "success")
    baselines = successful_runs.groupBy(F.col("layer_name").alias("table_name")).agg(
        F.max("completed_at").alias("since_at")
    )
    commits = join_lookup(extract_commit_counts(history), baselines, ["table_name"])
    sum_exprs = (
        sum_after(F.col(name), "since_at").alias(name) for name in ROW_COUNT_COLUMNS
    )
    totals = commits.groupBy("table_name", "since_at").agg(*sum_exprs)
    deleted = F.when(is_merged_layer(), F.col("rows_deleted")).otherwise(0)
    written = rows_written(F.struct(*ROW_COUNT_COLUMNS))
    return totals.join(
        get_layers_by_table(definitions, "table_name"), "table_name", "left"
    ).select(
        "table_name",
        "since_at",
        *ROW_COUNT_COLUMNS,
        written.alias("rows_written"),
        (written + deleted).alias("rows_touched"),
    )


def upsert_metrics(changes: DataFrame, spec: ChangeSpec, run_column: str) -> DataFrame:
    """Compute silver upsert counts and the resulting ``silver_count`` for each run that has changes."""
    actions = classify_upsert_actions(changes, spec, run_column).select(
        run_column, ACTION
    )
    count_exprs = (
        F.count_if(F.col(ACTION) == action).alias(f"rows_{action}")
        for action in ACTION_METRICS
    )
    run_counts = (
        actions.unionByName(changes.select(run_column), allowMissingColumns=True)
        .groupBy(run_column)
        .agg(*count_exprs)
    )
    inserted, updated, deleted = (
        F.col(f"rows_{action}") for action in (INSERTED, UPDATED, DELETED)
    )
    return run_counts.withColumns(
        {
            "rows_written": inserted + updated,
            "rows_touched": inserted + updated + deleted,
            # An unpartitioned window is safe here because there is only one row per run.
            "silver_count": F.sum(inserted - deleted).over(Window.orderBy(run_column)),
        }
    )
