"""Alert rows for failed layers and failed reconciliations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import null_to_empty
from tierforge.monitoring.reconciliation import FAIL

# Maximum subject and body lengths in the alert table, in characters.
MAX_SUBJECT = 500
MAX_BODY = 2000


def build_failed_layer_alerts(runs: DataFrame) -> DataFrame:
    """Build one critical alert per failed run, using the run ID as ``alert_id``."""
    tier_label = F.when(F.col("layer_type") == "spark", "Gold").otherwise(
        "Bronze/silver"
    )
    body_template = "Pipeline: %s\nLayer: %s\nEnvironment: %s\n\nError: %s"
    return build_alerts(
        runs.filter(F.col("status") == "failed"),
        alert_id=F.col("run_id"),
        headline=F.format_string("%s layer failed — %s", tier_label, "layer_name"),
        body=F.format_string(
            body_template,
            "pipeline_id",
            "layer_name",
            _environment_or_unknown(),
            null_to_empty("error_message"),
        ),
        alert_at=F.coalesce("completed_at", "started_at"),
    )


def build_mismatch_alerts(reconciliations: DataFrame) -> DataFrame:
    """Build one critical alert per failed reconciliation, using the reconciliation ID as ``alert_id``."""
    body_template = "Pipeline: %s\n%s has %d rows\n%s has %d rows\nThey differ by %.2f%%, and %.2f%% is tolerated."
    detail_columns = (
        "pipeline_id",
        "silver_table",
        "silver_agg_count",
        "gold_table",
        "gold_count",
    )
    return build_alerts(
        reconciliations.filter(F.col("reconciliation_status") == FAIL),
        alert_id=F.col("reconciliation_id"),
        headline=F.concat_ws(
            " ", F.lit("Reconciliation FAILED —"), "gold_table", "scope"
        ),
        body=F.format_string(
            body_template, *detail_columns, "count_diff_pct", "tolerance_pct"
        ),
        alert_at=F.col("computed_at"),
    )


def build_alerts(
    failures: DataFrame,
    alert_id: Column,
    headline: Column,
    body: Column,
    alert_at: Column,
) -> DataFrame:
    """Build one critical alert per row of ``failures``, which must have ``pipeline_id`` and ``environment``."""
    subject = F.format_string("[%s] %s", F.upper(_environment_or_unknown()), headline)
    return failures.select(
        alert_id.alias("alert_id"),
        "pipeline_id",
        "environment",
        F.substring(subject, 1, MAX_SUBJECT).alias("subject"),
        F.substring(body, 1, MAX_BODY).alias("body"),
        F.lit("critical").alias("severity"),
        F.lit(False).alias("is_resolved"),
        alert_at.alias("alert_at"),
    )


def _environment_or_unknown() -> Column:
    return F.coalesce("environment", F.lit("unknown"))
