"""Audit tables shared by all pipelines in a warehouse: run log, reconciliations and alerts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import instant, seconds_between
from tierforge.monitoring.alerts import build_failed_layer_alerts, build_mismatch_alerts
from tierforge.monitoring.reconciliation import (
    DEFAULT_TOLERANCE_PCT,
    FAIL,
    GOLD_FAILED,
    PENDING,
    verdict,
)
from tierforge.operators.columns import conform
from tierforge.session import create_local_dataframe, utc_now
from tierforge.tables.warehouse import BoundSql, Warehouse
from tierforge.tables.writes import insert_missing_keys, update_where

MAX_ERROR_LENGTH = 2000
_LINEAGE_SCHEMA = """
    run_group_id string, pipeline_id string, pipeline_name string, environment string, config_version int,
    source_path string, bronze_table string, silver_table string, gold_table string
"""
RUN_LOG_SCHEMA = f"""
    run_id string, {_LINEAGE_SCHEMA}, layer_name string, layer_type string, stage string, status string,
    rows_read bigint, rows_written bigint, rows_rejected bigint,
    started_at timestamp_ntz, completed_at timestamp_ntz, duration_seconds bigint,
    error_type string, error_message string, triggered_by string
"""
# bronze_count and silver_count are per-run counts; silver_agg_count and gold_count are the table totals being compared.
RECONCILIATION_SCHEMA = f"""
    reconciliation_id string, {_LINEAGE_SCHEMA}, scope string, bronze_count bigint, silver_count bigint,
    silver_agg_count bigint, gold_count bigint, count_diff_pct double, tolerance_pct double,
    reconciliation_status string, computed_at timestamp_ntz
"""
ALERT_SCHEMA = """
    alert_id string, pipeline_id string, environment string, subject string, body string, severity string,
    is_resolved boolean, resolved_at timestamp_ntz, resolved_by string, alert_at timestamp_ntz
"""
RECONCILIATIONS = "control.pipeline_reconciliation"
_RECONCILIATION_LOG = "control.reconciliation_log"
_LATEST_STATES_SQL = f"""
    SELECT * FROM log WHERE reconciliation_status != '{PENDING}' OR NOT EXISTS (
        SELECT 1 FROM log closed
        WHERE closed.reconciliation_id = log.reconciliation_id AND closed.reconciliation_status != '{PENDING}'
    )
"""


class AuditTables:
    """Writes to the audit tables, creating each one on first write.

    Runs only append, so any number of pipelines can run concurrently. A reconciliation is updated by appending its
    result, and the ``RECONCILIATIONS`` view exposes the latest state of each one.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._reconciliation_log = warehouse.table(_RECONCILIATION_LOG)
        self.runs = warehouse.table("control.pipeline_runs")
        self.alerts = warehouse.table("control.pipeline_alerts")

    def reconciliations(self) -> DataFrame:
        return self._warehouse.read(RECONCILIATIONS)

    def log_runs(self, runs: DataFrame) -> None:
        """Insert runs whose ``run_id`` is not already logged."""
        insert_missing_keys(self.runs, _to_run_log_rows(runs), ["run_id"])

    def log_attempts(self, records: Sequence[Mapping]) -> None:
        """Log the layer attempts of a finished run and raise alerts for any failures."""
        runs = create_local_dataframe(
            self._spark,
            [{"triggered_by": "runner", **record} for record in records],
            RUN_LOG_SCHEMA,
        )
        self.runs.append(_to_run_log_rows(runs))
        if any(record["status"] == "failed" for record in records):
            self.raise_alerts(build_failed_layer_alerts(runs))

    def raise_alerts(self, alerts: DataFrame) -> None:
        """Insert alerts whose ``alert_id`` is not already stored."""
        insert_missing_keys(self.alerts, conform(alerts, ALERT_SCHEMA), ["alert_id"])

    def resolve_alert(self, alert_id: str, resolved_by: str) -> None:
        updates = {
            "is_resolved": F.lit(True),
            "resolved_at": instant(utc_now()),
            "resolved_by": F.lit(resolved_by),
        }
        update_where(
            self.alerts,
            (F.col("alert_id") == alert_id) & ~F.col("is_resolved"),
            updates,
        )

    def open_reconciliations(self, records: Sequence[Mapping]) -> None:
        """Write pending rows before gold runs, so a crashed run leaves a record of its unfinished reconciliations."""
        self._reconciliation_log.append(self._pending(records))
        self._show_reconciliations()

    def close_reconciliation(
        self, record: Mapping, gold_count: int | None, gold_failed: bool
    ) -> None:
        """Log the gold count and final status of a pending reconciliation."""
        result_columns = verdict(
            F.col("silver_agg_count"), F.col("gold_count"), F.col("tolerance_pct")
        )
        if gold_failed:
            result_columns = {"reconciliation_status": F.lit(GOLD_FAILED)}
        self._reconciliation_log.append(
            self._pending([{**record, "gold_count": gold_count}]).withColumns(
                result_columns
            )
        )

    def record_checks(
        self, checks: DataFrame, run_metadata: Mapping[str, str], by: Sequence[str] = ()
    ) -> None:
        """Insert reconciliation rows idempotently and raise alerts for any failures.

        ``run_metadata`` holds the column values shared by all rows, including ``run_group_id``. ``by`` lists the
        grouping columns if the gold table was reconciled per group.
        """
        shared_values = {"tolerance_pct": DEFAULT_TOLERANCE_PCT, **run_metadata}
        columns = {name: F.lit(value) for name, value in shared_values.items()} | {
            "computed_at": instant(utc_now())
        }
        if by:
            columns["scope"] = F.to_json(F.struct(*by), {"ignoreNullFields": "false"})
        reconciliation_id = F.sha2(
            F.to_json(
                F.array(
                    "run_group_id", "pipeline_id", "environment", "gold_table", "scope"
                )
            ),
            256,
        )
        log_df = conform(checks.withColumns(columns), RECONCILIATION_SCHEMA).withColumn(
            "reconciliation_id", reconciliation_id
        )
        insert_missing_keys(self._reconciliation_log, log_df, ["reconciliation_id"])
        self._show_reconciliations()
        self.alert_on_mismatches(run_metadata["run_group_id"])

    def alert_on_mismatches(self, run_group_id: str) -> None:
        checks = self._reconciliation_log.read().filter(
            F.col("run_group_id") == run_group_id
        )
        if not checks.filter(F.col("reconciliation_status") == FAIL).isEmpty():
            self.raise_alerts(build_mismatch_alerts(checks))

    def _pending(self, records: Sequence[Mapping]) -> DataFrame:
        defaults = {
            "reconciliation_status": PENDING,
            "tolerance_pct": DEFAULT_TOLERANCE_PCT,
            "computed_at": utc_now(),
        }
        return create_local_dataframe(
            self._spark,
            [defaults | record for record in records],
            RECONCILIATION_SCHEMA,
        )

    def _show_reconciliations(self) -> None:
        if not self._warehouse.has(RECONCILIATIONS):
            self._warehouse.create_view(
                RECONCILIATIONS,
                BoundSql(_LATEST_STATES_SQL, {"log": _RECONCILIATION_LOG}),
            )


def _to_run_log_rows(runs: DataFrame) -> DataFrame:
    return conform(runs, RUN_LOG_SCHEMA).withColumns(
        {
            "duration_seconds": seconds_between("started_at", "completed_at"),
            "error_message": F.substring("error_message", 1, MAX_ERROR_LENGTH),
        }
    )
