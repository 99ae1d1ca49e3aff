from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df
from tierforge.monitoring.alerts import build_failed_layer_alerts
from tierforge.monitoring.audit import AuditTables
from tierforge.monitoring.events import EVENT_SCHEMA
from tierforge.monitoring.reconciliation import compare_counts, verdict
from tierforge.monitoring.run_log import build_run_log_from_events

NOON = datetime(2024, 1, 1, 12)
DEFINITION_SCHEMA = """
    definition_id int, created_at timestamp_ntz, environment string, target_table string, dlt_mode string,
    source_table string
"""


@pytest.fixture
def audit(warehouse):
    return AuditTables(warehouse)


def test_reconciliation_verdicts(spark):
    cases = [
        (0, 0, 0.0, "PASS"),
        (0, 3, 100.0, "FAIL"),
        (200, 199, 0.5, "PASS"),
        (100, 102, 2.0, "FAIL"),
        (None, 3, None, "UNKNOWN"),
        (3, None, None, "UNKNOWN"),
    ]
    counts_df = create_df(
        spark, "silver bigint, gold bigint", [case[:2] for case in cases]
    )
    assert_rows(
        counts_df.withColumns(verdict(F.col("silver"), F.col("gold"), F.lit(0.5))),
        cases,
    )


def test_record_checks_stores_results_and_alerts_once_per_failing_group(spark, audit):
    silver_df, gold_df = (
        create_df(spark, "plant string", plants)
        for plants in ([("a",), (None,)], [("a",), ("b",)])
    )
    run_metadata = {
        "run_group_id": "r",
        "environment": "qa",
        "silver_table": "silver",
        "gold_table": "gold",
    }
    for _ in range(2):
        audit.record_checks(
            compare_counts(silver_df, gold_df, ["plant"]), run_metadata, by=["plant"]
        )

    assert audit.reconciliations().count() == 3
    subjects = [
        (f'[QA] Reconciliation FAILED — gold {{"plant":{plant}}}',)
        for plant in ('"b"', "null")
    ]
    assert_rows(audit.alerts.read().select("subject"), subjects)


def test_run_log_defers_unfinished_flows_without_duplicating_logged_runs(
    spark, warehouse, audit
):
    warehouse.table("slow").append(spark.range(3))
    definitions_df = create_df(
        spark, DEFINITION_SCHEMA, [(1, NOON, "qa", "slow", "bronze", None)]
    )
    empty_runs_df = create_df(
        spark,
        "layer_name string, run_group_id string, status string, completed_at timestamp_ntz",
        [],
    )
    flow_statuses = [("quick", "FAILED"), ("slow", "RUNNING"), ("slow", "COMPLETED")]
    events = [
        (
            event_id,
            NOON,
            "flow_progress",
            ("p", "u", flow),
            f'{{"flow_progress": {{"status": "{status}"}}}}',
        )
        for event_id, (flow, status) in enumerate(flow_statuses)
    ]

    for event_count, expected_runs in (
        (2, [("quick", None)]),
        (3, [("quick", None), ("slow", 3)]),
    ):
        events_df = create_df(spark, EVENT_SCHEMA, events[:event_count])
        audit.log_runs(
            build_run_log_from_events(
                events_df, warehouse.commit_history(), empty_runs_df, definitions_df
            )
        )
        audit.raise_alerts(build_failed_layer_alerts(audit.runs.read()))
        assert_rows(
            audit.runs.read().select("layer_name", "rows_written"), expected_runs
        )
        assert audit.alerts.read().count() == 1
