import json
from datetime import datetime

import pytest

from tests.support import assert_rows, write_parquet
from tierforge.monitoring.events import EVENT_SCHEMA
from tierforge.sources.files import stream_parquet
from tierforge.streaming.flow_status import update_flow_status


def write_events(path, statuses: dict[int, str]) -> None:
    """Write progress events for a single flow, using each event ID as its timestamp's day of the month."""
    write_parquet(
        path,
        event_id=list(statuses),
        event_ts=[datetime(2024, 1, day) for day in statuses],
        event_type=["flow_progress"] * len(statuses),
        origin=[{"pipeline_id": "p", "update_id": "u", "flow_name": "f"}]
        * len(statuses),
        details=[
            json.dumps({"flow_progress": {"status": status}})
            for status in statuses.values()
        ],
    )


def test_late_and_duplicate_events_are_counted_once_after_crash_recovery(
    spark, warehouse, landing, monkeypatch
):
    status_table = warehouse.table("status")
    processed_events_table = warehouse.table("counted")

    def run_stream():
        update_flow_status(
            stream_parquet(spark, str(landing), EVENT_SCHEMA),
            status_table,
            processed_events_table,
        )

    def failing_append(*_, **__):
        raise OSError("crash")

    write_events(landing / "1.parquet", {2: "FAILED", 5: "COMPLETED"})
    run_stream()
    write_events(landing / "2.parquet", {2: "FAILED", 3: "FAILED"})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(processed_events_table, "append", failing_append)
        run_stream()
    write_events(landing / "3.parquet", {1: "STARTING", 3: "FAILED"})
    run_stream()

    assert_rows(
        status_table.read().select("status", "event_count", "failure_count"),
        [("COMPLETED", 4, 2)],
    )
