"""The event log of bronze and silver updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierforge.functions.basic import seconds_between
from tierforge.functions.json_values import json_value, parse_object
from tierforge.functions.text_values import count_or_zero
from tierforge.operators.lookups import join_lookup
from tierforge.operators.ordering import get_latest_per_key

COMPLETED, FAILED = "COMPLETED", "FAILED"
EVENT_SCHEMA = """
    event_id bigint, event_ts timestamp_ntz, event_type string,
    origin struct<pipeline_id: string, update_id: string, flow_name: string>, details string
"""
_DETAILS_SCHEMA = "flow_progress struct<status: variant, data_quality: struct<dropped_records: string>>"


def parse_progress_events(events: DataFrame) -> DataFrame:
    """The flow progress events, flat. One with unreadable details has no status and rejected nothing."""
    progress = parse_object(F.col("details"), _DETAILS_SCHEMA)["flow_progress"]
    # As the output of a generator, the parsed details are not parsed again for each filter on them.
    flat = events.filter(F.col("event_type") == "flow_progress").select(
        "event_id",
        "event_ts",
        "origin.*",
        F.explode(F.array(progress)).alias("progress"),
    )
    return flat.withColumns(
        {
            "status": json_value(F.col("progress.status"), StringType()),
            "rows_rejected": count_or_zero(
                F.col("progress.data_quality.dropped_records")
            ),
        }
    ).drop("progress")


def get_flow_outcomes(
    events: DataFrame, by: Sequence[str] = ("update_id", "flow_name")
) -> DataFrame:
    """One row per flow of an update that has ended. A flow that failed at any point counts as failed."""
    status = F.col("status")
    flows = (
        parse_progress_events(events)
        .dropna(subset=list(by))
        .groupBy(*by)
        .agg(
            F.when(F.bool_or(status == FAILED), "failed")
            .otherwise("success")
            .alias("status"),
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("completed_at"),
            F.count_if(status.isin(COMPLETED, FAILED)).alias("terminal_count"),
            F.sum("rows_rejected").alias("rows_rejected"),
        )
    )
    duration = seconds_between("started_at", "completed_at").alias("duration_seconds")
    return flows.filter("terminal_count > 0").select(
        *by,
        "status",
        "started_at",
        "completed_at",
        duration,
        "terminal_count",
        "rows_rejected"
    )


def get_latest_update_events(events: DataFrame) -> DataFrame:
    """The events of each pipeline's most recent update. Finding it reads no event's details."""
    update = ["pipeline_id", "update_id"]
    located = events.withColumns(
        {name: F.col("origin")[name] for name in update}
    ).dropna(subset=update)
    latest = get_latest_per_key(located, ["pipeline_id"], ["event_ts", "event_id"])
    return join_lookup(located, latest.select(*update), update, "left_semi").drop(
        *update
    )
