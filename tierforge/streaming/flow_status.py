"""Stream the event log into a table of each flow's latest status.

Each event is counted exactly once no matter how late it arrives, so no watermark can bound a state store.
Counted event IDs are stored in a table for deduplication instead, at a cost of a few bytes each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.monitoring.events import FAILED, parse_progress_events
from tierforge.session import cached
from tierforge.streaming.batches import process_available_batches, ensure_table_exists
from tierforge.tables.table import Batch, Table
from tierforge.tables.writes import upsert_into

_FLOW_KEY = ("pipeline_id", "flow_name")
# Columns taken from the latest event. The ordering columns must come first for struct comparison.
_LAST_EVENT_COLUMNS = ("status_at", "event_id", "status", "update_id")
_COUNT_COLUMNS = ("event_count", "failure_count")


def update_flow_status(
    events_df: DataFrame, status_table: Table, counted_ids_table: Table
) -> None:
    """Update ``status_table`` from an event stream with each flow's latest event and its event and failure counts."""

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        with cached(batch_df.dropDuplicates(["event_id"])) as deduplicated_df:
            uncounted_df = _filter_uncounted_events(deduplicated_df, counted_ids_table)
            # Record the IDs last: after a crash between the writes, the retried batch sees the same uncounted events.
            upsert_into(
                status_table,
                _aggregate_by_flow(uncounted_df),
                _FLOW_KEY,
                combine=_merge_flow_status,
                batch=batch,
            )
            counted_ids_table.append(uncounted_df.select("event_id"), batch=batch)

    progress_df = (
        parse_progress_events(events_df)
        .dropna(subset=[*_FLOW_KEY, "status"])
        .withColumnRenamed("event_ts", "status_at")
    )
    stream = progress_df.select(*_FLOW_KEY, *_LAST_EVENT_COLUMNS)
    process_available_batches(stream, status_table, "events", write_batch)
    ensure_table_exists(stream, status_table, write_batch)


def _filter_uncounted_events(
    events_df: DataFrame, counted_ids_table: Table
) -> DataFrame:
    if not counted_ids_table.exists():
        return events_df
    # IDs mostly increase over time, so this lower bound lets the scan skip nearly all old IDs.
    min_event_id = events_df.agg(F.min("event_id")).first()[0]
    return events_df.join(
        counted_ids_table.read().filter(F.col("event_id") >= min_event_id),
        "event_id",
        "left_anti",
    )


def _aggregate_by_flow(events_df: DataFrame) -> DataFrame:
    flows_df = events_df.groupBy(*_FLOW_KEY).agg(
        F.max(F.struct(*_LAST_EVENT_COLUMNS)).alias("last"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("status") == FAILED).alias("failure_count"),
    )
    return flows_df.select(*_FLOW_KEY, "last.*", *_COUNT_COLUMNS)


def _merge_flow_status(old: Column, new: Column) -> dict[str, Column]:
    latest_event = F.greatest(
        *(
            F.struct(*(row[name].alias(name) for name in _LAST_EVENT_COLUMNS))
            for row in (old, new)
        )
    )
    return {name: latest_event[name] for name in _LAST_EVENT_COLUMNS} | {
        name: F.zeroifnull(old[name]) + new[name] for name in _COUNT_COLUMNS
    }
