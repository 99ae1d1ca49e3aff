"""Historical queries over a change feed: point-in-time snapshots, upsert actions and arrival classification."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.basic import column, instant, is_true, quoted
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.merge import ACTION, classify_action
from tierforge.operators.ordering import (
    NEXT_POSITION,
    OrderedGroups,
    get_latest_per_key,
    running_max,
)


def classify_upsert_actions(
    changes: DataFrame, spec: ChangeSpec, run_column: str
) -> DataFrame:
    """Compute the ``ACTION`` for each key and run as if the changes were upserted in ``run_column`` order.

    The action counts match what the table's commits would record, but take a single pass instead of one per run.
    The window processes at most one row per key and run.
    """
    order_by = spec.total_order(changes.drop(run_column).schema)
    latest_df = get_latest_per_key(
        changes.filter(spec.is_usable), [*spec.keys, run_column], order_by
    )
    incoming = F.struct(
        F.struct(*order_by).alias("order"), spec.is_delete.alias("deletes")
    )
    prior_runs = (
        Window.partitionBy(*map(quoted, spec.keys))
        .orderBy(run_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored = F.max(incoming).over(prior_runs)
    comparison_df = latest_df.select(
        *map(quoted, spec.keys),
        run_column,
        incoming.alias("own"),
        stored.alias("stored")
    )
    applied_df = comparison_df.filter("stored IS NULL OR own.order > stored.order")
    action = classify_action(
        is_true(~F.col("stored.deletes")), ~F.col("own.deletes"), F.lit(True)
    )
    return applied_df.withColumn(ACTION, action).drop("own", "stored")


def get_rows_as_of(
    changes: DataFrame, spec: ChangeSpec, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each key's row as of each of the ``timestamps`` (column ``as_of``), in one pass over the changes.

    Only a key's latest change at or before each timestamp matters, so all other changes are dropped first.
    """
    snapshot_times = F.array(*map(instant, sorted(set(timestamps))))
    event_time = column(spec.sequence_by[0])
    eligible_df = changes.filter(
        spec.is_usable & (event_time <= F.array_max(snapshot_times))
    )
    next_snapshot = F.coalesce(
        *(F.when(event_time <= instant(ts), instant(ts)) for ts in sorted(timestamps))
    )
    latest_df = get_latest_per_key(
        eligible_df.withColumn("_from", next_snapshot),
        [*spec.keys, "_from"],
        spec.total_order(eligible_df.schema),
    )
    window = Window.partitionBy(*map(quoted, spec.keys)).orderBy("_from")
    intervals_df = latest_df.withColumn("_until", F.lead("_from").over(window))
    valid_times = F.filter(
        snapshot_times,
        lambda ts: (ts >= F.col("_from")) & ~is_true(ts >= F.col("_until")),
    )
    return (
        intervals_df.filter(~spec.is_delete)
        .withColumn("as_of", F.explode(valid_times))
        .drop("_from", "_until")
    )


def classify_arrivals(
    changes: DataFrame, spec: ChangeSpec, arrival_time_column: str
) -> DataFrame:
    """Add an ``arrival`` column that classifies each distinct change by whether it could advance its key's state.

    Relative to the latest position among the key's strictly earlier arrivals, a change is ``late`` (lower
    position), ``resent`` (same position) or otherwise ``fresh``. Invalid changes are ``rejected``.
    """
    order_by = [arrival_time_column, *spec.sequence_by, *spec.tie_breakers]
    projected_df = changes.select(*map(quoted, [*spec.keys, *order_by]))
    # Negate the arrival time so the earliest arrival ranks highest among equal positions. Changes that arrive together
    # are scanned in position order, so a running maximum with a greater position must have arrived strictly earlier.
    arrival_priority = F.lit("1970-01-01").cast(
        changes.schema[arrival_time_column].dataType
    ) - column(arrival_time_column)
    rank_key = F.struct(
        spec.position.alias("position"), arrival_priority.alias("head_start")
    )
    groups = OrderedGroups.one_per_position(
        projected_df, spec.keys, order_by, tie_order=[]
    )
    scanned_df = groups.scan(_leader=running_max(F.when(spec.is_usable, rank_key))).rows
    arrival_status = (
        F.when(~spec.is_usable, "rejected")
        .when(F.col("_leader.position") > spec.position, "late")
        .when(F.col("_leader.head_start") > arrival_priority, "resent")
        .otherwise("fresh")
    )
    return scanned_df.withColumn("arrival", arrival_status).drop(
        "_leader", NEXT_POSITION
    )
