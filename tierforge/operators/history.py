"""Build and incrementally update SCD Type 2 version history from a change feed.

As with current-state tables, the result depends only on the set of changes, not on arrival order or batching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import is_true, named_struct, quoted, struct_of
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.key_filter import MaterializeFn, split_affected_rows
from tierforge.operators.lookups import join_lookup
from tierforge.operators.merge import ACTION, HIDDEN, classify_action, mark_unchanged
from tierforge.operators.ordering import (
    NEXT_POSITION,
    OrderedGroups,
    last_non_null,
    next_value,
    previous_value,
    running_sum,
)

# A version is valid over [START_AT, END_AT), and END_AT is null for the current version. Both hold
# the sequence column's value, or a struct if there are multiple sequence columns.
START_AT = "__start_at"
END_AT = "__end_at"
# With tracked columns, each version also records its first change's ordering columns and its change count.
FIRST_CHANGE = "__first_change"
CHANGE_COUNT = "__change_count"
_VERSION_COLUMNS = (START_AT, END_AT, FIRST_CHANGE, CHANGE_COUNT, HIDDEN)
_IS_AFFECTED = "_is_reached"


def build_version_history(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build an SCD2 history with one row per deduplicated change. The visible rows are the versions.

    Deletes and changes superseded within the same version are hidden rather than dropped, because
    a late-arriving change can fall between any two of them.
    """
    return _build_versions(
        changes.filter(spec.is_usable), spec, spec.tie_order(changes.schema)
    )


def revise_history(
    stored: DataFrame,
    changes: DataFrame,
    spec: ChangeSpec,
    save: MaterializeFn = lambda df: df,
) -> DataFrame:
    """Apply new changes to a history produced by ``build_version_history`` and return its next state.

    Only versions that are open or end at or after their key's earliest new change are rebuilt. The rest pass through
    unchanged, which avoids reprocessing a hot key's full history, and a Bloom filter keeps nearly all of them out of
    every shuffle. ``save`` materializes intermediate results that would otherwise be recomputed.
    """
    changes = changes.filter(spec.is_usable)
    time_column = spec.sequence_by[0]
    end_time = (
        F.col(END_AT)[time_column] if len(spec.sequence_by) > 1 else F.col(END_AT)
    )
    candidate_df, unaffected_df = split_affected_rows(
        stored, changes, spec.keys, time_column, end_time, save
    )
    flagged_df = save(_flag_affected_rows(candidate_df, changes, spec))
    revised_df = _merge_history_changes(
        flagged_df.filter(_IS_AFFECTED).drop(_IS_AFFECTED), changes, spec
    )
    unchanged_df = mark_unchanged(
        flagged_df.filter(~F.col(_IS_AFFECTED))
        .drop(_IS_AFFECTED)
        .unionByName(unaffected_df)
    )
    return revised_df.unionByName(unchanged_df, allowMissingColumns=True)


def _flag_affected_rows(
    stored: DataFrame, changes: DataFrame, spec: ChangeSpec
) -> DataFrame:
    earliest_df = (
        changes.filter(spec.is_usable)
        .groupBy(*map(quoted, spec.keys))
        .agg(F.min(spec.position).alias("_since"))
    )
    min_position = F.col("_since")
    end_at = F.col(END_AT)
    is_affected = min_position.isNotNull() & (
        end_at.isNull() | (end_at >= min_position)
    )
    return (
        join_lookup(stored, earliest_df, spec.keys)
        .withColumn(_IS_AFFECTED, is_affected)
        .drop("_since")
    )


def _merge_history_changes(
    stored: DataFrame, changes: DataFrame, spec: ChangeSpec
) -> DataFrame:
    """Rebuild versions from the stored rows and new changes, and label each row with its merge action."""
    new_state = struct_of(name for name in _VERSION_COLUMNS if name in stored.columns)
    old_state = F.col("_before")
    existing_df = stored.withColumn("_before", new_state).drop(*_VERSION_COLUMNS)
    # Prefer the stored row on ties so that replaying a change is idempotent.
    tie_order = [*spec.tie_order(changes.schema), old_state.isNotNull()]
    revised_df = _build_versions(
        existing_df.unionByName(changes, allowMissingColumns=True), spec, tie_order
    )
    # A stored row's successor may be outside the subset being rebuilt.
    revised_df = revised_df.withColumn(END_AT, F.least(END_AT, old_state[END_AT]))
    action = classify_action(
        is_true(~old_state[HIDDEN]), ~F.col(HIDDEN), old_state != new_state
    )
    return revised_df.withColumn(ACTION, action).drop("_before")


def _build_versions(
    changes: DataFrame, spec: ChangeSpec, tie_order: list[Column]
) -> DataFrame:
    groups = OrderedGroups.one_per_position(
        changes, spec.keys, spec.sequence_by, tie_order
    )
    if spec.tracked_columns:
        return _build_tracked_versions(groups, spec)
    version_columns = {
        START_AT: spec.position,
        END_AT: spec.as_position(F.col(NEXT_POSITION)),
        HIDDEN: spec.is_delete,
    }
    return groups.rows.withColumns(version_columns).drop(NEXT_POSITION)


def _build_tracked_versions(groups: OrderedGroups, spec: ChangeSpec) -> DataFrame:
    """Group consecutive changes with equal tracked values into one version, represented by its last change."""
    tracked = F.struct(
        spec.is_delete.alias("_deletes"), *map(quoted, spec.tracked_columns)
    )
    scanned = groups.scan(
        _previous=previous_value(tracked),
        _next=next_value(tracked),
        _number=running_sum(F.lit(1)),
    )
    previous = F.col("_previous")
    row_number = F.col("_number")
    old_state = F.col("_before")
    version_start = named_struct(
        change=struct_of([*spec.sequence_by, *spec.tie_breakers]), number=row_number
    )
    if "_before" in groups.rows.columns:
        # An incremental rebuild may begin mid-version, so recover the version's start from the first stored row.
        stored_start = named_struct(
            change=old_state[FIRST_CHANGE],
            number=row_number + 1 - old_state[CHANGE_COUNT],
        )
        version_start = F.when(
            previous.isNull() & old_state.isNotNull(), stored_start
        ).otherwise(version_start)
    with_start_df = scanned.scan(
        _first=last_non_null(F.when(~previous.eqNullSafe(tracked), version_start))
    ).rows
    first_change = F.col("_first.change")
    versions_df = with_start_df.withColumns(
        {
            START_AT: spec.as_position(
                F.struct(*(first_change[name].alias(name) for name in spec.sequence_by))
            ),
            END_AT: spec.as_position(F.col(NEXT_POSITION)),
            FIRST_CHANGE: first_change,
            CHANGE_COUNT: row_number - F.col("_first.number") + 1,
            HIDDEN: spec.is_delete | F.col("_next").eqNullSafe(tracked),
        }
    )
    return versions_df.drop(NEXT_POSITION, "_previous", "_next", "_number", "_first")
