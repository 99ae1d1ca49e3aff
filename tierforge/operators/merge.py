"""MERGE, UPDATE and DELETE implemented as queries that return a table's next state.

Each result has an ``_action`` column recording the operation applied to the row. Tables count these actions during
the write, so write metrics need no second pass. Use ``drop_deleted_rows`` to get the rows to persist.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierforge.functions.basic import all_not_null, column, is_true, quoted, struct_of
from tierforge.operators.columns import LOAD_COLUMNS, add_missing_columns, is_storable
from tierforge.operators.lookups import join_lookup
from tierforge.operators.ordering import get_latest_per_key

# Marks rows that are stored but not visible to readers, such as tombstones.
HIDDEN = "_hidden"
# The merge key for rows whose data columns do not contain it.
ROW_KEY = "_row_key"
INTERNAL_COLUMNS = (HIDDEN, ROW_KEY)
ACTION = "_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
# Maps each action to the name of its row count in the commit metrics.
ACTION_METRICS = {
    INSERTED: "numTargetRowsInserted",
    UPDATED: "numTargetRowsUpdated",
    DELETED: "numTargetRowsDeleted",
}

# Both callbacks receive a key's stored row (null if there is none) and its incoming row, as structs.
UpdateCondition = Callable[[Column, Column], Column]
CombineFn = Callable[[Column, Column], Mapping[str, Column]]


def classify_action(
    was_visible: Column, is_visible: Column, is_changed: Column
) -> Column:
    """Classify a row as inserted, updated or deleted from the reader's perspective, or null if unchanged."""
    return (
        F.when(is_visible & ~was_visible, INSERTED)
        .when(was_visible & ~is_visible, DELETED)
        .when(is_visible & is_changed, UPDATED)
    )


def build_action_metrics() -> list[Column]:
    return [
        F.count_if(F.col(ACTION) == action).alias(name)
        for action, name in ACTION_METRICS.items()
    ]


def drop_deleted_rows(df: DataFrame) -> DataFrame:
    """Drop deleted rows and the action column, retaining hidden rows as tombstones."""
    not_deleted = ~F.col(ACTION).eqNullSafe(DELETED)
    return df.filter(
        not_deleted | F.col(HIDDEN) if HIDDEN in df.columns else not_deleted
    ).drop(ACTION)


def filter_visible_rows(df: DataFrame) -> DataFrame:
    """Return the stored rows that are visible to readers."""
    return (
        df.filter(~F.col(HIDDEN)).drop(*INTERNAL_COLUMNS)
        if HIDDEN in df.columns
        else df
    )


def mark_unchanged(df: DataFrame) -> DataFrame:
    return df.withColumn(ACTION, F.lit(None).cast("string"))


def content_hash(
    schema: StructType, get_column: Callable[[str], Column] = column
) -> Column:
    """Hash a row's contents for use as a deterministic final tie-breaker, independent of arrival order."""
    column_names = sorted(field.name for field in schema if is_storable(field.dataType))
    values = [
        get_column(name) for name in column_names if name not in (*LOAD_COLUMNS, HIDDEN)
    ]
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(*values, *(value.isNull() for value in values))


def build_initial_rows(
    incoming: DataFrame, combine: CombineFn | None = None
) -> DataFrame:
    """Return the result of an ``upsert`` into an empty table, without performing the join."""
    if combine:
        incoming = incoming.withColumns(
            dict(
                combine(F.lit(None).cast(incoming.schema), struct_of(incoming.columns))
            )
        )
    is_visible = ~F.col(HIDDEN) if HIDDEN in incoming.columns else F.lit(True)
    return incoming.withColumn(ACTION, F.when(is_visible, INSERTED))


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    wins: UpdateCondition | None = None,
    combine: CombineFn | None = None,
) -> DataFrame:
    """Insert incoming rows with new keys and update matching rows. Both inputs must be unique by key.

    ``wins(old, new)`` is the update condition; by default all matches are updated. ``combine(old, new)`` returns
    expressions for columns that do not simply take the incoming value. Unmatched stored rows bypass this logic via
    an anti join, so they are not shuffled if the incoming key set is small enough for Spark to broadcast.
    """
    stored = add_missing_columns(stored, incoming.schema)
    incoming = add_missing_columns(incoming, stored.schema)
    key_names = {key.lower() for key in keys}
    column_names = stored.columns
    old = F.col("_old")
    new = F.col("_new")
    is_applied = F.col("_taken")
    overrides = combine(old, new) if combine else {}

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*map(quoted, keys), struct_of(column_names).alias(alias))

    def merge_column(name: str) -> Column:
        if name.lower() in key_names:
            return column(name)
        return F.when(is_applied, overrides.get(name, new[name])).otherwise(old[name])

    should_apply = (
        F.lit(True) if wins is None else old.isNull() | is_true(wins(old, new))
    )
    incoming_keys_df = incoming.select(*map(quoted, keys))
    matched_df, unmatched_df = (
        stored.join(incoming_keys_df, list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    joined_df = (
        pack_rows(incoming, "_new")
        .join(pack_rows(matched_df, "_old"), list(keys), "left")
        .withColumn("_taken", should_apply)
    )
    if HIDDEN in column_names:
        action = classify_action(
            is_true(~old[HIDDEN]), ~merge_column(HIDDEN), is_applied
        )
    else:
        action = classify_action(old.isNotNull(), F.lit(True), is_applied)
    merged_df = joined_df.select(
        *(merge_column(name).alias(name) for name in column_names), action.alias(ACTION)
    )
    return merged_df.unionByName(mark_unchanged(unmatched_df))


def merge_newest(
    stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str], watermark: str
) -> DataFrame:
    """Upsert the latest incoming row for each key.

    Keys are compared with ``=`` as in SQL MERGE, so rows with a null key column never match. These rows bypass
    the join, where they would all be shuffled to a single task.
    """
    has_key = all_not_null(keys)
    latest_df = get_latest_per_key(
        incoming.filter(has_key), keys, [watermark, content_hash(incoming.schema)]
    )
    null_key_df = build_initial_rows(incoming.filter(~has_key))
    if stored is None:
        return build_initial_rows(latest_df).unionByName(null_key_df)
    merged_df = upsert(stored.filter(has_key), latest_df, keys).unionByName(
        null_key_df, allowMissingColumns=True
    )
    return merged_df.unionByName(
        mark_unchanged(stored.filter(~has_key)), allowMissingColumns=True
    )


def delete(stored: DataFrame, condition: Column) -> DataFrame:
    """Mark visible rows as deleted where ``condition`` is true."""
    if HIDDEN in stored.columns:
        condition = condition & ~F.col(HIDDEN)
    return stored.withColumn(ACTION, F.when(condition, DELETED))


def update(
    stored: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    source_df: DataFrame | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Apply ``assignments`` to rows that satisfy ``condition`` and, if ``source_df`` is given, have a match in it."""
    column_names = stored.columns
    if source_df is not None:
        stored = join_lookup(stored, source_df.withColumn("_matched", F.lit(True)), on)
        condition = condition & F.col("_matched")
    updates = {
        name: F.when(condition, value).otherwise(column(name))
        for name, value in assignments.items()
    }
    return stored.withColumns({**updates, ACTION: F.when(condition, UPDATED)}).select(
        *map(quoted, column_names), ACTION
    )


def replace_scopes(
    stored: DataFrame, incoming: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    """Delete stored rows that match an incoming row on ``scope_columns``, and insert the incoming rows."""
    scopes_df = (
        incoming.select(*map(quoted, scope_columns))
        .distinct()
        .withColumn(ACTION, F.lit(DELETED))
    )
    return join_lookup(stored, scopes_df, scope_columns).unionByName(
        build_initial_rows(incoming), allowMissingColumns=True
    )
