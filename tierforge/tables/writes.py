"""Table write operations beyond plain append and overwrite. Each is a single atomic write."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tierforge.errors import WriteRefused
from tierforge.functions.basic import column, quoted
from tierforge.operators import merge
from tierforge.operators.lookups import semi_join
from tierforge.tables.scratch import scratch_tables
from tierforge.tables.table import Batch, Inspection, Table


def merge_into(
    table: Table,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    batch: Batch | None = None,
    inspect: Inspection = dict,
) -> None:
    """Replace the contents of an existing table with ``merge_fn(target_df, source_df)``.

    The source is materialized first so that it is computed once and Spark knows its size. If it is empty, the
    write is committed with any new columns, without reading or rewriting the existing rows.
    """
    if table.last_commit().holds(batch):
        return
    with scratch_tables(table.spark) as materialize:
        source_df = materialize(source_df)
        if source_df.isEmpty():
            empty_df = merge_fn(table.read(hidden=True).limit(0), source_df)
            table.append(empty_df, operation="MERGE", batch=batch, inspect=inspect)
        else:
            table.rewrite(
                lambda target_df: merge_fn(target_df, source_df),
                batch=batch,
                inspect=inspect,
            )


def upsert_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    wins: merge.UpdateCondition | None = None,
    combine: merge.CombineFn | None = None,
    batch: Batch | None = None,
    inspect: Inspection = dict,
) -> None:
    """Upsert ``source_df`` into a table, creating the table if needed. The source ``keys`` must be unique and non-null.

    See ``merge.upsert`` for ``wins`` and ``combine``.
    """
    if not table.exists():
        table.append(
            merge.build_initial_rows(source_df, combine),
            operation="MERGE",
            batch=batch,
            inspect=inspect,
        )
        return
    merge_fn = partial(merge.upsert, keys=keys, wins=wins, combine=combine)
    merge_into(table, source_df, merge_fn, batch=batch, inspect=inspect)


def insert_missing_keys(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append only the rows whose keys are not yet in the table, making the insert idempotent."""
    table.append(
        df.join(table.read(), list(keys), "left_anti") if table.exists() else df
    )


def get_high_water_mark(table: Table, watermark: str) -> Column | None:
    """Return the table's maximum ``watermark`` as a literal for predicate pushdown, or ``None`` if there is none."""
    if not table.exists():
        return None
    max_df = table.read().agg(F.max(column(watermark)).alias("mark"))
    data_type = max_df.schema["mark"].dataType
    if isinstance(data_type, TimestampType):
        # A timestamp string is ambiguous during the repeated hour when daylight saving time ends.
        epoch_micros = max_df.select(F.unix_micros("mark")).first()[0]
        return None if epoch_micros is None else F.timestamp_micros(F.lit(epoch_micros))
    max_value_str = max_df.select(F.col("mark").cast("string")).first()[0]
    return None if max_value_str is None else F.lit(max_value_str).cast(data_type)


def filter_above_high_water_mark(
    table: Table, df: DataFrame, watermark: str
) -> DataFrame:
    """Return the rows strictly above the table's high-water mark, or all rows if it has none yet."""
    high_water_mark = get_high_water_mark(table, watermark)
    return (
        df
        if high_water_mark is None
        else df.filter(column(watermark) > high_water_mark)
    )


def append_incremental(table: Table, df: DataFrame, watermark: str) -> None:
    """Append the rows above the table's high-water mark."""
    table.append(filter_above_high_water_mark(table, df, watermark))


def merge_incremental(
    table: Table, df: DataFrame, watermark: str, keys: Sequence[str]
) -> None:
    """Merge the rows above the table's high-water mark by ``keys``. Nothing is deleted."""
    incremental_df = filter_above_high_water_mark(table, df, watermark)
    if table.exists():
        merge_into(
            table,
            incremental_df,
            partial(merge.merge_newest, keys=keys, watermark=watermark),
        )
        return
    with scratch_tables(table.spark) as materialize:
        # Materialize the source: the merge reads it more than once, and it may be an expensive query.
        table.append(
            merge.merge_newest(None, materialize(incremental_df), keys, watermark),
            operation="MERGE",
        )


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    table.rewrite(lambda target_df: merge.delete(target_df, condition), "DELETE")


def update_where(
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    matching: DataFrame | None = None,
    on: Sequence[str] = (),
) -> None:
    """Apply ``assignments`` to the rows that satisfy ``condition``.

    If ``matching`` is given, it must be unique on the join keys ``on``. Only rows with a match are then updated, and
    ``assignments`` may reference the matched row's columns.
    """
    table.rewrite(
        lambda target_df: merge.update(target_df, condition, assignments, matching, on),
        "UPDATE",
    )


def replace_scopes(
    table: Table,
    source_df: DataFrame,
    scope_columns: Sequence[str],
    overwrite: bool = False,
) -> DataFrame:
    """Replace every scope (combination of ``scope_columns`` values) in ``source_df``, leaving other scopes unchanged.

    Unless ``overwrite`` is set, raises ``WriteRefused`` without writing if any of those scopes already has rows.
    Returns the scopes whose rows were replaced, with their ``replaced_count``.
    """
    table_exists = table.exists()
    existing_df = table.read() if table_exists else source_df.limit(0)
    counts_df = existing_df.groupBy(*scope_columns).agg(
        F.count("*").alias("replaced_count")
    )
    replaced_df = semi_join(counts_df, source_df.select(*map(quoted, scope_columns)))
    if not table_exists:
        table.append(merge.build_initial_rows(source_df), operation="MERGE")
    elif not overwrite and (
        conflicting_scope := replaced_df.select(*scope_columns).first()
    ):
        raise WriteRefused(
            f"scope {conflicting_scope.asDict()} already has rows; pass overwrite to replace them"
        )
    else:
        table.rewrite(
            lambda target_df: merge.replace_scopes(target_df, source_df, scope_columns)
        )
    return replaced_df
