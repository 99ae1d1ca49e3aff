"""Apply a change data capture (CDC) stream to a table in append-only, upsert or history (SCD Type 2) mode."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.errors import WriteRefused
from tierforge.functions.basic import digest, quoted
from tierforge.operators.changes import ChangeSpec, get_latest_changes
from tierforge.operators.columns import apply_rules
from tierforge.operators.expectations import (
    DROP,
    ROWS_REJECTED,
    ValidatedBatch,
    Expectation,
)
from tierforge.operators.history import revise_history, build_version_history
from tierforge.operators.merge import build_initial_rows
from tierforge.plans.layers import APPEND_ONLY, HISTORY, UPSERT, SilverLayer
from tierforge.streaming.batches import process_available_batches, ensure_table_exists
from tierforge.tables.scratch import scratch_tables
from tierforge.tables.table import Batch, Inspection, Table
from tierforge.tables.warehouse import Warehouse
from tierforge.tables.writes import merge_into, upsert_into


def apply_cdc_stream(
    layer: SilverLayer, warehouse: Warehouse, stream_df: DataFrame
) -> Table:
    """Apply all available changes in ``stream_df`` to the layer's table, and count the rows its mode rejects."""
    table = warehouse.table(layer.name)
    spec = layer.changes
    stream_df = apply_rules(stream_df, layer.mappings)

    def write_batch(changes: DataFrame, batch: Batch | None) -> None:
        if apply_changes := {UPSERT: upsert_changes, HISTORY: extend_history}.get(
            layer.mode
        ):
            apply_changes(
                table,
                spec,
                changes,
                batch,
                lambda: {ROWS_REJECTED: changes.filter(~spec.is_usable).count()},
            )
        elif layer.mode == APPEND_ONLY and spec.sequence_by:
            expectation = Expectation(
                "has_watermark", f"{quoted(spec.sequence_by[0])} IS NOT NULL", DROP
            )
            validated = ValidatedBatch(changes, [expectation])
            table.append(
                validated.kept,
                operation="STREAMING UPDATE",
                batch=batch,
                inspect=validated.verdict,
            )
        else:
            table.append(changes, operation="STREAMING UPDATE", batch=batch)

    process_available_batches(stream_df, table, _flow_name(layer, table), write_batch)
    ensure_table_exists(stream_df, table, write_batch)
    return table


def upsert_changes(
    table: Table,
    spec: ChangeSpec,
    changes: DataFrame,
    batch: Batch | None = None,
    inspect: Inspection = dict,
) -> None:
    """Upsert the latest change per key (SCD Type 1). An existing row is only updated by a newer change."""

    def is_newer(existing: Column, incoming: Column) -> Column:
        existing_order, incoming_order = (
            F.struct(*spec.total_order(changes.schema, row.getField))
            for row in (existing, incoming)
        )
        return incoming_order > existing_order

    upsert_into(
        table,
        get_latest_changes(changes, spec),
        spec.keys,
        wins=is_newer,
        batch=batch,
        inspect=inspect,
    )


def extend_history(
    table: Table,
    spec: ChangeSpec,
    changes: DataFrame,
    batch: Batch | None = None,
    inspect: Inspection = dict,
) -> None:
    """Merge changes into a history table (SCD Type 2). A late-arriving change splits the version it falls within."""
    if not table.exists():
        table.append(
            build_initial_rows(build_version_history(changes, spec)),
            operation="MERGE",
            batch=batch,
            inspect=inspect,
        )
        return
    with scratch_tables(table.spark) as save:
        merge_into(
            table,
            changes,
            partial(revise_history, spec=spec, save=save),
            batch=batch,
            inspect=inspect,
        )


def _flow_name(layer: SilverLayer, table: Table) -> str:
    """Derive the flow name from the layer's mode, source and CDC settings, and raise if any of them has changed.

    These settings determine how the stored rows are interpreted.
    """
    spec = layer.changes
    name = f"{layer.mode}-{digest([layer.source, spec.keys, spec.sequence_by, spec.tracked_columns])}"
    if set(table.last_commit().batches) - {name}:
        raise WriteRefused(
            f"'{layer.name}' has another source, mode, key or order now; reload it or use a new name"
        )
    return name
