"""Load a silver layer that joins bronze entities, using a single checkpointed stream of their new rows.

A stream-stream join would need unbounded state for both sides, because a matching row can arrive at any time.
Here the tables themselves hold that state.
"""

import re
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import digest, quoted, struct_of
from tierforge.operators.changes import ChangeSpec, get_current_rows, get_latest_changes
from tierforge.operators.columns import apply_rules
from tierforge.operators.joins import (
    JoinSide,
    build_select_expressions,
    parse_equi_join_keys,
    join_incremental,
    join_sides,
)
from tierforge.operators.lookups import prepare_lookup_for_join, semi_join
from tierforge.operators.merge import HIDDEN, ROW_KEY
from tierforge.plans.layers import APPEND_ONLY, UPSERT, Entity, SilverLayer
from tierforge.session import run_concurrently
from tierforge.streaming.batches import sync_from_tables
from tierforge.streaming.capture import upsert_changes
from tierforge.tables.table import Batch, Table
from tierforge.tables.warehouse import Warehouse
from tierforge.tables.writes import upsert_into

_BRONZE_FILE = "_bronze_file"

DataFramesByAlias = Mapping[str, DataFrame]


def load_entity_join(layer: SilverLayer, warehouse: Warehouse) -> Table:
    """Load the joined layer, incrementally where possible.

    Upsert mode recomputes the rows whose inputs changed. In other modes an inner join is append-only, while an outer
    join needs a full refresh because a new row can change any earlier result. Sources that are not stored in the
    warehouse cannot be streamed, so they also force a full refresh.
    """
    table = warehouse.table(layer.name)
    join = layer.source
    all_stored = all(warehouse.is_stored(entity.table) for entity in join.entities)
    if all_stored and (layer.mode == UPSERT or join.join_type == "inner"):
        sources = {
            entity.alias: warehouse.table(entity.table) for entity in join.entities
        }
        write_batch = partial(
            _upsert_joined_rows if layer.mode == UPSERT else _append_joined_rows,
            layer,
            warehouse,
        )
        sync_from_tables(
            sources,
            table,
            digest(repr(layer)),
            write_batch,
            file_column=None if layer.mode == UPSERT else _BRONZE_FILE,
        )
        return table
    entity_dfs = _apply_pre_join_mappings(
        layer, {entity.alias: warehouse.read(entity.table) for entity in join.entities}
    )
    if layer.mode == UPSERT:
        current_dfs = {
            entity: get_current_rows(
                entity_dfs[entity.alias], _build_change_spec(layer, entity)
            )
            for entity in join.entities
        }
        entity_dfs = {
            entity.alias: prepare_lookup_for_join(df) if entity.on else df
            for entity, df in current_dfs.items()
        }
    table.overwrite(_join_entities(layer, entity_dfs))
    return table


def _append_joined_rows(
    layer: SilverLayer, warehouse: Warehouse, new: DataFramesByAlias, batch: Batch
) -> None:
    """Append the join results that involve a new row. Existing rows are read from the files already joined."""
    table = warehouse.table(layer.name)
    joined_files = warehouse.table(layer.joined_files_name)
    new_files_df = reduce(
        DataFrame.union, (df.select(_BRONZE_FILE) for df in new.values())
    ).distinct()
    mapped_dfs = _apply_pre_join_mappings(
        layer, {alias: df.drop(_BRONZE_FILE) for alias, df in new.items()}
    )
    if batch.number == 0:
        table.overwrite(_join_entities(layer, mapped_dfs), batch=batch)
        joined_files.overwrite(new_files_df, batch=batch)
        return

    def read_processed_rows(entity: Entity) -> DataFrame:
        df = (
            warehouse.table(entity.table)
            .read()
            .withColumn(_BRONZE_FILE, F.col("_metadata.file_path"))
        )
        return semi_join(df, joined_files.read()).drop(_BRONZE_FILE)

    existing_sides = _build_join_sides(
        layer,
        _apply_pre_join_mappings(
            layer,
            {
                entity.alias: read_processed_rows(entity)
                for entity in layer.source.entities
            },
        ),
    )
    joined_df = join_incremental(
        existing_sides,
        {side.alias: side.rows for side in _build_join_sides(layer, mapped_dfs)},
        layer.source.columns,
    )
    # Record the files last: after a crash between the writes, the retried batch finds its joined rows already committed.
    table.append(
        apply_rules(joined_df, layer.mappings[_count_pre_join_mappings(layer) :]),
        batch=batch,
    )
    joined_files.append(new_files_df, batch=batch)


def _upsert_joined_rows(
    layer: SilverLayer, warehouse: Warehouse, new: DataFramesByAlias, batch: Batch
) -> None:
    """Store each entity's latest changes in its own state table, then recompute the join for the affected keys.

    An upsert keeps only the latest joined row per key. Joining the latest changes produces that row without joining
    every change of one entity to every change of the next.
    """
    table, entities, new = (
        warehouse.table(layer.name),
        layer.source.entities,
        _apply_pre_join_mappings(layer, new),
    )

    def update_state(entity: Entity) -> tuple[str, DataFrame]:
        state_table = warehouse.table(layer.state_name(entity))
        spec = _build_change_spec(layer, entity)
        if batch.number == 0:
            state_table.overwrite(
                get_latest_changes(new[entity.alias], spec), batch=batch
            )
        else:
            upsert_changes(state_table, spec, new[entity.alias], batch)
        return entity.alias, state_table.read()

    state_dfs = dict(run_concurrently(warehouse.spark, update_state, entities))
    primary_alias = entities[0].alias
    affected_keys_df = (
        _find_affected_keys(layer, state_dfs, new) if batch.number else None
    )
    if affected_keys_df is None:
        table.overwrite(
            _join_entities(layer, state_dfs, with_key=True).withColumn(
                HIDDEN, F.lit(False)
            ),
            batch=batch,
        )
        return
    primary_df = state_dfs[primary_alias].join(
        affected_keys_df, struct_of(layer.changes.keys) == F.col(ROW_KEY), "left_semi"
    )
    joined_df = _join_entities(
        layer, state_dfs | {primary_alias: primary_df}, with_key=True
    ).withColumn(HIDDEN, F.lit(False))
    upsert_into(
        table,
        affected_keys_df.join(joined_df, ROW_KEY, "left").fillna(True, [HIDDEN]),
        [ROW_KEY],
        batch=batch,
    )


def _find_affected_keys(
    layer: SilverLayer, state_dfs: DataFramesByAlias, new: DataFramesByAlias
) -> DataFrame | None:
    """Return the keys whose primary row or any joined row changed, or ``None`` if they cannot be derived for this join."""
    if layer.source.join_type not in ("inner", "left"):
        return None
    primary_entity, *other_entities = layer.source.entities
    sides = _build_join_sides(layer, state_dfs)
    key_dfs = [
        new[primary_entity.alias]
        .filter(layer.changes.is_usable)
        .alias(primary_entity.alias)
        .selectExpr(_row_key(layer))
    ]
    for index, entity in enumerate(other_entities, 1):
        qualified_keys = {f"{entity.alias}.{key}".lower() for key in entity.keys}
        join_key_pairs = [
            pair
            for pair in parse_equi_join_keys(entity.on, entity.alias)
            if pair[1].replace("`", "").lower() in qualified_keys
        ]
        if not join_key_pairs:
            return None
        changed_keys_df = (
            new[entity.alias]
            .select(*map(quoted, entity.keys), F.lit(True).alias("_has_changed"))
            .distinct()
        )
        changed_side = JoinSide(
            changed_keys_df, entity.alias, " AND ".join(map(" = ".join, join_key_pairs))
        )
        joined_df = join_sides(
            [*sides[:index], changed_side],
            "left",
            [_row_key(layer), "_has_changed"],
            is_to_one=True,
        )
        key_dfs.append(joined_df.filter("_has_changed").select(ROW_KEY))
    return reduce(DataFrame.union, key_dfs).distinct()


def _join_entities(
    layer: SilverLayer, entity_dfs: DataFramesByAlias, with_key: bool = False
) -> DataFrame:
    sides = _build_join_sides(layer, entity_dfs)
    columns = [
        *(layer.source.columns or build_select_expressions(sides)),
        *([_row_key(layer)] if with_key else []),
    ]
    joined_df = join_sides(
        sides, layer.source.join_type, columns, is_to_one=layer.mode == UPSERT
    )
    return apply_rules(joined_df, layer.mappings[_count_pre_join_mappings(layer) :])


def _row_key(layer: SilverLayer) -> str:
    primary_alias = quoted(layer.source.entities[0].alias)
    return f"struct({', '.join(f'{primary_alias}.{quoted(key)}' for key in layer.changes.keys)}) AS {ROW_KEY}"


def _build_join_sides(
    layer: SilverLayer, entity_dfs: DataFramesByAlias
) -> list[JoinSide]:
    """Build one join side per entity. Only the primary (first) entity is filtered by the layer's mode."""
    primary_side, *other_sides = (
        JoinSide(entity_dfs[entity.alias], entity.alias, entity.on)
        for entity in layer.source.entities
    )
    mode_filter = {
        APPEND_ONLY: layer.changes.has_watermark,
        UPSERT: ~layer.changes.is_delete,
    }.get(layer.mode, F.lit(True))
    return [
        primary_side._replace(rows=primary_side.rows.filter(mode_filter)),
        *other_sides,
    ]


def _build_change_spec(layer: SilverLayer, entity: Entity) -> ChangeSpec:
    keys = layer.changes.keys if entity == layer.source.entities[0] else entity.keys
    return ChangeSpec(keys, layer.changes.sequence_by, layer.changes.tie_breakers)


def _apply_pre_join_mappings(
    layer: SilverLayer, entity_dfs: DataFramesByAlias
) -> dict[str, DataFrame]:
    primary_alias = layer.source.entities[0].alias
    return {
        **entity_dfs,
        primary_alias: apply_rules(
            entity_dfs[primary_alias], layer.mappings[: _count_pre_join_mappings(layer)]
        ),
    }


def _count_pre_join_mappings(layer: SilverLayer) -> int:
    """Count the mappings applied to the primary entity before the join.

    These run through the last mapping that sets a key, an ordering column or a column in the delete condition.
    """
    spec = layer.changes
    delete_identifiers = map(
        "".join, re.findall(r"`([^`]+)`|(\w+)", spec.delete_condition or "")
    )
    cdc_columns = {
        name.lower()
        for name in (
            *spec.keys,
            *spec.sequence_by,
            *spec.tie_breakers,
            *delete_identifiers,
        )
    }
    return max(
        (
            position
            for position, rule in enumerate(layer.mappings, 1)
            if rule.target.lower() in cdc_columns
        ),
        default=0,
    )
