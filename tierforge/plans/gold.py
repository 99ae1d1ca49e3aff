"""Build a gold layer from its SQL, as a table, a view or a materialized view."""

import importlib
import logging
import re
from collections.abc import Callable, Mapping
from operator import attrgetter

from pyspark.sql import DataFrame

from tierforge.errors import ConfigError, WriteRefused
from tierforge.functions.basic import digest, quoted
from tierforge.operators.columns import apply_rules
from tierforge.plans.layers import (
    MATERIALIZED_VIEW,
    VIEW,
    CustomTransform,
    GoldLayer,
    SqlStep,
)
from tierforge.streaming.batches import sync_from_tables
from tierforge.tables.table import Batch, Table
from tierforge.tables.warehouse import BoundSql, Warehouse
from tierforge.tables.writes import append_incremental, merge_incremental

logger = logging.getLogger(__name__)

SOURCE_PLACEHOLDER = "{silver_table}"
PASS_THROUGH_SQL = f"SELECT * FROM {SOURCE_PLACEHOLDER}"
DEFINITION_HASH = "definition_hash"
_APPEND_OPERATIONS = ("APPEND", "STREAMING UPDATE", "ADD COLUMNS")
# Match string literals and comments first so their contents are not treated as table references.
_TABLE_REFERENCE_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | --[^\n]* | /\*.*?\*/
    | (?P<keyword>\b(?:FROM|JOIN)\s+)? (?P<name>\{silver_table\} | \w+(?:\.\w+)*)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_CTE_NAME_PATTERN = re.compile(r"(\w+)`?\s*(?:\([^()]*\)\s*)?\bAS\s*\(", re.IGNORECASE)

Transforms = Mapping[str, Callable[[DataFrame], DataFrame]]


def build_gold(
    layer: GoldLayer, warehouse: Warehouse, transforms: Transforms | None = None
) -> str:
    """Build the gold layer and return the action performed.

    The action is ``view`` for a view; ``create``, ``refresh`` or ``replace`` for a materialized view;
    or the load type for a table.
    """
    layer.validate()
    table = warehouse.table(layer.name)
    if layer.materialization == VIEW:
        action = VIEW
        warehouse.create_view(layer.name, bind_sql(layer, warehouse))
    elif layer.materialization == MATERIALIZED_VIEW:
        action = _get_refresh_action(layer, table)
        _write_materialized_view(layer, warehouse, transforms)
    else:
        action = layer.load_type
        _load_table(layer, table, build_gold_dataframe(layer, warehouse, transforms))
    logger.info("Gold layer %s: %s", layer.name, action)
    return action


def build_gold_dataframe(
    layer: GoldLayer, warehouse: Warehouse, transforms: Transforms | None = None
) -> DataFrame:
    """Build a single DataFrame from the layer's SQL, then apply its mappings and custom transforms in order."""
    df = apply_rules(warehouse.sql(bind_sql(layer, warehouse)), layer.mappings)
    for step in sorted(layer.transforms, key=attrgetter("order")):
        df = df.transform(_resolve_transform(step, transforms or {}))
    return df


def bind_sql(layer: GoldLayer, warehouse: Warehouse) -> BoundSql:
    """Resolve the source placeholder, join aliases and warehouse table references in the layer's SQL.

    Each table is aliased to its unqualified name, as in a catalog, unless that collides with another name in the SQL.
    """
    *prior_steps, final_step = _get_sql_steps(layer)
    tables_by_alias = dict(layer.joins)
    cte_names = (
        name
        for step in (*prior_steps, final_step)
        for name in _CTE_NAME_PATTERN.findall(step.sql)
    )
    local_names = {
        name.lower()
        for name in (*cte_names, *(step.output_view or "" for step in prior_steps))
    }

    def bind_reference(match: re.Match) -> str:
        name = match["name"] or ""
        keyword = match["keyword"] or ""
        may_be_table = (
            (keyword or "." in name)
            and name not in layer.joins
            and name.lower() not in local_names
        )
        if name == SOURCE_PLACEHOLDER and layer.source:
            name = layer.source
        elif not (may_be_table and warehouse.has(name)):
            return match[0]
        alias = name.rpartition(".")[2]
        if tables_by_alias.get(alias, name) != name or alias.lower() in local_names:
            alias = f"{name} table"
        tables_by_alias[alias] = name
        return keyword + quoted(alias)

    steps = {
        step.output_view: _TABLE_REFERENCE_PATTERN.sub(bind_reference, step.sql)
        for step in prior_steps
        if step.output_view
    }
    query = _TABLE_REFERENCE_PATTERN.sub(bind_reference, final_step.sql)
    if layer.source and layer.source not in tables_by_alias.values():
        logger.warning(
            "The SQL of %s lacks %s, so it never reads its source",
            layer.name,
            SOURCE_PLACEHOLDER,
        )
    return BoundSql(query, tables_by_alias, steps)


def definition_hash(layer: GoldLayer) -> str:
    """Return a short hash of the settings that determine the layer's output and partitioning."""
    definition = [
        _get_sql_steps(layer),
        layer.source,
        dict(layer.joins),
        layer.mappings,
        layer.transforms,
        layer.partition_by,
    ]
    return digest(definition)


def _get_sql_steps(layer: GoldLayer) -> list[SqlStep]:
    steps = sorted(layer.steps, key=attrgetter("order")) or [
        SqlStep(layer.query or PASS_THROUGH_SQL)
    ]
    return [
        step._replace(sql=re.sub(r"[;\s]+\Z", "", step.sql).lstrip()) for step in steps
    ]


def _get_refresh_action(layer: GoldLayer, table: Table) -> str:
    commit = table.last_commit()
    if not commit.number:
        return "create"
    if DEFINITION_HASH not in commit.properties:
        raise WriteRefused(f"'{layer.name}' exists and is not a materialized view")
    return (
        "refresh"
        if commit.properties[DEFINITION_HASH] == definition_hash(layer)
        else "replace"
    )


def _write_materialized_view(
    layer: GoldLayer, warehouse: Warehouse, transforms: Transforms | None
) -> None:
    """Write a materialized view, using a streaming refresh for row-wise transforms of an append-only source."""
    table = warehouse.table(layer.name)
    properties = {DEFINITION_HASH: definition_hash(layer)}
    can_stream = (
        _is_row_by_row(layer)
        and not layer.partition_by
        and warehouse.is_stored(layer.source)
    )
    if not (
        can_stream
        and warehouse.table(layer.source).last_commit().operation in _APPEND_OPERATIONS
    ):
        table.overwrite(
            build_gold_dataframe(layer, warehouse, transforms),
            layer.partition_by,
            properties,
        )
        return

    def write_batch(batch_dfs: Mapping[str, DataFrame], batch: Batch) -> None:
        df = build_gold_dataframe(
            layer, warehouse.substituting(layer.source, batch_dfs["source"]), transforms
        )
        if batch.number == 0:
            table.overwrite(df, properties=properties, batch=batch)
        else:
            table.append(df, batch=batch)

    sync_from_tables(
        {"source": warehouse.table(layer.source)},
        table,
        properties[DEFINITION_HASH],
        write_batch,
    )


def _is_row_by_row(layer: GoldLayer) -> bool:
    return layer.row_by_row or _is_pass_through(layer)


def _is_pass_through(layer: GoldLayer) -> bool:
    has_pass_through_sql = [step.sql for step in _get_sql_steps(layer)] == [
        PASS_THROUGH_SQL
    ]
    return (
        has_pass_through_sql
        and bool(layer.source)
        and not (layer.mappings or layer.transforms)
    )


def _load_table(layer: GoldLayer, table: Table, df: DataFrame) -> None:
    if table.last_commit().properties:
        raise WriteRefused(f"'{layer.name}' exists as a view, not as a table")
    match layer.load_type:
        case "full":
            table.overwrite(df, layer.partition_by)
        case "append":
            table.append(df)
        case "delta":
            append_incremental(table, df, layer.watermark)
        case "delta_merge":
            merge_incremental(table, df, layer.watermark, layer.merge_keys)


def _resolve_transform(
    step: CustomTransform, transforms: Transforms
) -> Callable[[DataFrame], DataFrame]:
    namespace = (
        vars(importlib.import_module(step.module)) if step.module else transforms
    )
    if step.name not in namespace:
        raise ConfigError([f"the custom transform '{step.name}' is unknown"])
    return namespace[step.name]
