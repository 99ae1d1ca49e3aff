"""Validate a pipeline config against the landing zone and the warehouse without loading or writing data."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.errors import AnalysisException

from tierforge.filesystem import FileSystem
from tierforge.functions.basic import struct_of
from tierforge.operators.changes import get_latest_changes
from tierforge.operators.columns import apply_rules
from tierforge.plans.gold import bind_sql
from tierforge.plans.layers import (
    HISTORY,
    UPSERT,
    BronzeLayer,
    GoldLayer,
    Layer,
    PipelineConfig,
    SilverLayer,
)
from tierforge.sources.files import FileSource
from tierforge.tables.warehouse import Warehouse


class ReadinessIssue(NamedTuple):
    """An issue found in a layer. If ``blocks`` is true the layer would fail; other issues may be transient."""

    layer: str
    message: str
    blocks: bool = False


def check_readiness(
    config: PipelineConfig, warehouse: Warehouse
) -> list[ReadinessIssue]:
    """Report missing directories and tables, and SQL or keys that do not resolve against the source schemas."""
    return [
        issue
        for layer in config.layers
        for issue in _find_layer_issues(layer, warehouse)
    ]


def find_missing_catalog_entries(
    config: PipelineConfig, warehouse: Warehouse
) -> list[str]:
    """Return the pipeline's tables, views and metric views that are not registered in the Spark catalog."""
    names = [
        *(layer.name for layer in config.layers),
        *(metric.view_name for metric in config.metrics),
    ]
    return [name for name in dict.fromkeys(names) if not warehouse.catalog.has(name)]


def _find_layer_issues(layer: Layer, warehouse: Warehouse) -> Iterator[ReadinessIssue]:
    if not warehouse.has(layer.name):
        yield ReadinessIssue(layer.name, "has not been loaded yet")
    if isinstance(layer, BronzeLayer):
        for path in layer.source.paths if isinstance(layer.source, FileSource) else ():
            if not FileSystem(warehouse.spark, path).exists(path):
                yield ReadinessIssue(layer.name, f"has no landing folder {path} yet")
    elif all(map(warehouse.has, layer.sources)):
        try:
            _analyze_layer(layer, warehouse)
        except AnalysisException as error:
            yield ReadinessIssue(
                layer.name,
                "cannot run: " + str(error).strip().partition("\n")[0],
                blocks=True,
            )


def _analyze_layer(layer: SilverLayer | GoldLayer, warehouse: Warehouse) -> None:
    """Resolve the layer's SQL and columns with Spark's analyzer. Skip custom transforms, which may trigger jobs."""
    if isinstance(layer, GoldLayer):
        apply_rules(warehouse.sql(bind_sql(layer, warehouse)), layer.mappings)
    elif isinstance(layer.source, str):
        spec = layer.changes
        df = apply_rules(warehouse.read(layer.source), layer.mappings)
        if layer.mode in (UPSERT, HISTORY):
            get_latest_changes(df, spec).select(struct_of(spec.tracked_columns))
