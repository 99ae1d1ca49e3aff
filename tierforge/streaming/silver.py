"""Incrementally load a silver layer from new bronze rows."""

from pyspark.sql import DataFrame

from tierforge.plans.layers import EntityJoin, SilverLayer
from tierforge.streaming.batches import stream_appended_rows
from tierforge.streaming.capture import apply_cdc_stream
from tierforge.streaming.entity_joins import load_entity_join
from tierforge.tables.table import Table
from tierforge.tables.warehouse import Warehouse


def load_silver(
    layer: SilverLayer, warehouse: Warehouse, stream: DataFrame | None = None
) -> Table:
    """Update the layer from its bronze table, or from an alternative ``stream`` of the same changes."""
    layer.validate()
    if isinstance(layer.source, EntityJoin):
        return load_entity_join(layer, warehouse)
    if stream is None:
        bronze_table = warehouse.table(layer.source)
        if not bronze_table.exists():
            return warehouse.table(layer.name)
        stream = stream_appended_rows(bronze_table, warehouse.table(layer.name))
    return apply_cdc_stream(layer, warehouse, stream)
