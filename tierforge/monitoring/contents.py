"""Summary statistics for warehouse layers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import column
from tierforge.tables.warehouse import Warehouse


def summarise_layer_contents(
    warehouse: Warehouse, keys_by_layer: Mapping[str, Sequence[str]], watermark: str
) -> DataFrame:
    """Return each layer's row count, distinct key count (excluding keys with nulls) and latest watermark."""

    def summarise_layer(layer_name: str) -> DataFrame:
        return warehouse.read(layer_name).agg(
            F.lit(layer_name).alias("layer_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*map(column, keys_by_layer[layer_name])).alias(
                "key_count"
            ),
            F.max(column(watermark)).alias("last_change"),
        )

    return reduce(DataFrame.unionByName, map(summarise_layer, keys_by_layer))
