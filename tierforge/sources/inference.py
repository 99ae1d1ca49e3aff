"""Infer a bronze schema from the data, persist it for later runs, and detect schema drift."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierforge.functions.basic import column, digest
from tierforge.functions.json_values import (
    allow_repeated_keys,
    json_kind,
    object_members,
)
from tierforge.operators.columns import RESCUED_DATA, SYSTEM_COLUMNS
from tierforge.sources.decoding import header_names
from tierforge.sources.hints import (
    bronze_schema,
    key_of,
    schema_hints,
    disambiguate_column_names,
)
from tierforge.tables.table import Table


class StoredSchema:
    """The persisted source schema of a bronze table. It is inferred once and reused until the hints change."""

    def __init__(self, table: Table, hints: StructType):
        self._files = table.files
        self._path = f"{table.path}/_schemas/{digest(hints.jsonValue())}.json"

    def load(self) -> StructType | None:
        if not self._files.exists(self._path):
            return None
        return StructType.fromJson(json.loads(self._files.read_text(self._path)))

    def save(self, schema: StructType) -> None:
        self._files.create_text(self._path, schema.json())


def profile_json(lines_df: DataFrame, line_column: str, hints: StructType) -> DataFrame:
    """Return one row per top-level key across all JSON object lines, with its inferred and final type.

    The inferred type is the type shared by all of a key's values, ``double`` for a mix of integers and other
    numbers, and ``string`` otherwise. Hints take precedence. Structs and arrays cannot be stored in bronze.
    """
    members_df = allow_repeated_keys(lines_df).select(
        F.explode(object_members(column(line_column)))
    )
    name = _column_name(F.col("key"))
    type_counts_df = members_df.groupBy(
        name.alias("column_name"), json_kind(F.col("value")).alias("kind")
    ).count()
    column_stats_df = type_counts_df.groupBy("column_name").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
            "value_count"
        ),
    )
    types = F.col("kinds")
    inferred_type = F.when(F.size(types) == 1, types[0]).when(
        types == F.lit(["bigint", "double"]), "double"
    )
    hinted_types = (
        F.when(F.col("column_name") == field.name, field.dataType.simpleString())
        for field in hints
    )
    profile_df = column_stats_df.withColumn(
        "inferred_type", inferred_type.otherwise("string")
    )
    profile_df = profile_df.withColumn(
        "final_type", F.coalesce(*hinted_types, "inferred_type")
    )
    is_storable = ~F.col("final_type").isin("struct", "array")
    return profile_df.select(
        "column_name",
        "inferred_type",
        "final_type",
        is_storable.alias("is_storable"),
        "value_count",
    )


def schema_from_profile(profile_df: DataFrame, hints: StructType) -> StructType:
    """Build the bronze schema from a ``profile_json`` result, with the most frequent columns first."""
    storable_df = profile_df.filter("is_storable").orderBy(
        F.desc("value_count"), "column_name"
    )
    column_types = storable_df.select("column_name", "final_type").collect()
    return bronze_schema(
        disambiguate_column_names(schema_hints(dict(column_types)), hints), hints
    )


def schema_from_headers(
    headers_df: DataFrame, line_column: str, separator: str
) -> StructType:
    """Build a schema with one string column per distinct CSV header name, ordered by earliest position."""
    names_df = headers_df.select(
        F.posexplode(header_names(column(line_column), separator)).alias(
            "place", "name"
        )
    )
    ordered_df = (
        names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    return schema_hints({row.name: "string" for row in ordered_df.collect()})


def detect_schema_drift(
    bronze_df: DataFrame, schema: StructType, file_column: str, time_column: str
) -> DataFrame:
    """Return row and file counts and first and last seen times for each rescued field outside ``schema``."""
    keys = F.array_distinct(F.json_object_keys(RESCUED_DATA))
    rescued_df = bronze_df.select(
        F.explode(keys).alias("field_name"), file_column, time_column
    )
    unknown_fields_df = rescued_df.filter(
        ~_column_name(F.col("field_name")).isin(list(map(key_of, schema)))
    )
    file_stats_df = unknown_fields_df.groupBy("field_name", file_column).agg(
        F.count("*").alias("lines"),
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
    )
    return file_stats_df.groupBy("field_name").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("first").alias(f"first_{time_column}"),
        F.max("last").alias(f"last_{time_column}"),
    )


def _column_name(key: Column) -> Column:
    """Map a key to its column name, normalizing change-tracking columns to lowercase."""
    return F.when(F.lower(key).isin(*SYSTEM_COLUMNS), F.lower(key)).otherwise(key)
