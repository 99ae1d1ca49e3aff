"""Narrow column transformations. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tierforge.errors import ConfigError
from tierforge.functions.basic import column, null_to_empty, quoted

# The change-tracking columns that the source system adds to every row, with their types.
SYSTEM_COLUMNS = {
    "__timestamp": TimestampNTZType(),
    "__operation_type": StringType(),
    "__sequence_number": DecimalType(20, 0),
}
INGESTION_TIME = "_ingestion_time"
RESCUED_DATA = "_rescued_data"
CORRUPT_RECORD = "_corrupt_record"
# Ingestion metadata, as opposed to business data.
LOAD_COLUMNS = (INGESTION_TIME, RESCUED_DATA, CORRUPT_RECORD)


class ColumnRule(NamedTuple):
    """Sets the column ``target`` to a SQL ``expression``."""

    target: str
    expression: str


def canonical_name(name: str) -> str:
    """Lowercase change-tracking column names and return other names unchanged."""
    return name.lower() if name.lower() in SYSTEM_COLUMNS else name


def is_storable(data_type: DataType) -> bool:
    """Return whether the type can be stored in bronze, which supports only flat columns."""
    return not isinstance(data_type, ArrayType | MapType | StructType | VariantType)


def apply_rules(df: DataFrame, rules: Iterable[ColumnRule]) -> DataFrame:
    """Apply rules in order, so each rule can reference the output of earlier ones."""
    for target, expression in rules:
        df = df.withColumn(target, F.expr(expression))
    return df


def drop_nested_columns(df: DataFrame) -> DataFrame:
    """Drop array, map, struct and variant columns, preserving the order of the rest."""
    return df.drop(
        *(field.name for field in df.schema if not is_storable(field.dataType))
    )


def add_missing_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    existing = {name.lower() for name in df.columns}
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name.lower() not in existing
    }
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    fields = StructType.fromDDL(schema)
    cast_exprs = (
        f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
        for field in fields
    )
    return add_missing_columns(df, fields).selectExpr(*cast_exprs)


def align_text_columns(
    df: DataFrame,
    text_columns: Sequence[str],
    required: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` unchanged and ``text_columns`` as non-null strings, ignoring input column case and order.

    Missing text columns default to an empty string. A missing ``required`` or ``keep`` column raises ``ConfigError``.
    """
    source_names = {name.lower(): name for name in df.columns}
    if missing := [name for name in (*keep, *required) if name not in source_names]:
        raise ConfigError([f"required column(s) missing: {', '.join(missing)}"])

    def to_string(name: str) -> Column:
        return (
            null_to_empty(column(source_names[name]).cast("string"))
            if name in source_names
            else F.lit("")
        )

    passthrough_columns = (column(source_names[name]).alias(name) for name in keep)
    return df.select(
        *passthrough_columns, *(to_string(name).alias(name) for name in text_columns)
    )


def list_violations(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and ``error_code`` whose condition is true, evaluating all rules in one pass."""
    error_codes = F.array_compact(
        F.array(*(F.when(is_violated, code) for code, is_violated in rules.items()))
    )
    return df.select(*keys, F.explode(error_codes).alias("error_code"))
