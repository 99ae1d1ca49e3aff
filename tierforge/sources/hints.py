"""Schema hints: the types that a config declares for some or all columns of a source."""

import logging
import re
from collections.abc import Mapping
from itertools import chain, count

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierforge.operators.columns import SYSTEM_COLUMNS, canonical_name, is_storable

logger = logging.getLogger(__name__)

# Type names supported in hints, in addition to decimal(p,s).
HINT_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "binary": BinaryType(),
}
_DECIMAL_PATTERN = re.compile(r"decimal\(([0-9]+),([0-9]+)\)")
_PATTERN, _KEY = "pattern", "key"


def schema_hints(
    column_types: Mapping[str, str], patterns: Mapping[str, str] | None = None
) -> StructType:
    """Build hints from column and type names. Unknown types log a warning and fall back to inference.

    ``patterns`` maps a column to the regular expression its raw values must match in CSV and JSON files.
    Use it when the type's default pattern is too permissive or too strict.
    """
    fields = []
    for name, type_name in column_types.items():
        if (data_type := _parse_hint_type(type_name)) is None:
            logger.warning(
                "Column %s has the unknown type %r and gets no hint", name, type_name
            )
            continue
        metadata = {_PATTERN: patterns[name]} if name in (patterns or {}) else None
        fields.append(StructField(canonical_name(name), data_type, metadata=metadata))
    return StructType(fields)


def get_field_pattern(field: StructField) -> str | None:
    return field.metadata.get(_PATTERN)


def key_of(field: StructField) -> str:
    """Return the source JSON key for a column."""
    return field.metadata.get(_KEY, field.name)


def disambiguate_column_names(keys: StructType, hints: StructType) -> StructType:
    """Add suffixes to avoid column name collisions between JSON keys that differ only in case.

    For example, if ``name`` is already taken, ``Name`` is stored as ``Name_2``.
    """
    key_by_column = {
        name.lower(): name for name in (*reversed(keys.names), *hints.names)
    }
    fields = []
    for field in keys:
        candidates = chain(
            [field.name], (f"{field.name}_{suffix}" for suffix in count(2))
        )
        name = next(
            name
            for name in candidates
            if key_by_column.setdefault(name.lower(), field.name) == field.name
        )
        fields.append(
            field
            if name == field.name
            else StructField(name, field.dataType, metadata={_KEY: field.name})
        )
    return StructType(fields)


def bronze_schema(inferred_schema: StructType, hints: StructType) -> StructType:
    """Build the bronze schema from the inferred columns in order, followed by any remaining hinted columns.

    Hints override inferred types, change-tracking columns get their canonical name and type, and nested
    columns are dropped. Column names are deduplicated case-insensitively.
    """
    columns = {}
    for field in inferred_schema:
        metadata = {_KEY: key_of(field)} if key_of(field) != field.name else None
        name = canonical_name(field.name)
        columns.setdefault(
            name.lower(), StructField(name, field.dataType, metadata=metadata)
        )
    columns.update({field.name.lower(): field for field in hints})
    typed_fields = (
        StructField(
            field.name,
            SYSTEM_COLUMNS.get(field.name, field.dataType),
            metadata=field.metadata,
        )
        for field in columns.values()
    )
    return StructType([field for field in typed_fields if is_storable(field.dataType)])


def _parse_hint_type(type_name: str | None) -> DataType | None:
    type_name = (type_name or "").lower().replace(" ", "")
    decimal_match = _DECIMAL_PATTERN.fullmatch(type_name)
    return (
        DecimalType(int(decimal_match[1]), int(decimal_match[2]))
        if decimal_match
        else HINT_TYPES.get(type_name)
    )
