"""Strict JSON parsing: objects must be complete, and each value's JSON type must match the target type.

``from_json`` stops at the end of the first value and may return partial results for malformed input. Parsing the
input as the first of two array elements, with an end marker as the second, forces it to validate the entire string.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tierforge.functions.basic import is_true, let, lookup
from tierforge.functions.text_values import parse_text

# Randomly generated per application to avoid collisions with input data.
_END_MARKER = f"_end_{secrets.token_hex(6)}"
_CORRUPT_RECORD_COLUMN = "_parse_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Maps the first three letters of a variant's type name to its JSON type.
_JSON_TYPES_BY_PREFIX = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "STR": "string",
    "OBJ": "struct",
    "ARR": "array",
}
# An integer literal is parsed as a decimal variant only when it overflows 64 bits.
_LONG_INTEGER = r"\ADECIMAL\((19|[23][0-9]),0\)"


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one complete JSON object. The result is never null."""
    pair = F.from_json(
        _with_end_marker(text),
        f"array<struct<{_END_MARKER}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(pair, _is_complete)


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` using ``schema``, returning null unless it is a complete JSON object.

    A type mismatch nulls only the affected field or array element. Only malformed inputs and those with a type
    mismatch are parsed more than once.
    """
    struct_type = StructType.fromDDL(schema)
    wrapped_json = F.concat(F.lit('{"pair":'), _with_end_marker(text), F.lit("}"))

    def unwrap_or_reparse(parsed: Column) -> Column:
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & _is_complete(
            parsed["pair"]
        )
        valid_object = F.when(is_valid, parsed["pair"][0].dropFields(_END_MARKER))
        return valid_object.when(
            is_json_object(text), _parse_elementwise(text, struct_type)
        )

    pair_type = ArrayType(
        StructType([*struct_type, StructField(_END_MARKER, BooleanType())])
    )
    return let(
        F.from_json(
            wrapped_json,
            StructType()
            .add("pair", pair_type)
            .add(_CORRUPT_RECORD_COLUMN, StringType()),
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_or_reparse,
    )


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate keys in nested objects for the session of ``df``. Spark has no parser option for this."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def object_members(text: Column) -> Column:
    """Parse a complete JSON object into a map of variants, preserving JSON types. Other input yields null."""
    pair = F.from_json(
        _with_end_marker(text), "array<map<string,variant>>", _STRICT_JSON_OPTIONS
    )
    return let(pair, lambda parsed: F.when(_is_complete(parsed), parsed[0]))


def json_kind(value: Column) -> Column:
    """Return ``bigint``, ``double``, ``boolean``, ``string``, ``struct`` or ``array``, or null for JSON null."""
    return lookup(_JSON_TYPES_BY_PREFIX, F.substring(F.schema_of_variant(value), 1, 3))


def json_value(
    value: Column,
    data_type: DataType,
    pattern: str | None = None,
    text: Column | None = None,
) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch.

    For example, ``"5"`` is not a number and ``5.0`` is not an integer. Variants drop a trailing ``.0`` from numbers
    that exceed 64 bits, so these must also appear as integer literals in the source ``text``, if provided.
    """
    variant_type = F.schema_of_variant(value)
    match data_type:
        case BooleanType():
            return F.when(variant_type == "BOOLEAN", value.try_cast(data_type))
        case IntegralType():
            return F.when(variant_type == "BIGINT", value.try_cast(data_type))
        case DecimalType(scale=0):
            is_large_integer = variant_type.rlike(_LONG_INTEGER)
            if text is not None:
                integer_literals = F.regexp_extract_all(
                    text, F.lit(r":\s*+(-?[0-9]{19,}+)\s*+[,}]")
                )
                is_large_integer &= F.array_contains(
                    integer_literals, value.try_cast(data_type).cast("string")
                )
            return F.when(
                (variant_type == "BIGINT") | is_large_integer, value.try_cast(data_type)
            )
        case DecimalType():
            return F.when(
                variant_type.rlike(r"\A(BIGINT|DECIMAL)"),
                parse_text(value.try_cast("string"), data_type),
            )
        case FractionalType():
            return F.when(
                variant_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
                value.try_cast(data_type),
            )
    return F.when(
        variant_type == "STRING",
        parse_text(value.try_cast("string"), data_type, pattern),
    )


def _with_end_marker(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))


def _is_complete(pair: Column) -> Column:
    return is_true(
        (F.array_size(pair) == 2)
        & F.get(pair, 0).isNotNull()
        & F.get(pair, 1)[_END_MARKER].isNotNull()
    )


def _parse_elementwise(text: Column, schema: StructType) -> Column:
    """Parse struct arrays in valid JSON element by element, so one type mismatch does not null the whole array."""
    element_schemas = {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    }

    def parse_field(value: Column, name: str) -> Column:
        return (
            F.transform(
                value,
                lambda element: F.from_json(
                    element, element_schemas[name], _STRICT_JSON_OPTIONS
                ),
            )
            if name in element_schemas
            else value
        )

    raw_fields = [
        StructField(f.name, ArrayType(StringType())) if f.name in element_schemas else f
        for f in schema
    ]
    return let(
        F.from_json(text, StructType(raw_fields), _STRICT_JSON_OPTIONS),
        lambda parsed: F.struct(
            *(parse_field(parsed[name], name).alias(name) for name in schema.names)
        ),
    )
