"""Decode raw records into the bronze schema without failing on malformed input or losing values.

A value that cannot be cast to its column's type becomes null and is preserved in the JSON column
``_rescued_data``, as are fields outside the schema. An unparseable line is preserved in ``_corrupt_record``.
All transformations are row-level, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from tierforge.functions.basic import (
    column,
    empty_to_null,
    is_true,
    let,
    matches,
    named_struct,
    quoted,
)
from tierforge.functions.json_values import (
    allow_repeated_keys,
    json_value,
    object_members,
)
from tierforge.functions.text_values import csv_fields, parse_text
from tierforge.operators.columns import (
    CORRUPT_RECORD,
    RESCUED_DATA,
    SYSTEM_COLUMNS,
    drop_nested_columns,
)
from tierforge.sources.hints import key_of, get_field_pattern

_PARSED = "_parsed"


def decode_csv(
    lines_df: DataFrame,
    line_column: str,
    schema: StructType,
    layout: Column | None = None,
    separator: str = ",",
) -> DataFrame:
    """Parse each non-empty line into the columns of ``schema``, mapped by position or by a ``header_layout``.

    Extra fields are rescued under their header name, falling back to ``_c7``, ``_c8`` and so on. A line with a
    misplaced quote is treated as corrupt.
    """
    fields = F.col(_PARSED)
    if layout is None:
        layout = named_struct(
            names=F.lit(schema.names), places=F.lit(list(range(len(schema))))
        )

    def to_extra_entry(text: Column, position: Column) -> Column:
        name = F.coalesce(
            F.get(layout["names"], position), _positional_column_name(position)
        )
        return named_struct(
            key=name, value=F.when(~F.array_contains(layout["places"], position), text)
        )

    raw_values = {
        field.name: empty_to_null(F.get(fields, layout["places"][index]))
        for index, field in enumerate(schema)
    }
    values = {
        field.name: parse_text(
            raw_values[field.name], field.dataType, get_field_pattern(field)
        )
        for field in schema
    }
    cast_failures = (
        named_struct(key=F.lit(name), value=F.when(column(name).isNull(), text))
        for name, text in raw_values.items()
    )
    extra_fields = F.transform(fields, to_extra_entry)
    rescued = F.map_from_entries(
        F.filter(
            F.concat(F.array(*cast_failures), extra_fields),
            lambda entry: entry["value"] != "",
        )
    )
    typed_df = _parsed(
        lines_df, line_column, lambda line: csv_fields(line, separator)
    ).withColumns(values)
    return _with_parse_metadata(typed_df, F.when(_has_unparsed_fields(schema), rescued))


def header_names(header: Column, separator: str) -> Column:
    """Return a CSV header's field names. Empty or duplicate names (ignoring case) get a positional name."""

    def deduplicate_names(raw_names: Column) -> Column:
        def resolve_name(name: Column, position: Column) -> Column:
            is_valid = ~matches(name, "(?i)(_c[0-9]+)?") & (
                _field_index(name, raw_names) == position
            )
            return F.when(is_valid, name).otherwise(_positional_column_name(position))

        return F.transform(raw_names, resolve_name)

    return let(
        F.coalesce(csv_fields(header, separator), F.split(header, rf"\Q{separator}\E")),
        deduplicate_names,
    )


def header_layout(header: Column, schema: StructType, separator: str) -> Column:
    """Return a struct of the CSV header's ``names`` and each schema column's index (``places``, -1 if missing)."""

    def build_layout(names: Column) -> Column:
        return named_struct(
            names=names,
            places=F.transform(
                F.lit(schema.names), lambda name: _field_index(name, names)
            ),
        )

    return let(header_names(header, separator), build_layout)


def decode_json(lines_df: DataFrame, line_column: str, schema: StructType) -> DataFrame:
    """Parse each non-empty line into the columns of ``schema``, matching JSON keys case-sensitively.

    Change-tracking columns match case-insensitively. A line that is not a complete JSON object is treated as corrupt.
    """
    members = F.col(_PARSED)
    unmatched_members = F.col("_leftovers")
    system_fields = [field for field in schema if field.name in SYSTEM_COLUMNS]

    def cast_value(field: StructField, value: Column) -> Column:
        return json_value(
            value, field.dataType, get_field_pattern(field), F.col("_line")
        )

    def exclude_members(names: Column) -> Column:
        return F.map_filter(
            members, lambda key, _: ~is_true(F.array_contains(names, key))
        )

    def resolve_case_insensitive(field: StructField) -> Column:
        # If several case variants cast successfully, take the maximum key, which prefers lowercase.
        case_variants = F.map_filter(members, lambda key, _: F.lower(key) == field.name)
        candidates = F.map_entries(
            F.transform_values(case_variants, lambda _, value: cast_value(field, value))
        )
        valid_candidates = F.filter(
            candidates, lambda entry: entry["value"].isNotNull()
        )
        return F.coalesce(column(field.name), F.array_max(valid_candidates)["value"])

    def should_rescue(key: Column, value: Column) -> Column:
        """Always rescue unknown keys; rescue known keys only if their non-null value fails to cast."""
        has_value = ~F.is_variant_null(value)
        condition = F.when(key.isin(list(map(key_of, schema))), has_value)
        for field in system_fields:
            condition = condition.when(
                F.lower(key) == field.name,
                has_value & cast_value(field, value).isNull(),
            )
        return condition.otherwise(True)

    populated_keys = F.array(
        *(F.when(column(field.name).isNotNull(), key_of(field)) for field in schema)
    )
    typed_df = (
        _parsed(allow_repeated_keys(lines_df), line_column, object_members)
        .withColumns(
            {field.name: cast_value(field, members[key_of(field)]) for field in schema}
        )
        .withColumn(
            "_leftovers",
            F.when(_has_unparsed_fields(schema), let(populated_keys, exclude_members)),
        )
        .withColumns(
            {field.name: resolve_case_insensitive(field) for field in system_fields}
        )
    )
    return _with_parse_metadata(
        typed_df, F.map_filter(unmatched_members, should_rescue)
    ).drop("_leftovers")


def decode_typed(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform rows from a typed format such as Parquet to ``schema``, passing the ``keep`` columns through.

    Columns whose names differ only in case are coalesced, preferring lowercase. Nested columns are dropped.
    """
    source_types = {
        field.name: field.dataType
        for field in drop_nested_columns(df).drop(*keep).schema
    }
    schema_names = {name.lower() for name in schema.names}
    rescued = {
        name: column(name) for name in source_types if name.lower() not in schema_names
    }

    def cast_or_rescue(name: str, field: StructField) -> Column:
        if source_types[name] == field.dataType and not get_field_pattern(field):
            return column(name)
        value = _cast_lossless(column(name), source_types[name], field)
        rescued[name] = F.when(value.isNull(), column(name))
        return value

    def coalesce_case_variants(field: StructField) -> Column:
        case_variants = sorted(
            (name for name in source_types if name.lower() == field.name.lower()),
            reverse=True,
        )
        first, *others = [cast_or_rescue(name, field) for name in case_variants] or [
            F.lit(None).cast(field.dataType)
        ]
        return (F.coalesce(first, *others) if others else first).alias(field.name)

    values = list(map(coalesce_case_variants, schema))
    rescued_json = _json_or_null(
        F.struct(
            *(rescued[name].alias(name) for name in source_types if name in rescued)
        )
    )
    return df.select(*map(quoted, keep), *values, rescued_json.alias(RESCUED_DATA))


def _field_index(name: Column, names: Column) -> Column:
    return (
        F.array_position(
            F.transform(names, lambda other: F.lower(other)), F.lower(name)
        ).cast("int")
        - 1
    )


def _positional_column_name(position: Column) -> Column:
    return F.concat(F.lit("_c"), position.cast("string"))


def _cast_lossless(value: Column, source_type: DataType, field: StructField) -> Column:
    """Cast ``value`` to the field's type, or return null if lossy: 2.0 casts to an integer but 2.5 does not."""
    if isinstance(source_type, NumericType) and isinstance(field.dataType, NumericType):
        number = value.try_cast(field.dataType)
        return F.when(number.try_cast(source_type) == value, number)
    # Casting via string makes every other pair of types castable.
    text = value.cast("string")
    if get_field_pattern(field) or isinstance(field.dataType, NumericType):
        return parse_text(text, field.dataType, get_field_pattern(field))
    return text.try_cast(field.dataType)


def _parsed(
    lines_df: DataFrame, line_column: str, parse: Callable[[Column], Column]
) -> DataFrame:
    """Parse each non-empty line once. Wrapping the result in ``explode`` stops later filters from re-parsing it."""
    non_empty_df = lines_df.withColumnRenamed(line_column, "_line").filter(
        "_line <> ''"
    )
    return non_empty_df.withColumn(_PARSED, F.explode(F.array(parse(F.col("_line")))))


def _has_unparsed_fields(schema: StructType) -> Column:
    """Check whether any field in a line did not populate a column. If all did, there is nothing to rescue."""
    is_populated = F.array(*(column(name).isNotNull() for name in schema.names))
    return F.size(_PARSED) > F.size(F.array_remove(is_populated, False))


def _with_parse_metadata(typed_df: DataFrame, rescued: Column) -> DataFrame:
    metadata = {
        RESCUED_DATA: _json_or_null(rescued),
        CORRUPT_RECORD: F.when(F.col(_PARSED).isNull(), F.col("_line")),
    }
    return typed_df.withColumns(metadata).drop(_PARSED, "_line")


def _json_or_null(members: Column) -> Column:
    return F.nullif(F.to_json(members), F.lit("{}"))
