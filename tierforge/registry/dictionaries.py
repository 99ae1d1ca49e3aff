"""Source data dictionaries: JSON metadata from the source system that describes each exported table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import (
    instant,
    is_true,
    let,
    lookup,
    named_struct,
    null_to_empty,
)
from tierforge.functions.json_values import is_json_object, parse_object
from tierforge.operators.ordering import (
    OrderedGroups,
    get_latest_per_key,
    previous_value,
)
from tierforge.tables.table import Table
from tierforge.tables.writes import update_where, upsert_into

# Source data types for each schema hint type. Time-of-day columns get no hint, and decimals get one only in
# ``parse_exports``, if precision and scale are given. Without a hint, both keep the type from their data files.
SOURCE_TYPES = {
    "string": (
        "NVARCHAR",
        "VARCHAR",
        "CHAR",
        "NCHAR",
        "TEXT",
        "ALPHANUM",
        "CLOB",
        "BLOB",
        "SSTRING",
        "STRING",
    ),
    "double": ("FLOAT", "DOUBLE", "REAL"),
    "integer": ("INTEGER", "INT", "INT4", "INT2", "INT1", "TINYINT", "SMALLINT"),
    "bigint": ("BIGINT", "INT8"),
    "boolean": ("BOOLEAN", "ABAP_BOOL"),
    "date": ("DATE", "DATS"),
    "timestamp_ntz": ("TIMESTAMP", "TIMESTAMPL"),
}
# Schema hints applied to every table, whether or not its dictionary lists these columns.
STANDARD_HINT_TYPES = {"__timestamp": "timestamp_ntz", "__operation_type": "string"}
# The property that marks a change-tracking column.
TRACKING_NAMESPACE = "com.erp.rms"
TRACKING_NAME = "semanticType"
TRACKING_VALUE = "_change_mode"

EXPORT_ORDER = ("exported_at", "export_id")
_TYPED_ENTRY_SCHEMA = "name: string, dataType: string, primaryKey: boolean"
_FULL_ENTRY_SCHEMA = f"""{_TYPED_ENTRY_SCHEMA}, length: int, precision: int, scale: int,
    properties: array<struct<namespace: string, name: string, value: string>>"""


def is_readable() -> Column:
    return is_json_object(F.col("dictionary_json"))


def get_latest_readable_exports(exports: DataFrame) -> DataFrame:
    """Return the latest readable export for each table."""
    return get_latest_per_key(
        exports.filter(is_readable()), ["table_name"], EXPORT_ORDER
    )


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Return the latest export for each table, readable or not. Registration must not fall back to a stale one."""
    return get_latest_per_key(exports, ["table_name"], EXPORT_ORDER)


def parse_exports(exports: DataFrame, namespace: str = TRACKING_NAMESPACE) -> DataFrame:
    """Parse readable exports, replacing the JSON with file format, keys, change-tracking columns and schema hints."""
    marker = named_struct(
        namespace=F.lit(namespace),
        name=F.lit(TRACKING_NAME),
        value=F.lit(TRACKING_VALUE),
    )
    tracking_entries = F.filter(
        "entries", lambda entry: F.array_contains(entry["properties"], marker)
    )

    def find_last_tracking_column(
        *data_types: str, length: int | None = None
    ) -> Column:
        def matches_type(entry: Column) -> Column:
            has_type = F.upper(entry["dataType"]).isin(*data_types)
            return (
                has_type if length is None else has_type & (entry["length"] == length)
            )

        return F.try_element_at(F.filter("tracking", matches_type), F.lit(-1))["name"]

    operation_col = find_last_tracking_column("NVARCHAR", "VARCHAR", length=1)
    metadata_columns = {
        "file_format": F.coalesce(F.lower("format"), F.lit("parquet")),
        "primary_keys": F.filter("entries", lambda entry: entry["primaryKey"])["name"],
        "watermark_col": F.coalesce(
            find_last_tracking_column("TIMESTAMP"), F.lit("__timestamp")
        ),
        "operation_col": operation_col,
        "sequence_col": find_last_tracking_column("DECIMAL"),
        "soft_delete_condition": F.concat(operation_col, F.lit(" = 'D'")),
        "hints": _build_schema_hints(F.col("entries"), with_decimals=True),
    }
    parsed_df = _parsed(exports, _FULL_ENTRY_SCHEMA).withColumn(
        "tracking", tracking_entries
    )
    return parsed_df.withColumns(metadata_columns).drop("format", "entries", "tracking")


def standard_hints() -> Column:
    """Return the schema hints that apply to every change feed, with or without a dictionary."""
    hints = (
        named_struct(
            position=F.lit(0),
            column_name=F.lit(name),
            hint_type=F.lit(hint_type),
            is_nullable=F.lit(True),
        )
        for name, hint_type in STANDARD_HINT_TYPES.items()
    )
    return F.array(*hints)


def extract_column_hints(exports: DataFrame) -> DataFrame:
    """Return one row per schema hint of each readable export. Standard hints added by default have position 0."""
    return _parsed(exports).select(
        "table_name", F.inline(_build_schema_hints(F.col("entries")))
    )


def find_unmapped_columns(exports: DataFrame) -> DataFrame:
    """Return one row per column without a schema hint in each readable export."""
    entries_df = _parsed(exports).select(
        "table_name", F.posexplode("entries").alias("index", "entry")
    )
    name = null_to_empty("entry.name")
    return entries_df.filter(
        _hint_type(F.col("entry.dataType")).isNull() & ~name.isin(*STANDARD_HINT_TYPES)
    ).select(
        "table_name",
        (F.col("index") + 1).alias("position"),
        name.alias("column_name"),
        null_to_empty("entry.dataType").alias("data_type"),
        is_true(F.col("entry.primaryKey")).alias("is_key"),
    )


def schema_changes(exports: DataFrame) -> DataFrame:
    """Return the columns added, removed or retyped between consecutive readable exports of each table."""
    named_entries = F.reverse(
        F.filter("entries", lambda entry: entry["name"].isNotNull())
    )
    parsed_df = (
        _parsed(exports)
        .withColumn("named", named_entries)
        .withColumn("names", F.col("named.name"))
    )
    # Deduplicate by name. The array is reversed, so the first occurrence is the dictionary's last entry.
    first_entries = F.filter(
        "named",
        lambda entry, index: F.array_position("names", entry["name"]) == index + 1,
    )
    deduped = F.when(
        F.size(F.array_distinct("names")) < F.size("names"), first_entries
    ).otherwise(F.col("named"))
    fields = F.transform(
        deduped,
        lambda entry: F.struct(
            entry["name"], F.upper(null_to_empty(entry["dataType"]))
        ),
    )
    schemas_df = parsed_df.select(
        "table_name", *EXPORT_ORDER, F.map_from_entries(fields).alias("types")
    )

    history = OrderedGroups.of(schemas_df, ["table_name"], EXPORT_ORDER, like=exports)
    type_pairs = F.map_zip_with(
        "before", "types", lambda _, old, new: named_struct(old_type=old, new_type=new)
    )
    columns_df = history.scan(before=previous_value(F.col("types"))).rows.select(
        "export_id", F.explode(type_pairs).alias("column_name", "pair"), "table_name"
    )
    old_type = F.col("pair.old_type")
    new_type = F.col("pair.new_type")
    change_kind = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    changed_df = columns_df.filter(~old_type.eqNullSafe(new_type))
    return changed_df.select(
        "export_id",
        "column_name",
        "table_name",
        change_kind.alias("change_kind"),
        "pair.*",
    )


def filter_current_dictionaries(
    dictionaries: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return the landed dictionaries that no later export, readable or not, has superseded."""
    latest_df = exports.groupBy("table_name").agg(
        F.max(F.struct(*EXPORT_ORDER)).alias("_last")
    )
    version = named_struct(
        exported_at=F.col("updated_at"), export_id=F.col("export_id")
    )
    return (
        dictionaries.join(latest_df, "table_name", "left")
        .filter(~is_true(version < F.col("_last")))
        .drop("_last")
    )


def with_unprocessed_status(df: DataFrame) -> DataFrame:
    """Add status columns that mark landed dictionaries as not yet processed by registration."""
    return df.withColumns(
        {
            "is_processed": F.lit(False),
            "processed_at": F.lit(None).cast("timestamp_ntz"),
            "registration_error": F.lit(None).cast("string"),
        }
    )


def upsert_exports(
    table: Table, exports: DataFrame, namespace: str = TRACKING_NAMESPACE
) -> None:
    """Upsert one row per source table with the metadata from its latest readable export.

    The row keeps the ``landing_id`` and ``created_at`` of its first export; a newer export resets its status.
    """
    first = F.min(F.struct(*EXPORT_ORDER))
    last = F.max(F.struct(*EXPORT_ORDER, "dictionary_json"))
    bounds_df = (
        exports.filter(is_readable())
        .groupBy("table_name")
        .agg(first.alias("first"), last.alias("last"))
    )
    latest_df = bounds_df.selectExpr(
        "table_name",
        "first.export_id AS landing_id",
        "first.exported_at AS created_at",
        "last.exported_at AS updated_at",
        "last.export_id",
        "last.dictionary_json",
    )

    def get_version(row: Column) -> Column:
        return F.struct(row["updated_at"], row["export_id"])

    upsert_into(
        table,
        with_unprocessed_status(parse_exports(latest_df, namespace)),
        ["table_name"],
        wins=lambda old, new: get_version(new) > get_version(old),
        combine=lambda old, new: {
            name: F.coalesce(old[name], new[name])
            for name in ("landing_id", "created_at")
        },
    )


def mark_processed(
    table: Table, onboarded: DataFrame, processed_at: datetime, error: Column
) -> None:
    """Mark pending dictionaries of ``onboarded`` tables as processed if they landed before ``processed_at``.

    ``onboarded`` has one row per ``table_name``. ``error`` may reference columns of ``onboarded`` and ``table``.
    """
    is_pending = ~F.col("is_processed") & (F.col("updated_at") < instant(processed_at))
    updates = {
        "is_processed": F.lit(True),
        "processed_at": instant(processed_at),
        "registration_error": error,
    }
    update_where(table, is_pending, updates, matching=onboarded, on=["table_name"])


def _parsed(exports: DataFrame, entry_schema: str = _TYPED_ENTRY_SCHEMA) -> DataFrame:
    """Parse readable exports, replacing ``dictionary_json`` with ``format`` and ``entries``."""
    document = parse_object(
        F.col("dictionary_json"),
        f"format string, columns array<struct<{entry_schema}>>",
    )
    flattened_df = exports.select("*", F.inline(F.array_compact(F.array(document))))
    return flattened_df.withColumn("entries", F.coalesce("columns", F.array())).drop(
        "dictionary_json", "columns"
    )


def _hint_type(data_type: Column) -> Column:
    return lookup(
        {source: hint for hint, sources in SOURCE_TYPES.items() for source in sources},
        F.upper(data_type),
    )


def _decimal_type(entry: Column) -> Column:
    precision = entry["precision"]
    scale = entry["scale"]
    is_valid = (
        (F.upper(entry["dataType"]) == "DECIMAL")
        & precision.between(1, 38)
        & scale.between(0, precision)
    )
    return F.when(is_valid, F.format_string("decimal(%d,%d)", precision, scale))


def _build_schema_hints(entries: Column, with_decimals: bool = False) -> Column:
    def to_hint(entry: Column, index: Column) -> Column:
        hint_type = _hint_type(entry["dataType"])
        return named_struct(
            position=index + 1,
            column_name=null_to_empty(entry["name"]),
            hint_type=(
                F.coalesce(hint_type, _decimal_type(entry))
                if with_decimals
                else hint_type
            ),
            is_nullable=~is_true(entry["primaryKey"]),
        )

    def add_standard_hints(hints: Column) -> Column:
        missing = F.filter(
            standard_hints(),
            lambda hint: ~F.array_contains(hints["column_name"], hint["column_name"]),
        )
        return F.concat(hints, missing)

    return let(
        F.filter(
            F.transform(entries, to_hint), lambda hint: hint["hint_type"].isNotNull()
        ),
        add_standard_hints,
    )
