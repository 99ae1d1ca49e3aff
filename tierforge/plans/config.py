"""Parse a pipeline's JSON config document. See ``docs/configuration.md`` for the field reference."""

import json
import posixpath
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql.types import StructType

from tierforge.errors import ConfigError
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.columns import ColumnRule, canonical_name
from tierforge.operators.expectations import WARN, Expectation
from tierforge.plans.layers import (
    HISTORY,
    MIRROR,
    SILVER_MODE_OF_LOAD_TYPE,
    TABLE,
    UPSERT,
    BronzeLayer,
    CustomTransform,
    Entity,
    EntityJoin,
    GoldLayer,
    Layer,
    Metric,
    PipelineConfig,
    SilverLayer,
    SqlStep,
)
from tierforge.sources.archive import FileLedger
from tierforge.sources.database import DatabaseSource
from tierforge.sources.files import FileSource
from tierforge.sources.hints import schema_hints

# Supported keys for each config section. Other keys are rejected so that no setting is silently ignored.
_DOCUMENT_KEYS = "pipeline_id pipeline_name environment version_number generated_at description layers metrics"
_METRIC_KEYS = "metric_name source_gold expression dimensions metric_filter description output_view"
_LAYER_KEYS = (
    "name description layer_type load_type source target depends_on keys sequence_by"
)
_CHANGE_FEED_KEYS = f"{_LAYER_KEYS} dlt_mode sequence_col tie_breakers"
_BATCH_BRONZE_KEYS = f"{_CHANGE_FEED_KEYS} clean_rules expect_rules"
_STREAMING_BRONZE_KEYS = f"{_BATCH_BRONZE_KEYS} schema file_ledger archive_after_days"
_SILVER_KEYS_BY_MODE = {
    UPSERT: "delete_condition",
    HISTORY: "delete_condition tracked_columns",
}
_GOLD_KEYS = f"""{_LAYER_KEYS} materialization merge_keys partition_cols row_by_row sql_transform sql_steps join_sources
    transformations custom_transforms"""
_FILE_SOURCE_KEYS = "type format path infer_schema header captured options"
_DATABASE_SOURCE_KEYS = "type dbtable table_name connection incremental_strategy row_id"
_JOIN_SOURCE_KEYS = "type tables aliases join_on join_type columns"
_LAYER_SOURCE_KEYS = "type table_name"


def parse_config(
    text: str,
    pipeline_id: str,
    environment: str,
    landing_root: str = "",
    read_sql_file: Callable[[str], str] | None = None,
) -> PipelineConfig:
    """Parse and validate a JSON config, raising ``ConfigError`` with all validation errors.

    A config for a different pipeline or environment is rejected. Relative source paths are resolved against
    ``landing_root``. Referenced SQL files are loaded with ``read_sql_file``.
    """
    try:
        document = json.loads(text, object_hook=_drop_null_values)
    except ValueError as error:
        raise ConfigError([f"the config is not valid JSON: {error}"]) from error
    if not isinstance(document, dict):
        raise ConfigError(["the config is not a JSON object"])
    scope = document.get("pipeline_id"), document.get("environment")
    if scope != (pipeline_id, environment):
        raise ConfigError(
            [
                f"the config belongs to {scope[0]} in {scope[1]}, not to {pipeline_id} in {environment}"
            ]
        )
    entries = document.get("layers", [])
    if not all(
        isinstance(entry, dict) for entry in (*entries, *document.get("metrics", []))
    ):
        raise ConfigError(["layers and metrics must be lists of objects"])

    parser = _LayerParser(entries, landing_root, read_sql_file)
    config = PipelineConfig(
        pipeline_id,
        environment,
        layers=tuple(filter(None, map(parser.layer, entries))),
        metrics=tuple(map(parser.metric, document.get("metrics", []))),
        pipeline_name=document.get("pipeline_name"),
        version_number=document.get("version_number"),
    )
    if errors := [
        *_find_unsupported_settings("the config", document, _DOCUMENT_KEYS),
        *parser.problems,
        *config.problems(),
    ]:
        raise ConfigError(errors)
    return config


class _LayerParser:
    """Parses config entries into layers. Entries can reference each other by layer name or target table."""

    def __init__(
        self,
        entries: list[dict],
        landing_root: str,
        read_sql_file: Callable[[str], str] | None,
    ):
        self.problems: list[str] = []
        self._landing_root = landing_root
        self._read_sql_file = read_sql_file
        self._entries = {
            key: entry
            for entry in entries
            for key in (entry.get("name"), _parse_target(entry))
            if key
        }

    def layer(self, entry: dict) -> Layer | None:
        """Parse a layer entry. On failure, record an error in ``problems`` and return ``None``."""
        try:
            match entry.get("layer_type"):
                case "spark":
                    return self._gold(entry)
                case "dlt":
                    return (
                        self._bronze(entry)
                        if entry.get("dlt_mode") == "bronze"
                        else self._silver(entry)
                    )
                case unknown_type:
                    self.problems.append(
                        f"'{entry.get('name')}' has the unknown layer type '{unknown_type}'"
                    )
        except (AttributeError, TypeError, ValueError) as error:
            self.problems.append(f"'{entry.get('name')}' is malformed: {error}")
        return None

    def metric(self, entry: dict) -> Metric:
        self.problems += _find_unsupported_settings(
            f"'{entry.get('metric_name')}'", entry, _METRIC_KEYS
        )
        return Metric(
            entry.get("metric_name"),
            source=self._table(entry.get("source_gold")),
            expression=entry.get("expression"),
            dimensions=_parse_names(entry.get("dimensions")),
            filter=entry.get("metric_filter"),
            description=entry.get("description", ""),
            output_view=entry.get("output_view"),
        )

    def _bronze(self, entry: dict) -> BronzeLayer:
        source = entry.get("source", {})
        is_database = source.get("type") in ("jdbc", "table")
        self._admit(
            entry,
            *(
                (_BATCH_BRONZE_KEYS, _DATABASE_SOURCE_KEYS)
                if is_database
                else (_STREAMING_BRONZE_KEYS, _FILE_SOURCE_KEYS)
            ),
        )
        archive_after_days = entry.get("archive_after_days")
        return BronzeLayer(
            _parse_target(entry),
            source=(
                _parse_database_source(entry)
                if is_database
                else self._file_source(entry)
            ),
            clean_rules=_parse_column_rules(entry.get("clean_rules", [])),
            expectations=tuple(
                Expectation(
                    rule.get("name"),
                    rule.get("constraint"),
                    (rule.get("action") or WARN).lower(),
                )
                for rule in entry.get("expect_rules", [])
            ),
            ledger=(
                FileLedger(**entry["file_ledger"]) if "file_ledger" in entry else None
            ),
            archive_after=(
                None
                if archive_after_days is None
                else timedelta(days=archive_after_days)
            ),
        )

    def _file_source(self, entry: dict) -> FileSource:
        source = entry.get("source", {})
        paths = [path.removeprefix("./") for path in _parse_names(source.get("path"))]
        return FileSource(
            paths=tuple(
                path if ":/" in path else posixpath.join(self._landing_root, path)
                for path in paths
            ),
            format=source.get("format", "parquet").lower(),
            hints=_parse_schema_hints(entry.get("schema", {}).get("fields", [])),
            **{
                key: source[key]
                for key in ("infer_schema", "header", "captured", "options")
                if key in source
            },
        )

    def _silver(self, entry: dict) -> SilverLayer:
        source = entry.get("source", {})
        is_join = source.get("type") == "bronze_join"
        primary_table = (
            next(iter(source.get("tables", [])), None)
            if is_join
            else source.get("table_name")
        )
        # Ordering is a property of the change feed, so bronze can declare it for all downstream layers.
        feed_config = {**self._entries.get(primary_table, {}), **entry}
        watermark = _parse_column_names(feed_config.get("sequence_by"))
        sequence_by = (
            tuple(
                dict.fromkeys(
                    watermark + _parse_column_names(feed_config.get("sequence_col"))
                )
            )
            if watermark
            else ()
        )

        mode = entry.get("dlt_mode")
        if mode in (None, "full", MIRROR, "bronze_join"):
            load_type = entry.get("load_type", "full")
            mode = SILVER_MODE_OF_LOAD_TYPE.get(load_type, load_type)
        allowed_keys = (
            f"{_CHANGE_FEED_KEYS} transformations {_SILVER_KEYS_BY_MODE.get(mode, '')}"
        )
        self._admit(
            entry, allowed_keys, _JOIN_SOURCE_KEYS if is_join else _LAYER_SOURCE_KEYS
        )
        return SilverLayer(
            _parse_target(entry),
            source=self._entity_join(source) if is_join else self._table(primary_table),
            mode=mode,
            changes=ChangeSpec(
                keys=_parse_column_names(entry.get("keys")),
                sequence_by=sequence_by,
                tie_breakers=_parse_column_names(feed_config.get("tie_breakers")),
                delete_condition=entry.get("delete_condition"),
                tracked_columns=_parse_column_names(entry.get("tracked_columns")),
            ),
            mappings=_parse_mappings(entry),
        )

    def _entity_join(self, source: dict) -> EntityJoin:
        tables = source.get("tables", [])
        join_on = source.get("join_on", [])
        aliases = dict(enumerate(source.get("aliases", [])))
        conditions = dict(
            enumerate([join_on] if isinstance(join_on, str) else join_on, start=1)
        )
        entities = tuple(
            Entity(
                self._table(table),
                alias=aliases.get(index, table.rpartition(".")[2]),
                on=conditions.get(index),
                keys=_parse_column_names(self._entries.get(table, {}).get("keys")),
            )
            for index, table in enumerate(tables)
        )
        return EntityJoin(
            entities, source.get("join_type", "inner"), tuple(source.get("columns", []))
        )

    def _gold(self, entry: dict) -> GoldLayer:
        self._admit(entry, _GOLD_KEYS, _LAYER_SOURCE_KEYS)
        steps = entry.get("sql_steps", [])
        return GoldLayer(
            _parse_target(entry),
            source=self._table(entry.get("source", {}).get("table_name")),
            query=self._query(entry),
            steps=tuple(
                SqlStep(
                    _parse_multiline_text(s.get("sql")),
                    s.get("output_view"),
                    s.get("rule_order", 0),
                )
                for s in steps
            ),
            joins=self._joins(entry, steps),
            mappings=_parse_mappings(entry),
            transforms=tuple(
                CustomTransform(
                    step.get("fn"), step.get("order", 0), step.get("module")
                )
                for step in entry.get("custom_transforms", [])
            ),
            materialization=entry.get("materialization", TABLE),
            load_type=entry.get("load_type", "full"),
            watermark=entry.get("sequence_by"),
            merge_keys=_parse_names(entry.get("merge_keys", entry.get("keys"))),
            partition_by=_parse_names(entry.get("partition_cols")),
            row_by_row=entry.get("row_by_row", False),
        )

    def _joins(self, entry: dict, steps: list[dict]) -> dict[str, str]:
        tables_by_alias = {}
        for join in (
            join
            for section in (entry, *steps)
            for join in section.get("join_sources", [])
        ):
            alias = join.get("alias")
            table = self._table(join.get("table_name", join.get("entity")))
            if tables_by_alias.setdefault(alias, table) != table:
                self.problems.append(
                    f"'{_parse_target(entry)}' gives the alias '{alias}' to two tables"
                )
        return tables_by_alias

    def _query(self, entry: dict) -> str | None:
        transform = entry.get("sql_transform", {})
        if "file" not in transform:
            return _parse_multiline_text(transform.get("query"))
        try:
            if self._read_sql_file:
                return self._read_sql_file(transform["file"])
        except FileNotFoundError:
            pass
        self.problems.append(
            f"'{_parse_target(entry)}' names the missing SQL file '{transform['file']}'"
        )
        return None

    def _admit(
        self, entry: dict, allowed_layer_keys: str, allowed_source_keys: str
    ) -> None:
        source = entry.get("source", {})
        for section, allowed_keys in (
            (entry, allowed_layer_keys),
            (source, allowed_source_keys),
            (
                source.get("incremental_strategy", {}),
                "watermark_column lookback_window",
            ),
            (entry.get("schema", {}), "fields"),
            (entry.get("transformations", {}), "mappings"),
            (entry.get("sql_transform", {}), "query file"),
        ):
            self.problems += _find_unsupported_settings(
                f"'{_parse_target(entry)}'", section, allowed_keys
            )

    def _table(self, name: str | None) -> str | None:
        return _parse_target(self._entries[name]) if name in self._entries else name


def _find_unsupported_settings(
    label: str, section: dict, allowed_keys: str
) -> list[str]:
    provided_keys = (key for key, value in section.items() if value not in ("", [], {}))
    return [
        f"{label} cannot honour the setting '{key}'"
        for key in provided_keys
        if key not in allowed_keys.split()
    ]


def _parse_schema_hints(fields: list[dict] | dict[str, str]) -> StructType:
    """Parse schema hints from a list of field objects or a shorthand name-to-type mapping."""
    if isinstance(fields, dict):
        return schema_hints(fields)
    named_fields = [field for field in fields if field.get("name")]
    patterns = {
        field["name"]: field["pattern"] for field in named_fields if "pattern" in field
    }
    return schema_hints(
        {field["name"]: field.get("type") for field in named_fields}, patterns
    )


def _parse_database_source(entry: dict) -> DatabaseSource:
    source = entry["source"]
    connection = dict(source.get("connection", {}))
    strategy = source.get("incremental_strategy", {})
    return DatabaseSource(
        table=source.get("dbtable", source.get("table_name")),
        url=connection.pop("url", None),
        password_setting=connection.pop("password_setting", None),
        options=connection,
        watermark=strategy.get("watermark_column"),
        lookback=timedelta(days=float(strategy.get("lookback_window", 0))),
        row_id=_parse_column_names(source.get("row_id")),
    )


def _parse_target(entry: dict) -> str | None:
    match entry:
        case {"target": {"table_name": str(name)} | str(name)} | {"name": str(name)}:
            return name
    return None


def _parse_mappings(entry: dict) -> tuple[ColumnRule, ...]:
    return _parse_column_rules(entry.get("transformations", {}).get("mappings", []))


def _parse_column_rules(rules: list[dict]) -> tuple[ColumnRule, ...]:
    return tuple(
        ColumnRule(rule.get("target_column"), rule.get("transform_rule"))
        for rule in rules
    )


def _parse_names(value: str | list[str] | None) -> tuple[str, ...]:
    """Parse a list or comma-separated string into a tuple of trimmed, non-empty names."""
    names = value.split(",") if isinstance(value, str) else value or []
    return tuple(filter(None, map(str.strip, names)))


def _parse_column_names(value: str | list[str] | None) -> tuple[str, ...]:
    return tuple(map(canonical_name, _parse_names(value)))


def _parse_multiline_text(value: str | list[str] | None) -> str | None:
    """Join a list of lines into one string. Long SQL can use this form because JSON has no multi-line strings."""
    return "\n".join(value) if isinstance(value, list) else value


def _drop_null_values(members: Mapping) -> dict:
    return {key: value for key, value in members.items() if value is not None}
