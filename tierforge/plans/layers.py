"""Config models for pipeline layers and metrics. Each can report all validation errors before data is loaded."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from tierforge.errors import ConfigError
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.columns import ColumnRule
from tierforge.operators.expectations import Expectation, validate_expectations
from tierforge.sources.archive import (
    FileLedger,
    get_archive_log_table_name,
    get_ledger_table_name,
)
from tierforge.sources.database import DatabaseSource
from tierforge.sources.files import FileSource
from tierforge.tables.warehouse import TABLE_NAME_PATTERN

ENVIRONMENTS = ("dev", "qa", "prod")
PIPELINE_ID_PATTERN = "[A-Za-z0-9_]+"

MIRROR, APPEND_ONLY, UPSERT, HISTORY = SILVER_MODES = (
    "snapshot",
    "delta",
    "upsert",
    "history",
)
# Maps each source load type to its silver mode.
SILVER_MODE_OF_LOAD_TYPE = {
    "full": MIRROR,
    "delta": APPEND_ONLY,
    "scd1": UPSERT,
    "scd2": HISTORY,
    "delta_merge": UPSERT,
}
KEYED_LOAD_TYPES = ("scd1", "scd2", "delta_merge")
GOLD_LOAD_TYPES = ("full", "append", "delta", "delta_merge")
WATERMARKED_LOAD_TYPES = ("delta", "delta_merge")
TABLE, VIEW, MATERIALIZED_VIEW = MATERIALIZATIONS = (
    "table",
    "view",
    "materialized_view",
)
JOIN_TYPES = ("inner", "left", "right", "full")

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class _ValidatedConfig:
    name: str

    def problems(self) -> list[str]:
        errors = (
            self._problems()
            if TABLE_NAME_PATTERN.fullmatch(self.name or "")
            else ["has an invalid name", *self._problems()]
        )
        return [f"'{self.name}' {error}" for error in errors]

    def validate(self) -> None:
        if errors := self.problems():
            raise ConfigError(errors)

    def _problems(self) -> list[str]:
        raise NotImplementedError


@dataclass(frozen=True)
class _Layer(_ValidatedConfig):
    @property
    def sources(self) -> list[str]:
        """Names of the layers this layer reads, with the primary source first."""
        return []

    @property
    def tables(self) -> list[str]:
        """Names of all tables this layer writes, with the target table last."""
        return [self.name]


@dataclass(frozen=True)
class BronzeLayer(_Layer):
    """A bronze layer that ingests all source rows into the table ``name``.

    If ``ledger`` is set, the layer also records one row per landing file. If ``archive_after`` is set, files
    are moved out of the landing directories once that interval has elapsed since they were processed.
    """

    source: FileSource | DatabaseSource
    clean_rules: tuple[ColumnRule, ...] = ()
    expectations: tuple[Expectation, ...] = ()
    ledger: FileLedger | None = None
    archive_after: timedelta | None = None

    @property
    def ledger_name(self) -> str:
        return get_ledger_table_name(self.name)

    @property
    def archive_log_name(self) -> str:
        return get_archive_log_table_name(self.name)

    @property
    def tables(self) -> list[str]:
        return [self.ledger_name, self.archive_log_name, self.name]

    def _problems(self) -> list[str]:
        has_files = (
            isinstance(self.source, FileSource) and self.source.format != "delta"
        )
        return [
            *self.source.problems(),
            *validate_expectations(self.expectations),
            *_collect_failed_checks(
                {
                    "has no landing files to archive": self.archive_after is not None
                    and not has_files
                }
            ),
        ]


class Entity(NamedTuple):
    """A bronze table in a join. For an upsert, the join condition ``on`` must match on this entity's ``keys``."""

    table: str
    alias: str
    on: str | None = None
    keys: tuple[str, ...] = ()


class EntityJoin(NamedTuple):
    """Bronze entities joined in order to the first. ``columns`` lists SQL expressions to select (default: all columns)."""

    entities: tuple[Entity, ...]
    join_type: str = "inner"
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class SilverLayer(_Layer):
    """A silver layer that applies ``mappings`` to bronze rows and writes them to the table ``name``.

    ``mode`` selects the write strategy: mirror the source, append rows that have a watermark, upsert the
    latest row per key (SCD Type 1), or keep the version history per key (SCD Type 2).
    """

    source: str | EntityJoin
    mode: str = MIRROR
    changes: ChangeSpec = ChangeSpec()
    mappings: tuple[ColumnRule, ...] = ()

    @property
    def sources(self) -> list[str]:
        if isinstance(self.source, EntityJoin):
            return [entity.table for entity in self.source.entities]
        return [self.source]

    @property
    def tables(self) -> list[str]:
        if isinstance(self.source, EntityJoin):
            return [
                *map(self.state_name, self.source.entities),
                self.joined_files_name,
                self.name,
            ]
        return [self.name]

    @property
    def joined_files_name(self) -> str:
        """Name of the table that tracks the bronze files already processed by a join over all change records."""
        return f"{self.name}__joined_files"

    def state_name(self, entity: Entity) -> str:
        """Return the name of the state table that stores an entity's latest changes for a join in upsert mode."""
        return f"{self.name}__{entity.alias}"

    def _problems(self) -> list[str]:
        is_keyed = self.mode in (UPSERT, HISTORY)
        checks = {
            f"has the unknown mode '{self.mode}'": self.mode not in SILVER_MODES,
            "needs keys": is_keyed and not self.changes.keys,
            "needs a sequence column": is_keyed and not self.changes.sequence_by,
        }
        if isinstance(self.source, EntityJoin):
            joined_entities = self.source.entities[1:]
            aliases = [entity.alias for entity in self.source.entities]
            checks |= {
                "joins no entities": not aliases,
                "joins on an ambiguous alias": any(e.on for e in joined_entities)
                and len(aliases) != len(set(aliases)),
                "joins entities without a join condition": not all(
                    entity.on for entity in joined_entities
                ),
                "needs the keys of each joined entity": self.mode == UPSERT
                and not all(e.keys for e in joined_entities),
                f"has the unknown join type '{self.source.join_type}'": self.source.join_type
                not in JOIN_TYPES,
                "cannot keep the history of a join; join history layers in gold": self.mode
                == HISTORY,
            }
        return _collect_failed_checks(checks)


class SqlStep(NamedTuple):
    """A query exposed to later steps as ``output_view``. Steps run by ``order``; the last produces the output."""

    sql: str
    output_view: str | None = None
    order: int = 0


class CustomTransform(NamedTuple):
    """A DataFrame transform, resolved by ``name`` from ``module`` if set, otherwise from the registered transforms."""

    name: str
    order: int = 0
    module: str | None = None


@dataclass(frozen=True)
class GoldLayer(_Layer):
    """A gold table or view defined by SQL, where ``{silver_table}`` is a placeholder for ``source``.

    The SQL is a single ``query`` or a sequence of ``steps``, and defaults to a pass-through of the source. It can
    reference the tables in ``joins`` by alias. ``mappings`` and ``transforms`` are applied to its result.

    ``row_by_row`` declares that each row of a materialized view depends on a single source row, as with casts,
    renames and filters. This enables an incremental streaming refresh as long as the source is append-only.
    """

    source: str | None = None
    query: str | None = None
    steps: tuple[SqlStep, ...] = ()
    joins: Mapping[str, str] = field(default_factory=dict)
    mappings: tuple[ColumnRule, ...] = ()
    transforms: tuple[CustomTransform, ...] = ()
    materialization: str = TABLE
    load_type: str = "full"
    watermark: str | None = None
    merge_keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    row_by_row: bool = False

    @property
    def sources(self) -> list[str]:
        return [*filter(None, [self.source]), *self.joins.values()]

    def _problems(self) -> list[str]:
        materialization = self.materialization
        load_type = self.load_type
        aliases = [
            *self.joins,
            *(step.output_view for step in self.steps if step.output_view),
        ]
        checks = {
            f"has the unknown materialization '{materialization}'": materialization
            not in MATERIALIZATIONS,
            f"has the unknown load type '{load_type}'": load_type
            not in GOLD_LOAD_TYPES,
            f"is a {materialization}, so its load type must be full": materialization
            in (VIEW, MATERIALIZED_VIEW)
            and load_type != "full",
            "needs a watermark column": load_type in WATERMARKED_LOAD_TYPES
            and not self.watermark,
            "needs merge keys": load_type == "delta_merge" and not self.merge_keys,
            "can be partitioned only if it is rebuilt in full": self.partition_by
            and load_type != "full",
            "has neither a source nor SQL": not (
                self.source or self.query or self.steps
            ),
            "has both a query and SQL steps": self.query and self.steps,
            "has a step without SQL": not all(step.sql for step in self.steps),
            "is a view, so it can hold only SQL": materialization == VIEW
            and (self.mappings or self.transforms),
            "can be refreshed row by row only as an unpartitioned materialized view of one source": self.row_by_row
            and (
                materialization != MATERIALIZED_VIEW
                or self.partition_by
                or self.joins
                or not self.source
            ),
            "uses an alias twice": len(aliases) != len(set(aliases)),
        }
        checks |= {
            f"has the invalid alias '{alias}'": not _IDENTIFIER_PATTERN.fullmatch(
                alias or ""
            )
            for alias in aliases
        }
        return _collect_failed_checks(checks)


@dataclass(frozen=True)
class Metric(_ValidatedConfig):
    """A SQL aggregate ``expression`` over the gold layer ``source``, grouped by ``dimensions`` after applying ``filter``."""

    source: str
    expression: str
    dimensions: tuple[str, ...] = ()
    filter: str | None = None
    description: str = ""
    output_view: str | None = None

    @property
    def view_name(self) -> str:
        return self.output_view or f"metric_{self.name}"

    def _problems(self) -> list[str]:
        return _collect_failed_checks({"has no expression": not self.expression})


Layer = BronzeLayer | SilverLayer | GoldLayer


@dataclass(frozen=True)
class PipelineConfig:
    """Config for one version of a pipeline in one environment. Gold layers run in declaration order."""

    pipeline_id: str
    environment: str
    layers: tuple[Layer, ...]
    metrics: tuple[Metric, ...] = ()
    pipeline_name: str | None = None
    version_number: int | None = None

    def of_type(self, layer_type: type) -> list:
        return [layer for layer in self.layers if isinstance(layer, layer_type)]

    def layer(self, name: str | None) -> Layer | None:
        return next((layer for layer in self.layers if layer.name == name), None)

    def with_dependents(self, names: Iterable[str]) -> list[Layer]:
        """Return the named layers and all their downstream dependents, in load order."""
        selected_names = list(dict.fromkeys(names))
        if unknown_names := [name for name in selected_names if not self.layer(name)]:
            raise ConfigError(
                f"'{name}' is no layer of {self.pipeline_id}" for name in unknown_names
            )
        for name in selected_names:
            selected_names += [
                layer.name
                for layer in self.layers
                if name in layer.sources and layer.name not in selected_names
            ]
        ordered_layers = (
            *self.of_type(BronzeLayer),
            *self.of_type(SilverLayer),
            *self.of_type(GoldLayer),
        )
        return [layer for layer in ordered_layers if layer.name in selected_names]

    def problems(self) -> list[str]:
        """Return an error for every invalid setting and unresolved reference in the pipeline."""
        name_counts = Counter(layer.name for layer in self.layers)
        bronze_names, gold_names = (
            {layer.name for layer in self.of_type(layer_type)}
            for layer_type in (BronzeLayer, GoldLayer)
        )
        checks = {
            f"'{self.pipeline_id}' is not a valid pipeline id": not re.fullmatch(
                PIPELINE_ID_PATTERN, self.pipeline_id or ""
            ),
            f"the environment must be one of {', '.join(ENVIRONMENTS)}": self.environment
            not in ENVIRONMENTS,
            "the pipeline has no layers": not self.layers,
        }
        checks |= {
            f"'{name}' is written by several layers": count > 1
            for name, count in name_counts.items()
        }
        for layer in self.of_type(SilverLayer):
            checks |= {
                f"'{layer.name}' reads the unknown bronze '{s}'": s not in bronze_names
                for s in layer.sources
            }
        for layer in self.of_type(GoldLayer):
            checks |= {
                f"'{layer.name}' reads the unknown layer '{s}'": s not in name_counts
                for s in layer.sources
            }
        for metric in self.metrics:
            checks[
                f"'{metric.name}' reads the unknown gold layer '{metric.source}'"
            ] = (metric.source not in gold_names)
        return [
            *_collect_failed_checks(checks),
            *(
                error
                for component in (*self.layers, *self.metrics)
                for error in component.problems()
            ),
        ]

    def validate(self) -> None:
        if errors := self.problems():
            raise ConfigError(errors)


def _collect_failed_checks(checks: Mapping[str, object]) -> list[str]:
    return [message for message, failed in checks.items() if failed]
