"""Config-driven bronze, silver and gold pipelines for change data capture (CDC) feeds on plain Spark."""

from tierforge.errors import (
    ConfigError,
    ExpectationFailed,
    PipelineFailed,
    TierforgeError,
    WriteConflict,
    WriteRefused,
)
from tierforge.operators.changes import ChangeSpec
from tierforge.operators.columns import ColumnRule
from tierforge.operators.expectations import Expectation
from tierforge.plans.config import parse_config
from tierforge.plans.gold import build_gold
from tierforge.plans.layers import (
    BronzeLayer,
    CustomTransform,
    Entity,
    EntityJoin,
    GoldLayer,
    Metric,
    PipelineConfig,
    SilverLayer,
    SqlStep,
)
from tierforge.session import build_session
from tierforge.sources.archive import FileLedger
from tierforge.sources.database import DatabaseSource
from tierforge.sources.files import FileSource
from tierforge.sources.hints import schema_hints
from tierforge.streaming.bronze import load_bronze
from tierforge.streaming.silver import load_silver
from tierforge.tables.warehouse import Warehouse

__all__ = [
    "BronzeLayer",
    "ChangeSpec",
    "ColumnRule",
    "ConfigError",
    "CustomTransform",
    "DatabaseSource",
    "Entity",
    "EntityJoin",
    "Expectation",
    "ExpectationFailed",
    "FileLedger",
    "FileSource",
    "GoldLayer",
    "Metric",
    "PipelineConfig",
    "PipelineFailed",
    "SilverLayer",
    "SqlStep",
    "TierforgeError",
    "Warehouse",
    "WriteConflict",
    "WriteRefused",
    "build_gold",
    "build_session",
    "load_bronze",
    "load_silver",
    "parse_config",
    "schema_hints",
]
