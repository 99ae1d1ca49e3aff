"""The command line: ``python -m tierforge --warehouse FOLDER COMMAND``. Each command is one Spark application."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tierforge.errors import ConfigError, TierforgeError
from tierforge.functions.basic import instant
from tierforge.plans.gold import build_gold_dataframe
from tierforge.plans.layers import ENVIRONMENTS, GoldLayer
from tierforge.plans.readiness import check_readiness, find_missing_catalog_entries
from tierforge.plans.runner import PipelineRun
from tierforge.registry.dictionaries import TRACKING_NAMESPACE
from tierforge.registry.generator import Conventions
from tierforge.registry.onboarding import DEFAULT_LANDING_ROOT
from tierforge.registry.store import Registry
from tierforge.registry.versions import DEFAULT_RETENTION
from tierforge.session import build_session, utc_now
from tierforge.tables.warehouse import TABLE_NAME_PATTERN, Warehouse

logger = logging.getLogger(__name__)

STAGES = {
    "all": PipelineRun.run,
    "silver": PipelineRun.run_bronze_and_silver,
    "gold": PipelineRun.run_gold,
}


def console() -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    sys.exit(main())


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status: 1 if a config was refused or a layer failed."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(f"tierforge {options.command}", dict(options.conf))
    warehouse = Warehouse(spark, options.warehouse, options.namespace)
    registry = Registry(
        warehouse, options.registry, options.landing_root, options.tracking_namespace
    )
    try:
        options.action(options, warehouse, registry)
    except (TierforgeError, FileNotFoundError) as error:
        for problem in error.problems if isinstance(error, ConfigError) else [error]:
            logger.error("%s", problem)
        return 1
    return 0


def onboard(
    options: argparse.Namespace, warehouse: Warehouse, registry: Registry
) -> None:
    """Merge onboarding requests into the stored table settings."""
    registry.onboard(warehouse.spark.read.parquet(options.requests))


def register(
    options: argparse.Namespace, warehouse: Warehouse, registry: Registry
) -> None:
    """Generate and publish configs from the stored settings and the dictionaries; refuse faulty pipelines."""
    settings = registry.settings.read()
    if options.pipeline:
        settings = settings.filter(F.col("pipeline_name").isin(options.pipeline))
    exports = warehouse.spark.read.parquet(options.dictionaries)
    now = utc_now()
    conventions = Conventions(options.catalog, tie_breakers=tuple(options.tie_breaker))
    registry.register(
        settings, exports, options.environment, now, conventions, options.overwrite
    )
    if (
        errors := registry.errors.read()
        .filter(F.col("found_at") == instant(now))
        .count()
    ):
        raise ConfigError(
            [
                f"pipelines were refused for {errors} error(s); see control.registration_errors"
            ]
        )


def add_config(options: argparse.Namespace, _: Warehouse, registry: Registry) -> None:
    """Check a hand-written config and make it the pipeline's current version."""
    registry.add_config(
        options.file.read_text(encoding="utf-8"),
        options.pipeline_id,
        options.environment,
    )


def check(
    options: argparse.Namespace, warehouse: Warehouse, registry: Registry
) -> None:
    """Check a pipeline's current config against its folders and tables, without loading anything."""
    config = registry.current_config(options.pipeline_id, options.environment)
    findings = check_readiness(config, warehouse)
    for name in find_missing_catalog_entries(config, warehouse):
        logger.warning("'%s' is not in the catalog", name)
    for layer, message, blocks in findings:
        if not blocks:
            logger.warning("'%s' %s", layer, message)
    if problems := [
        f"'{layer}' {message}" for layer, message, blocks in findings if blocks
    ]:
        raise ConfigError(problems)


def run(options: argparse.Namespace, warehouse: Warehouse, registry: Registry) -> None:
    """Run a pipeline's current config."""
    pipeline = PipelineRun(
        registry.current_config(options.pipeline_id, options.environment), warehouse
    )
    pipeline.start_over(options.reload)
    STAGES[options.stage](pipeline)


def purge_configs(
    options: argparse.Namespace, _: Warehouse, registry: Registry
) -> None:
    """Move old config files that are not current into dated archive folders."""
    registry.purge(retention=timedelta(days=options.days))


def show(options: argparse.Namespace, warehouse: Warehouse, _: Registry) -> None:
    """Print the first rows of a table or view, or of a SQL query over the warehouse."""
    is_name = TABLE_NAME_PATTERN.fullmatch(options.what)
    rows = (
        warehouse.read(options.what)
        if is_name
        else build_gold_dataframe(GoldLayer("query", query=options.what), warehouse)
    )
    rows.show(options.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierforge", description="Bronze, silver and gold pipelines on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--namespace",
        default="",
        help="begins the names of the warehouse's schemas in the catalog",
    )
    parser.add_argument(
        "--registry",
        help="the folder of configs and SQL files; by default inside the warehouse",
    )
    parser.add_argument(
        "--landing-root",
        default=DEFAULT_LANDING_ROOT,
        help="where relative source paths start",
    )
    parser.add_argument(
        "--tracking-namespace",
        default=TRACKING_NAMESPACE,
        help="marks change-tracking columns",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as KEY=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, for_pipeline: bool = False
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        if for_pipeline:
            subparser.add_argument("pipeline_id")
            subparser.add_argument("environment", type=str.lower, choices=ENVIRONMENTS)
        return subparser

    command(onboard).add_argument("requests", help="Parquet with one row per request")
    registering = command(register)
    registering.add_argument("environment", type=str.lower, choices=ENVIRONMENTS)
    registering.add_argument(
        "dictionaries", help="Parquet with one row per dictionary export"
    )
    registering.add_argument(
        "--pipeline", action="append", help="only this pipeline; may be repeated"
    )
    registering.add_argument(
        "--catalog", help="the first part of table names; by default lake_<environment>"
    )
    registering.add_argument(
        "--tie-breaker",
        action="append",
        default=[],
        help="a column that orders tied changes",
    )
    registering.add_argument(
        "--overwrite",
        action="store_true",
        help="replace pipelines that are registered already",
    )
    command(add_config, for_pipeline=True).add_argument("file", type=Path)
    command(check, for_pipeline=True)
    running = command(run, for_pipeline=True)
    running.add_argument("--stage", choices=STAGES, default="all")
    running.add_argument(
        "--reload",
        action="append",
        default=[],
        help="load this table and its dependents afresh",
    )
    command(purge_configs).add_argument(
        "--days", type=int, default=DEFAULT_RETENTION.days
    )
    showing = command(show)
    showing.add_argument("what", metavar="table_or_sql")
    showing.add_argument("--rows", type=int, default=20)
    return parser
