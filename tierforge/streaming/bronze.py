"""Load a bronze layer exactly once per source row, applying cleaning rules, ingestion timestamps and expectations."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierforge.errors import ConfigError
from tierforge.operators.columns import INGESTION_TIME, apply_rules
from tierforge.operators.expectations import ValidatedBatch
from tierforge.plans.layers import BronzeLayer
from tierforge.session import run_concurrently, utc_now
from tierforge.sources.archive import FileLedger, archive_due_files
from tierforge.sources.database import DatabaseSource
from tierforge.sources.decoding import decode_typed
from tierforge.sources.files import FLOW_NUMBER, SHARED_FLOW, SOURCE_FILE, Flow
from tierforge.sources.hints import bronze_schema
from tierforge.sources.inference import StoredSchema
from tierforge.sources.landing import create_landing_reader
from tierforge.streaming.batches import process_available_batches, ensure_table_exists
from tierforge.tables.table import Batch, Table
from tierforge.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_bronze(
    layer: BronzeLayer, warehouse: Warehouse, now: datetime | None = None
) -> Table:
    """Append new records from the layer's source, then archive the files that are due as of ``now``."""
    layer.validate()
    table = warehouse.table(layer.name)
    if isinstance(layer.source, DatabaseSource):
        _ingest_database_table(layer, warehouse, table)
        return table

    _ingest_files(layer, warehouse, table)
    if layer.archive_after is not None and warehouse.has(layer.ledger_name):
        archive_cutoff = (now or utc_now()) - layer.archive_after
        ledger_started_at = datetime.fromisoformat(
            warehouse.table(layer.ledger_name).last_commit().begun_at
        )
        if ledger_started_at < archive_cutoff or (
            layer.ledger and layer.ledger.time_column
        ):
            archive_due_files(warehouse, layer.name, archive_cutoff)
    return table


def _ingest_files(layer: BronzeLayer, warehouse: Warehouse, table: Table) -> None:
    flows = layer.source.flows()
    _validate_flow_grouping(layer, flows, table)
    reader = create_landing_reader(
        warehouse.spark, layer.source, StoredSchema(table, layer.source.hints)
    )
    ledger = layer.ledger or (FileLedger() if layer.archive_after is not None else None)

    def write_batch(flow: Flow, raw_df: DataFrame, batch: Batch | None) -> None:
        cleaned_df = _apply_clean_rules(
            reader.decode(raw_df).withColumn(FLOW_NUMBER, F.lit(flow.number)), layer
        )
        _validate_and_append(cleaned_df, layer, table, batch)
        if ledger:
            warehouse.table(layer.ledger_name).append(
                ledger.entries(cleaned_df, layer.expectations, flow), batch=batch
            )

    def run_flow(flow: Flow) -> DataFrame:
        stream_df = reader.stream(flow)
        process_available_batches(
            stream_df, table, flow.name, partial(write_batch, flow)
        )
        return stream_df

    if not reader.schema:
        logger.warning(
            "%s has neither files nor hints yet, so there is nothing to load",
            layer.name,
        )
        return
    streams = run_concurrently(warehouse.spark, run_flow, flows)
    ensure_table_exists(streams[0], table, partial(write_batch, flows[0]))


def _validate_flow_grouping(
    layer: BronzeLayer, flows: list[Flow], table: Table
) -> None:
    """Reject a switch between shared and per-path flows: their checkpoints differ, so files would be re-ingested."""
    committed_batches = table.last_commit().batches
    if committed_batches and (SHARED_FLOW in committed_batches) != (
        flows[0].name == SHARED_FLOW
    ):
        raise ConfigError(
            [
                f"'{layer.name}' cannot switch between paths with one parent and paths with several"
            ]
        )


def _ingest_database_table(
    layer: BronzeLayer, warehouse: Warehouse, table: Table
) -> None:
    source = layer.source
    window_start = source.window_start(table)
    source_df = source.fetch(warehouse, window_start)
    schema = bronze_schema(source_df.schema, StructType())
    df = _apply_clean_rules(
        decode_typed(source_df, schema).dropDuplicates(source.identity(schema.names)),
        layer,
    )
    if table.exists():
        df = source.unseen(
            df, source.in_window(table.read(), window_start), schema.names
        )
    _validate_and_append(df, layer, table, None)


def _apply_clean_rules(df: DataFrame, layer: BronzeLayer) -> DataFrame:
    return apply_rules(df, layer.clean_rules).withColumn(
        INGESTION_TIME, F.current_timestamp()
    )


def _validate_and_append(
    df: DataFrame, layer: BronzeLayer, table: Table, batch: Batch | None
) -> None:
    append = partial(table.append, operation="STREAMING UPDATE", batch=batch)
    if layer.expectations:
        validated = ValidatedBatch(df, layer.expectations)
        append(validated.kept.drop(SOURCE_FILE, FLOW_NUMBER), inspect=validated.verdict)
    else:
        append(df.drop(SOURCE_FILE, FLOW_NUMBER))
