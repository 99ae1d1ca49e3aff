"""Track ingested landing files in a ledger and move them from the scanned folders to the archive."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.filesystem import FileSystem, move_files
from tierforge.functions.basic import column, instant, split_list
from tierforge.functions.paths import archive_folder, decode_path, table_folder
from tierforge.operators.expectations import Expectation, build_row_count_metrics
from tierforge.operators.lookups import anti_join
from tierforge.session import cached, utc_now
from tierforge.sources.files import SOURCE_FILE, Flow
from tierforge.tables.warehouse import Warehouse

# The registry's layer definitions, used to find other readers of a landing folder.
LAYER_DEFINITIONS = "control.layer_definitions"


class FileLedger(NamedTuple):
    """File tracking configuration for a bronze layer.

    By default, files are identified by their landing path and count as processed at ingestion time. Rows
    delivered through a collector can instead provide their original file and its timestamp in columns.
    """

    file_column: str = SOURCE_FILE
    time_column: str | None = None

    def entries(
        self, df: DataFrame, expectations: Sequence[Expectation], flow: Flow
    ) -> DataFrame:
        """Build one ledger entry per landing file in a batch, with its row counts and archive path."""
        processed_at = (
            F.max(column(self.time_column)) if self.time_column else instant(utc_now())
        )
        files_df = df.groupBy(
            F.col(SOURCE_FILE).alias("source"),
            column(self.file_column).alias("file_path"),
        ).agg(
            *build_row_count_metrics(expectations),
            processed_at.cast("timestamp_ntz").alias("processed_at"),
        )
        read_path = F.lit(
            FileSystem(df.sparkSession, flow.read_path).qualify(flow.read_path)
        )
        source = decode_path(F.col("source"))
        relative_path = F.substr(source, F.length(table_folder(read_path)) + 2)
        return files_df.withColumns(
            {
                "source": source,
                "destination": F.concat(archive_folder(read_path), relative_path),
            }
        )


def summarize_files(ledger: DataFrame) -> DataFrame:
    """Return total row counts and the latest processing time per file. A file may have arrived in several parts."""
    count_columns = ("rows_read", "rows_written", "rows_rejected", "rows_warned")
    totals = (F.sum(name).alias(name) for name in count_columns)
    return ledger.groupBy("file_path").agg(
        *totals, F.max("processed_at").alias("processed_at")
    )


def get_ledger_table_name(bronze_table: str) -> str:
    return f"{bronze_table}__files"


def get_archive_log_table_name(bronze_table: str) -> str:
    return f"{bronze_table}__archived"


def archive_due_files(
    warehouse: Warehouse, bronze_table: str, processed_before: datetime
) -> None:
    """Archive and log the files that ``bronze_table`` processed before the given time.

    Only files in its ledger are moved, and only after every registered layer that reads their folder has ingested them.
    """
    ledger = warehouse.read(get_ledger_table_name(bronze_table))
    archive_log = warehouse.table(get_archive_log_table_name(bronze_table))
    due_files_df = summarize_files(ledger).filter(
        F.col("processed_at") < instant(processed_before)
    )
    moves = ledger.join(due_files_df, "file_path", "left_semi").select(
        "file_path", "source", "destination"
    )
    if archive_log.exists():
        moves = moves.join(archive_log.read(), "source", "left_anti")
    with cached(
        _filter_ingested_by_all_readers(moves, warehouse, bronze_table)
    ) as archivable_df:
        move_files(archivable_df)
        archive_log.append(archivable_df.withColumn("archived_at", instant(utc_now())))


def _filter_ingested_by_all_readers(
    moves: DataFrame, warehouse: Warehouse, bronze_table: str
) -> DataFrame:
    if not warehouse.has(LAYER_DEFINITIONS):
        return moves

    def split_path(path_col: str) -> Column:
        return F.array_remove(
            F.split(F.regexp_replace(path_col, r"\A\w+:(//[^/]*)?", ""), "/"), ""
        )

    other_layers_df = (
        warehouse.read(LAYER_DEFINITIONS)
        .filter("dlt_mode = 'bronze'")
        .filter(F.col("target_table") != bronze_table)
    )
    paths_df = other_layers_df.select(
        "target_table", F.explode(split_list("source_path")).alias("path")
    )
    prefixes = F.transform(
        split_path("source"),
        lambda _, depth: F.slice(split_path("source"), 1, depth + 1),
    )
    readers_df = moves.select("source", F.explode(prefixes).alias("folder")).join(
        paths_df, F.col("folder") == split_path("path")
    )
    for (reader,) in readers_df.select("target_table").distinct().collect():
        pending_df = readers_df.filter(F.col("target_table") == reader).select("source")
        if warehouse.has(get_ledger_table_name(reader)):
            pending_df = anti_join(
                pending_df,
                warehouse.read(get_ledger_table_name(reader)).select("source"),
            )
        moves = anti_join(moves, pending_df)
    return moves
