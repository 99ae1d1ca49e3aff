"""Write a stream to a table in micro-batches until all available data is processed."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.errors import WriteRefused
from tierforge.functions.basic import column, digest, quoted
from tierforge.session import create_local_dataframe
from tierforge.tables.table import Batch, Table

BatchWriter = Callable[[DataFrame, Batch | None], None]


def process_available_batches(
    stream_df: DataFrame, table: Table, flow_name: str, write_batch: BatchWriter
) -> None:
    """Call ``write_batch`` for every available micro-batch, propagating any exception it raises.

    The checkpoint is stored in the table's directory, so the two are moved or dropped together. After a crash,
    Spark replays the last batch with the same batch ID, which lets the table detect the duplicate.
    """
    checkpoint_path = f"{table.path}/_checkpoints/{flow_name}"
    if flow_name in table.last_commit().batches and not table.files.exists(
        checkpoint_path
    ):
        raise WriteRefused(
            f"{checkpoint_path} is gone, so new batches would be mistaken for old ones"
        )
    errors = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df, Batch(flow_name, batch_id))
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()


def ensure_table_exists(
    stream_df: DataFrame, table: Table, write_batch: BatchWriter
) -> None:
    """Create an empty table if the stream has not produced any data yet, so that downstream layers can run."""
    if not table.exists():
        write_batch(
            create_local_dataframe(stream_df.sparkSession, [], stream_df.schema), None
        )


def stream_appended_rows(source: Table, consumer: Table) -> DataFrame:
    """Stream the snapshot of ``source`` as of the first read by ``consumer``, plus all rows appended since.

    Rewriting the source does not re-emit rows, and a new consumer starts from the current snapshot.
    """
    marker_path = f"{consumer.path}/_checkpoints/first-folder"
    if not consumer.files.exists(marker_path):
        consumer.files.create_text(marker_path, source.last_commit().folder)
    return source.read_stream(consumer.files.read_text(marker_path))


def sync_from_tables(
    sources: Mapping[str, Table],
    table: Table,
    definition: str,
    write_batch: Callable[[dict[str, DataFrame], Batch], None],
    file_column: str | None = None,
) -> None:
    """Incrementally update ``table``, derived from ``sources`` by ``definition``, from one stream of their new rows.

    ``write_batch`` receives one DataFrame per source, with the file path in ``file_column`` if specified. The stream
    restarts from scratch when the definition changes, a source is rewritten, or a source's schema is widened.
    Batch 0 contains all rows and must overwrite the table.
    """
    commits = [source.last_commit() for source in sources.values()]
    fingerprint = digest(
        [definition, [(commit.begun_at, commit.schema) for commit in commits]]
    )
    last_commit = table.last_commit()
    flow_name = next(
        (name for name in last_commit.batches if name.startswith(fingerprint)),
        f"{fingerprint}-{last_commit.number}",
    )
    metadata_columns = (
        [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    )
    streams = (
        source.read_stream().select(F.struct("*", *metadata_columns).alias(name))
        for name, source in sources.items()
    )

    def split_and_write(df: DataFrame, batch: Batch) -> None:
        write_batch(
            {
                name: df.filter(column(name).isNotNull()).select(f"{quoted(name)}.*")
                for name in sources
            },
            batch,
        )

    process_available_batches(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams),
        table,
        flow_name,
        split_and_write,
    )
