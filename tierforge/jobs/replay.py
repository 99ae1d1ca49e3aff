"""Replay a recorded feed into landing directories, one delivery batch at a time.

Backfills and pipeline test runs need files to arrive as they originally did. The recorded rows are
written once, unchanged, to a staging area; delivering a batch only renames directories.
"""

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.filesystem import FileSystem
from tierforge.functions.paths import decode_path
from tierforge.tables.scratch import create_scratch_folder

# Matches the leading directories of a file path, stopping at the first unsafe name.
_LANDING_FOLDER = r"\A(?:[A-Za-z0-9][A-Za-z0-9_-]*/)*"


class LandingReplay:
    """Stage recorded rows and replay them into a new landing zone at ``root``.

    ``delivery`` assigns each row to a delivery batch. The ``file_path`` column determines its directory and,
    with ``keep_files``, its file. Rows are written as Parquet, or as text files containing ``text_column`` if set.
    """

    def __init__(
        self,
        recorded_df: DataFrame,
        delivery: Column | None = None,
        *,
        keep_files: bool = False,
        text_column: str | None = None,
        root: str | None = None,
    ):
        spark = recorded_df.sparkSession
        scratch_dir = create_scratch_folder(spark, "replay")
        self.root = root or f"{scratch_dir}/landing"
        self._waiting = f"{scratch_dir}/waiting"
        self._files = FileSystem(spark, scratch_dir)

        partition_columns = {
            "delivery": F.lit("all") if delivery is None else delivery,
            "folder": F.concat(
                F.lit("/"), F.regexp_extract("file_path", _LANDING_FOLDER, 0)
            ),
        }
        if keep_files:
            partition_columns["file"] = F.col("file_path")
            # Range partitioning keeps a small file in one partition and splits a large one across tasks.
            num_partitions = max(
                spark.sparkContext.defaultParallelism, len(recorded_df.inputFiles())
            )
            recorded_df = recorded_df.repartitionByRange(
                num_partitions, "file_path", recorded_df.columns[0]
            )
        output_df = recorded_df.select(
            text_column or "*",
            *(expr.alias(name) for name, expr in partition_columns.items()),
        )
        output_df.write.format("text" if text_column else "parquet").partitionBy(
            *partition_columns
        ).save(self._waiting)

    def pending(self) -> list[str]:
        """Return the delivery batches that had rows staged, sorted by name."""
        partition_dirs = (
            name
            for name in self._files.names(self._waiting)
            if name.startswith("delivery=")
        )
        return [_partition_value(name) for name in partition_dirs]

    def deliver(self, delivery: object = "all") -> None:
        """Move a delivery batch's files into the landing zone. An empty batch is a no-op."""
        staging_dir = f"{self._waiting}/delivery={delivery}"
        for name in self._files.names(staging_dir):
            landing_dir = self.root + _partition_value(name)
            self._files.make_folder(landing_dir)
            self._files.rename(
                f"{staging_dir}/{name}",
                f"{landing_dir}delivery-{delivery}-{uuid.uuid4().hex}",
            )


def recorded_file_path(source_file: Column) -> Column:
    """Extract the original ``file_path`` from the URI of a file replayed with ``keep_files``."""
    return decode_path(
        F.regexp_extract(decode_path(source_file), r"/file=([^/]*)/[^/]*\z", 1)
    )


def _partition_value(partition_dir: str) -> str:
    return unquote(partition_dir.partition("=")[2])
