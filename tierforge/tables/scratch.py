"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tierforge.errors import ConfigError
from tierforge.filesystem import FileSystem, OwnFolder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = _create_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate lineage and give the optimizer accurate size statistics."""
    return _write_and_read(
        df,
        f"{create_scratch_folder(df.sparkSession, 'step')}/rows",
        reader or df.sparkSession,
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that works like ``materialize``, but whose tables are deleted when the context exits."""
    folder = _create_folder(spark, "steps")
    counter = count()
    try:
        yield lambda df: _write_and_read(df, f"{folder.path}/{next(counter)}", spark)
    finally:
        folder.remove()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def _create_folder(spark: SparkSession, label: str) -> OwnFolder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ConfigError(
                ["set spark.checkpoint.dir to a folder that all executors share"]
            )
        root = tempfile.gettempdir()
    fs = FileSystem(spark, root)
    return fs.new_folder(fs.qualify(root), f"tierforge-{label}")


def _write_and_read(df: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return reader.read.schema(df.schema).parquet(path)
