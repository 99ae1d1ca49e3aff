"""Spark session configuration and session-level helpers that do not depend on a table."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    # Adaptive query execution splits skewed join partitions and chooses broadcast joins from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run reuses plans across many layers and batches, more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation would give each stream its own class loader, forcing it to recompile those plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_LOADS = 8


class TuningSetting(NamedTuple):
    """A session setting that tunes how work is partitioned without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum slice size when splitting an ordered group or the row pairs of a join key.
MIN_SLICE_ROWS = TuningSetting("spark.tierforge.minSliceRows", 50_000)


def build_session(
    app_name: str = "tierforge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle during parsing. Larger scans are not shuffled.

    Spark sizes tasks by bytes on disk, which greatly underestimates the cost of parsing compressed text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with overridden SQL settings, without affecting concurrent jobs on the original session."""
    new_session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited, **settings}.items():
        new_session.conf.set(key, value)
    return new_session


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as one run's log rows. Missing fields are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` function backed by a thread pool.

    Calls start in submission order and share the cluster. Exiting the context waits for all of them to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_LOADS) as pool:
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(func), *args
        )


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Call ``func`` concurrently on independent items and return the results in input order."""
    with side_by_side(spark) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the control tables."""
    return datetime.now(UTC).replace(tzinfo=None)
