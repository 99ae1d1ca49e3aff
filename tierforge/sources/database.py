"""Incremental reads from database and catalog tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from tierforge.functions.basic import all_of, column, quoted
from tierforge.tables.table import Table
from tierforge.tables.warehouse import Warehouse
from tierforge.tables.writes import get_high_water_mark

DEFAULT_CONNECTIONS = "16"


@dataclass(frozen=True)
class DatabaseSource:
    """A source ``table`` read over JDBC from ``url``, or from the warehouse or catalog if no URL is set.

    Each run fetches the rows whose ``watermark`` is after the target's high-water mark minus ``lookback``, so
    late-committed rows are not missed. Rows are deduplicated against the target on all columns, or on ``row_id``
    and the watermark if ``row_id`` is set. It must be unique per row, not just per business key.
    ``options`` are passed to Spark's JDBC reader, which by default reads watermark ranges in parallel. The password
    comes from the session setting named by ``password_setting``.
    """

    table: str
    url: str | None = None
    watermark: str | None = None
    lookback: timedelta = timedelta(0)
    row_id: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    password_setting: str | None = None

    @property
    def location(self) -> str:
        return self.table

    def problems(self) -> list[str]:
        checks = {
            "names no source table": not self.table,
            "has a lookback but no watermark column": self.lookback
            and not self.watermark,
            "has a row id but no watermark column to tell its versions apart": self.row_id
            and not self.watermark,
        }
        return [message for message, failed in checks.items() if failed]

    def window_start(self, target: Table) -> Column | None:
        """Return the next read's exclusive watermark lower bound as a constant, or ``None`` for a full load."""
        high_water_mark = (
            get_high_water_mark(target, self.watermark) if self.watermark else None
        )
        return (
            high_water_mark - F.lit(self.lookback)
            if high_water_mark is not None and self.lookback
            else high_water_mark
        )

    def in_window(self, df: DataFrame, start: Column | None) -> DataFrame:
        return df if start is None else df.filter(column(self.watermark) > start)

    def fetch(self, warehouse: Warehouse, start: Column | None) -> DataFrame:
        """Read the source rows with a watermark after ``start``. Spark pushes the filter down to the database."""
        if not self.url:
            return self.in_window(warehouse.read(self.table), start)
        spark = warehouse.spark
        return self.in_window(
            self._load(spark, dbtable=self.table, **self._ranges(spark, start)), start
        )

    def identity(self, source_columns: Sequence[str]) -> list[str]:
        """Return the deduplication key columns."""
        return [*self.row_id, self.watermark] if self.row_id else list(source_columns)

    def unseen(
        self,
        fetched_df: DataFrame,
        existing_df: DataFrame,
        source_columns: Sequence[str],
    ) -> DataFrame:
        """Return the fetched rows that are not already in ``existing_df``."""
        join_keys = map(
            quoted,
            self.identity(
                [name for name in source_columns if name in existing_df.columns]
            ),
        )
        join_condition = all_of(
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in join_keys
        )
        return fetched_df.alias("new").join(
            existing_df.alias("old"), join_condition, "left_anti"
        )

    def _ranges(self, spark: SparkSession, start: Column | None) -> dict[str, str]:
        """Return JDBC options that partition the read by watermark range, if the column type supports it."""
        if not self.watermark or "partitionColumn" in self.options:
            return {}
        query = f"SELECT MIN({self.watermark}) AS low, MAX({self.watermark}) AS high FROM {self.table}"
        bounds_df = self._load(spark, query=query)
        if not isinstance(
            bounds_df.schema[0].dataType, IntegralType | DateType | TimestampType
        ):
            return {}
        low = (
            F.col("low") if start is None else F.least("high", F.greatest("low", start))
        )
        lower_bound, upper_bound = bounds_df.select(
            low.cast("string"), F.col("high").cast("string")
        ).first()
        partition_options = {
            "partitionColumn": self.watermark,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return (
            {}
            if upper_bound is None
            else partition_options | {"numPartitions": DEFAULT_CONNECTIONS}
        )

    def _load(self, spark: SparkSession, **read_options: str) -> DataFrame:
        credentials = (
            {"password": spark.conf.get(self.password_setting)}
            if self.password_setting
            else {}
        )
        return spark.read.load(
            format="jdbc",
            url=self.url,
            **{**read_options, **self.options, **credentials},
        )
