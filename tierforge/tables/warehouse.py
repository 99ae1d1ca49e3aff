"""Manage tables and views by name, and run SQL against them."""

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierforge.errors import ConfigError, WriteRefused
from tierforge.filesystem import FileSystem
from tierforge.functions.basic import digest, quoted
from tierforge.session import utc_now
from tierforge.tables.catalog import Catalog
from tierforge.tables.scratch import create_scratch_folder
from tierforge.tables.table import Table, history_of

TABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_VIEW_PROPERTY = "view"


@dataclass(frozen=True)
class BoundSql:
    """A query with its source ``tables`` (alias to table name) and ordered CTE ``steps`` (name to SQL)."""

    query: str
    tables: Mapping[str, str] = field(default_factory=dict)
    steps: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """The tables stored under ``root``, one folder per table. Names may be qualified, as in ``lake.sales.orders``.

    Every write also registers its table in the Spark catalog, in a schema prefixed with ``namespace``. If
    ``is_listed`` is false, this applies only to names already registered through ``publish``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "",
        is_listed: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = Catalog(spark, self.root, namespace)
        self._is_listed = is_listed
        self._id = uuid.uuid4().hex
        self._attached: dict[str, DataFrame] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory. It is deleted when the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
            is_listed=False,
        )

    def table(self, name: str) -> Table:
        if not TABLE_NAME_PATTERN.fullmatch(name):
            raise ConfigError([f"'{name}' is not a valid table name"])

        def sync_catalog() -> None:
            if self._is_listed or self.catalog.has_entered(name):
                self.publish(name)

        return Table(self.spark, f"{self.root}/{name}", on_publish=sync_catalog)

    def publish(self, name: str) -> bool:
        """Register a table, or a view and its dependencies, in the catalog. Attached DataFrames cannot be registered."""
        if name in self._attached or not self.has(name):
            return False
        if not (view := self._definition(name)):
            self.catalog.enter_table(name, self.table(name))
            return True
        if dependencies_registered := all(
            self.catalog.has_entered(dependency) or self.publish(dependency)
            for dependency in view.tables.values()
        ):
            self.catalog.enter_view(
                name, _build_sql_statement(view, self.catalog.name_of)
            )
        return dependencies_registered

    def attach(self, name: str, df: DataFrame) -> None:
        """Make an external DataFrame readable as ``name`` without copying its data."""
        self._attached[name] = df

    def substituting(self, name: str, df: DataFrame) -> "Warehouse":
        """Return a warehouse for reading the same tables in the session of ``df``, with ``name`` resolving to ``df``."""
        warehouse = Warehouse(df.sparkSession, self.root, is_listed=False)
        warehouse._attached = self._attached | {name: df}
        return warehouse

    def retire(self, name: str) -> None:
        """Archive a table and its streaming checkpoints under ``_retired``, freeing its name for a new table."""
        table = self.table(name)
        archive_dir = f"{self.root}/_retired/{name}"
        if table.files.exists(table.path):
            self.catalog.withdraw(name)
            table.files.make_folder(archive_dir)
            table.files.rename(
                table.path, f"{archive_dir}/{utc_now():%Y%m%d_%H%M%S_%f}"
            )

    def has(self, name: str) -> bool:
        """Return whether ``name`` is a table, view or attached DataFrame in this warehouse."""
        return name in self._attached or (
            bool(TABLE_NAME_PATTERN.fullmatch(name)) and self.table(name).exists()
        )

    def is_stored(self, name: str) -> bool:
        """Return whether ``name`` is a physical table in this warehouse, rather than a view or external data."""
        return (
            name not in self._attached
            and len(self.table(name).last_commit().columns) > 0
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table, view or attached DataFrame, falling back to the session catalog."""
        if name in self._attached:
            return self._attached[name]
        if view := self._definition(name):
            return self.sql(view)
        if self.has(name):
            return self.table(name).read()
        try:
            return self.spark.table(name)
        except AnalysisException as error:
            raise FileNotFoundError(
                f"'{name}' is neither in the warehouse nor in the catalog"
            ) from error

    def count(self, name: str | None) -> int | None:
        """Return the row count, or ``None`` if the table does not exist."""
        try:
            return self.read(name).count() if name else None
        except FileNotFoundError:
            return None

    def sql(self, sql: BoundSql) -> DataFrame:
        return self.spark.sql(_build_sql_statement(sql, self._expose))

    def create_view(self, name: str, sql: BoundSql) -> None:
        """Create or replace a view, storing only its definition, and register it in the catalog.

        A view over an attached DataFrame is session-scoped, so it becomes a temporary view under its unqualified name.
        """
        table = self.table(name)
        if table.exists() and not self._definition(name):
            raise WriteRefused(f"'{name}' holds rows and cannot be replaced by a view")
        df = self.sql(sql)
        if self._definition(name) != sql:
            Table(self.spark, table.path).define({_VIEW_PROPERTY: asdict(sql)})
        if not self.publish(name):
            df.createOrReplaceTempView(quoted(name.rpartition(".")[2]))

    def commit_history(self) -> DataFrame:
        """Return the commit history of all tables, one row per write."""
        table_names = filter(
            TABLE_NAME_PATTERN.fullmatch,
            FileSystem(self.spark, self.root).names(self.root),
        )
        return history_of(self.spark, map(self.table, table_names))

    def _definition(self, name: str) -> BoundSql | None:
        definition = self.table(name).last_commit().properties.get(_VIEW_PROPERTY)
        return definition and BoundSql(**definition)

    def _expose(self, name: str) -> str:
        """Register the current rows of ``name`` as a temporary view private to this warehouse, and return its name."""
        view_name = f"tierforge_{digest([self._id, name])}"
        self.read(name).createOrReplaceTempView(view_name)
        return view_name


def _build_sql_statement(sql: BoundSql, resolve_table: Callable[[str], str]) -> str:
    """Render table aliases and steps as CTEs. The query is nested because it may have its own WITH clause."""
    table_queries = {
        alias: f"SELECT * FROM {resolve_table(name)}"
        for alias, name in sql.tables.items()
    }
    ctes = [
        f"{quoted(name)} AS (\n{query}\n)"
        for name, query in {**table_queries, **sql.steps}.items()
    ]
    return (
        f"WITH {', '.join(ctes)} SELECT * FROM (\n{sql.query}\n)" if ctes else sql.query
    )
