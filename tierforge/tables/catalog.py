"""Register a warehouse's tables and views in the Spark catalog so that any session can query them by name."""

import threading

from pyspark.sql import SparkSession

from tierforge.errors import WriteRefused
from tierforge.filesystem import FileSystem
from tierforge.functions.basic import quoted
from tierforge.operators.merge import INTERNAL_COLUMNS, HIDDEN
from tierforge.tables.table import Table


class Catalog:
    """Registers external Parquet tables and permanent views. Never modifies entries this warehouse does not own."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self._spark = spark
        self._root = root
        self._namespace = namespace
        self._entered: dict[str, tuple] = {}
        self._lock = threading.RLock()

    def name_of(self, name: str) -> str:
        """Return the quoted catalog identifier for ``name``.

        Spark's built-in catalog has a single schema level, so ``lake.sales.orders`` becomes ``lake_sales.orders``.
        """
        *qualifiers, table_name = name.replace("-", "_").split(".")
        return f"{quoted('_'.join(filter(None, [self._namespace, *qualifiers])) or 'default')}.{quoted(table_name)}"

    def has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.name_of(name))

    def has_entered(self, name: str) -> bool:
        return name in self._entered

    def enter_table(self, name: str, table: Table) -> None:
        """Register ``name`` at the table's current location.

        A table with a ``HIDDEN`` column is registered as ``<name>__stored``, with ``name`` as a view of its visible rows.
        """
        with self._lock:
            commit = table.last_commit()
            schema = commit.columns
            location = _literal(table.files.qualify(table.location(commit)))
            physical_name = f"{name}__stored" if HIDDEN in schema.names else name
            layout = (commit.schema, commit.partition_by)
            identifier = self.name_of(physical_name)
            if self._entered.get(physical_name) == layout and not commit.partition_by:
                self._spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
                return
            partition_columns = ", ".join(map(quoted, commit.partition_by))
            layout_clause = (
                f"PARTITIONED BY ({partition_columns})"
                if partition_columns
                else "OPTIONS (recursiveFileLookup true)"
            )
            self._create(
                "TABLE",
                physical_name,
                f"({schema.toDDL()}) USING parquet {layout_clause} LOCATION {location}",
            )
            if partition_columns:
                self._spark.catalog.recoverPartitions(identifier)
            self._entered[physical_name] = layout
            if physical_name != name:
                visible_columns = ", ".join(
                    quoted(col_name)
                    for col_name in schema.names
                    if col_name not in INTERNAL_COLUMNS
                )
                self.enter_view(
                    name,
                    f"SELECT {visible_columns} FROM {identifier} WHERE NOT {HIDDEN}",
                )

    def enter_view(self, name: str, query: str) -> None:
        # Spark rejects a permanent view if a column ever had an auto-generated alias, unless it is wrapped in a new expression.
        select_list = ", ".join(
            f"coalesce({col_name}) AS {col_name}"
            for col_name in map(quoted, self._spark.sql(query).columns)
        )
        with self._lock:
            self._create(
                "VIEW",
                name,
                tail=f"WITH SCHEMA EVOLUTION AS SELECT {select_list} FROM (\n{query}\n)",
            )
            self._entered[name] = (query,)

    def withdraw(self, name: str) -> None:
        """Drop ``name`` from the catalog. The tables are external, so no data files are deleted."""
        with self._lock:
            for entry_name in (name, f"{name}__stored"):
                if object_type := self._kind_of_own(entry_name):
                    self._spark.sql(f"DROP {object_type} {self.name_of(entry_name)}")
                self._entered.pop(entry_name, None)

    def _create(
        self, object_type: str, name: str, head: str = "", tail: str = ""
    ) -> None:
        identifier = self.name_of(name)
        existing_type = self._kind_of_own(name)
        if not existing_type:
            schema_name = identifier.partition(".")[0]
            schema_location = (
                f"{self._qualified_root()}/_schemas/{schema_name.strip('`')}"
            )
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {_literal(schema_location)}"
            )
        elif "TABLE" in (object_type, existing_type):
            self._spark.sql(f"DROP {existing_type} {identifier}")
        create_clause = (
            "CREATE OR REPLACE VIEW" if object_type == "VIEW" else "CREATE TABLE"
        )
        self._spark.sql(
            f"{create_clause} {identifier} {head} COMMENT {_literal(self._mark(name))} {tail}"
        )

    def _kind_of_own(self, name: str) -> str | None:
        if not self.has(name):
            return None
        entry = self._spark.catalog.getTable(self.name_of(name))
        if entry.description != self._mark(name) or entry.tableType == "MANAGED":
            raise WriteRefused(
                f"{self.name_of(name)} is in the catalog but is not this warehouse's; use a namespace"
            )
        return "VIEW" if entry.tableType == "VIEW" else "TABLE"

    def _mark(self, name: str) -> str:
        return f"tierforge: {self._qualified_root()}/{name}"

    def _qualified_root(self) -> str:
        return FileSystem(self._spark, self._root).qualify(self._root)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
