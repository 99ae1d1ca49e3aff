"""Test helpers for creating small DataFrames and files, and for order-insensitive row comparison."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierforge.session import create_local_dataframe


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def write_parquet(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_lines(path: Path, *lines: str, end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def list_relative_files(directory: Path) -> list[str]:
    files = (
        path
        for path in directory.rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )
    return sorted(str(path.relative_to(directory)) for path in files)


def final_plan(df: DataFrame, capsys) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(actual.collect(), expected)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    assert {
        "surplus": actual_counts - expected_counts,
        "missing": expected_counts - actual_counts,
    } == {"surplus": {}, "missing": {}}


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert_same_rows(
        actual.to_pylist(), expected.select(actual.column_names).to_pylist()
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file or directory in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )
