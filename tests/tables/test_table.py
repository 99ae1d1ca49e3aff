import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import assert_rows, create_df
from tierforge import WriteRefused
from tierforge.operators.merge import delete
from tierforge.tables.scratch import materialize
from tierforge.tables.writes import delete_where


def make_numbers_df(spark, *values):
    return create_df(spark, "n int", [(value,) for value in values])


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_matches_columns_by_name_and_evolves_schema_without_rewriting_files(
    spark, table
):
    table.append(create_df(spark, "a int, b string", [(1, None)]))
    initial_files = set(table.read().inputFiles())
    table.append(create_df(spark, "c date, A int", [(None, 2)]))
    table.add_column("d", LongType())
    table.add_column("D", LongType())

    assert table.read().dtypes == [
        ("a", "int"),
        ("b", "string"),
        ("c", "date"),
        ("d", "bigint"),
    ]
    assert_rows(table.read(), [(1, None, None, None), (2, None, None, None)])
    assert initial_files < set(table.read().inputFiles())


def test_append_rejects_column_type_change(spark, table):
    table.append(make_numbers_df(spark, 1))
    with pytest.raises(WriteRefused, match="stored as int, not string"):
        table.append(create_df(spark, "n string", [("x",)]))


def test_overwrite_can_read_from_target_and_preserves_reader_snapshots(spark, table):
    table.append(make_numbers_df(spark, 1, 2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("string(sum(n)) AS total"))

    assert_rows(table.read(), [("3",)])
    assert_rows(snapshot_df, [(1,), (2,)])


def test_partitioned_overwrite_preserves_nulls_and_column_order_and_drops_stale_partitions(
    spark, table
):
    for rows in ([(1, "old")], [(2, "a"), (None, "b")]):
        table.overwrite(
            create_df(spark, "year int, name string", rows), partition_by=["year"]
        )

    assert_rows(table.read(), [(2, "a"), (None, "b")])
    assert all("year=" in path for path in table.read().inputFiles())
    with pytest.raises(WriteRefused):
        table.append(table.read())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(1))
    with pytest.raises(Exception, match="midway"):
        table.append(
            spark.range(100, numPartitions=4).filter(
                "id < 99 OR raise_error('midway') IS NULL"
            )
        )

    assert_rows(table.read(), [(0,)])
    assert table.last_commit().number == 1


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    table.append(
        spark.range(1_000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    )

    assert_rows(table.read(), [(i,) for i in range(1_000)])
    assert table.last_commit().metrics == {"numOutputRows": 1_000}


def test_current_snapshot_is_stored_in_single_plain_parquet_directory(spark, table):
    table.append(make_numbers_df(spark, 1, 2))
    delete_where(table, F.col("n") == 1)
    table.append(make_numbers_df(spark, 3))

    assert sorted(
        pq.read_table(table.location(table.last_commit()))["n"].to_pylist()
    ) == [2, 3]
    (superseded_dir,) = table.superseded_folders()
    assert not any(superseded_dir in path for path in table.read().inputFiles())


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    (path,) = materialize(make_numbers_df(spark, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_commit_history_scans_one_log_row_per_commit(spark, warehouse):
    assert warehouse.commit_history().count() == 0
    tables = {name: warehouse.table(name) for name in ("lake.first", "second")}
    tables["lake.first"].append(spark.range(2))
    tables["lake.first"].append(spark.range(3))
    tables["lake.first"].overwrite(spark.range(4))
    tables["second"].append(spark.range(5))

    history_df = warehouse.commit_history()
    assert len(history_df.inputFiles()) == 4
    assert {
        (*row[:2], row[2].isoformat(), row[3], row[4]["numOutputRows"])
        for row in history_df.collect()
    } == {
        (
            name,
            commit.number,
            commit.committed_at,
            commit.operation,
            str(commit.metrics["numOutputRows"]),
        )
        for name, table in tables.items()
        for commit in table.commits()
    }


def test_history_includes_commits_that_predate_the_log(spark, table, monkeypatch):
    with monkeypatch.context() as patch:
        original_write = table.files.write_text
        patch.setattr(
            table.files,
            "write_text",
            lambda path, text: "/_log/" in path or original_write(path, text),
        )
        table.append(spark.range(2))
    table.append(spark.range(3))
    assert_rows(
        table.history().select("commit_version", "operation_metrics.numOutputRows"),
        [(1, "2"), (2, "3")],
    )
    assert table.read().count() == 5
