import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df
from tierforge.operators import graph
from tierforge.operators.joins import JoinSide, parse_equi_join_keys, join_sides
from tierforge.session import MIN_SLICE_ROWS


def partition_skew_ratio(df) -> float:
    """Return the largest partition's row count divided by the mean across all shuffle partitions."""
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / (
        sum(counts) / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def test_hot_key_join_output_is_balanced_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(4_000).selectExpr("id", "IF(id < 2000, -1, id) AS key")
    joined_df = join_sides([JoinSide(df, "a"), JoinSide(df, "b", "a.key = b.key")])
    assert joined_df.count() == 2_000 * 2_000 + 2_000
    assert partition_skew_ratio(joined_df) < 2


def test_transitive_closure_balances_hub_paths_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, MIN_SLICE_ROWS.key: 100})
    join_results = []
    original_join = graph.join_many_to_many
    monkeypatch.setattr(
        graph,
        "join_many_to_many",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    edges_df = spark.range(1, 201).selectExpr("stack(2, id, 0L, 0L, -id) AS (a, b)")
    assert graph.transitive_closure(edges_df, "a", "b").count() == 400 + 200 * 200
    assert partition_skew_ratio(join_results[0]) < 2


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_skew_handling_preserves_join_results(spark, as_if_large, how):
    left_df = create_df(
        spark,
        "key int, n int",
        [(key, n) for key in (1, 2, None) for n in range(12)] + [(1, 0)],
    )
    right_df = create_df(
        spark, "key int, n int", [(key, n) for key in (1, 3, None) for n in range(9)]
    )
    condition = "b.key = a.key AND a.n < b.n"
    expected = (
        left_df.alias("a").join(right_df.alias("b"), F.expr(condition), how).collect()
    )
    assert_rows(
        join_sides([JoinSide(left_df, "a"), JoinSide(right_df, "b", condition)], how),
        expected,
    )


def test_equi_join_keys_come_only_from_equality_conjuncts():
    assert parse_equi_join_keys("b.x = a.`/y` and a.z > b.z AND a.u = c.u", "b") == [
        ("a.`/y`", "b.x")
    ]
    assert parse_equi_join_keys("a.x = b.x AND a.y = b.y OR a.z = b.z", "b") == []
