import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, final_plan, create_df
from tierforge import ConfigError
from tierforge.operators.joins import JoinSide, join_sides
from tierforge.operators.lookups import (
    prepare_lookup_for_join,
    join_lookup,
    flag_matches,
    semi_join,
    anti_join,
)


@pytest.fixture
def hot_join(spark, configure):
    """Return a DataFrame with a third of its rows on one key, plus per-key counts. Scale Spark's AQE defaults to fit."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    ids_df = spark.range(30_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) AS text"
    )
    return skewed_df, skewed_df.groupBy("key").count()


def test_null_keys_never_match_and_duplicate_lookup_rows_match_once(spark):
    df = create_df(spark, "`a.b` int, c string", [(1, "x"), (1, None), (2, "x")])
    lookup_df = create_df(spark, "`a.b` int, c string", [(1, "x"), (1, "x"), (1, None)])

    assert_rows(
        flag_matches(df, lookup_df, "found"),
        [(1, "x", True), (1, None, False), (2, "x", False)],
    )
    assert_rows(semi_join(df, lookup_df), [(1, "x")])
    assert_rows(anti_join(df, lookup_df), [(1, None), (2, "x")])


def test_skew_join_optimization_applies_between_aggregations(hot_join, capsys):
    skewed_df, counts_df = hot_join

    def get_aggregated_plan(joined_df):
        return final_plan(joined_df.groupBy("key", "count").agg(F.max("text")), capsys)

    assert "skew=true" in get_aggregated_plan(
        join_lookup(skewed_df, counts_df, ["key"])
    )
    assert "skew=true" not in get_aggregated_plan(
        skewed_df.join(counts_df, "key", "left")
    )


def test_skew_join_optimization_applies_with_sql_join_condition(hot_join, capsys):
    skewed_df, counts_df = hot_join
    joined_df = join_sides(
        [
            JoinSide(skewed_df, "r"),
            JoinSide(prepare_lookup_for_join(counts_df), "t", "r.key = t.key"),
        ],
        "left",
    )
    assert "skew=true" in final_plan(joined_df, capsys)


def test_duplicate_column_name_is_prefixed_with_alias(spark):
    df = create_df(spark, "id int", [(1,)])
    assert join_sides(
        [JoinSide(df, "a"), JoinSide(df, "b", "a.id = b.id")]
    ).columns == ["id", "b_id"]


def test_rejects_join_side_without_condition(spark):
    with pytest.raises(ConfigError, match="'b' is joined without a condition"):
        join_sides([JoinSide(spark.range(1), "a"), JoinSide(spark.range(1), "b")])
