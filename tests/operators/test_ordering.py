import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, final_plan, create_df
from tierforge.operators.cuts import SLICE, Cuts
from tierforge.operators.ordering import (
    NEXT_POSITION,
    OrderedGroups,
    last_non_null,
    get_latest_per_key,
    next_value,
    previous_value,
    running_max,
    running_sum,
)
from tierforge.session import MIN_SLICE_ROWS


def make_skewed_df(spark, num_rows: int):
    """Create a DataFrame in which a third of the rows share one hot key."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS position"
    )


def test_scans_match_python_reference(spark, any_size):
    rng = random.Random(1)
    group_sizes = {None: 30, "hot": 80, "pair": 2, "single": 1}
    groups = {
        key: [rng.choice([None, None, rng.randrange(50)]) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, index or None, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    rng.shuffle(rows)
    value = F.col("value")

    ordered = OrderedGroups.of(
        create_df(spark, "`a.key` string, position int, value int", rows),
        ["a.key"],
        ["position"],
    )
    scanned = ordered.scan(
        before=previous_value(F.struct(value)),
        after=next_value(F.struct(value)),
        known=last_non_null(value),
        highest=running_max(value),
        total=running_sum(value),
    ).scan(known_total=running_sum(F.zeroifnull("known")))

    expected = []
    for key, values in groups.items():
        forward_filled_sum = 0
        for index, current_value in enumerate(values):
            non_nulls = [value for value in values[: index + 1] if value is not None]
            forward_filled_sum += non_nulls[-1] if non_nulls else 0
            lag_and_lead = (
                values[index - 1 : index] or None,
                values[index + 1 : index + 2] or None,
            )
            running_aggs = (
                (non_nulls[-1], max(non_nulls), sum(non_nulls))
                if non_nulls
                else (None, None, None)
            )
            expected.append(
                (
                    key,
                    index or None,
                    current_value,
                    *lag_and_lead,
                    *running_aggs,
                    forward_filled_sum,
                )
            )
    assert_rows(scanned.rows, expected)


def test_hot_key_slice_size_is_bounded(spark, configure):
    configure({MIN_SLICE_ROWS.key: 100})
    groups = OrderedGroups.of(make_skewed_df(spark, 48_000), ["key"], ["position"])
    max_slice_rows = (
        groups.sliced.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 48_000 / 8


def test_small_groups_are_not_split(spark, configure):
    configure({MIN_SLICE_ROWS.key: 100})
    assert (
        Cuts.find(
            spark.range(20_000).selectExpr("id DIV 5 AS key", "id"), ["key"], ["id"]
        )
        is None
    )


@pytest.mark.parametrize(
    "position",
    [
        "timestamp_micros(1711845000000001 + id * 60000001)",
        "CAST(id AS decimal(20,0)) + 10000000000000000000",
        "CASE id WHEN 0 THEN double('NaN') WHEN 1 THEN double('-Infinity') ELSE id / 7 END",
        "concat('\"é\\n', id)",
        "CAST(concat(X'FF', CAST(string(id) AS binary)) AS string)",
    ],
    ids=["timestamp", "decimal", "double", "text", "invalid text"],
)
def test_next_position_matches_lead_across_data_types(spark, as_if_large, position):
    df = spark.range(60).selectExpr("0 AS key", f"{position} AS position")
    result_df = OrderedGroups.one_per_position(df, ["key"], ["position"], []).rows
    expected_df = df.selectExpr(
        "position", "lead(position) OVER (PARTITION BY key ORDER BY position)"
    )
    assert result_df.count() == 60
    assert (
        result_df.select("position", f"{NEXT_POSITION}.position")
        .exceptAll(expected_df)
        .isEmpty()
    )


def test_heavily_duplicated_position_is_partially_deduplicated_before_shuffle(
    spark, configure, capsys
):
    configure({MIN_SLICE_ROWS.key: 100})
    df = spark.range(9_000, numPartitions=4).selectExpr(
        "0 AS key", "least(id, 2) AS position", "id AS delivery"
    )

    result_df = OrderedGroups.one_per_position(
        df, ["key"], ["position"], [F.col("delivery")]
    ).rows

    assert_rows(result_df, [(0, 0, 0, (1,)), (0, 1, 1, (2,)), (0, 2, 8_999, None)])
    assert "Partial" in final_plan(result_df, capsys)


def test_next_position_for_hot_key_uses_single_shuffle(spark, configure, capsys):
    configure({MIN_SLICE_ROWS.key: 100})
    groups = OrderedGroups.one_per_position(
        make_skewed_df(spark, 9_000), ["key"], ["position"], []
    )
    assert groups.has_cuts
    assert final_plan(groups.rows, capsys).count("Exchange") == 1


def test_latest_per_key_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "key int, a int, b int",
        [(1, a, b) for a, b in itertools.product([None, -1], [-5, None])],
    )
    assert_rows(get_latest_per_key(df, ["key"], ["a", "b"]), [(1, -1, -5)])


def test_latest_per_key_deduplicates_each_partition_before_shuffle(spark, capsys):
    plan = final_plan(
        get_latest_per_key(make_skewed_df(spark, 100), ["key"], ["position"]), capsys
    )
    assert plan.index("Exchange") < plan.index("Partial")
