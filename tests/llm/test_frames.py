import random

import pytest

from tests.support import assert_rows, final_plan, create_df
from tierforge.llm import frames
from tierforge.llm.components import connected_components
from tierforge.tables.scratch import scratch_tables


def test_running_totals_continue_across_range_partitions(spark, many_partitions):
    df = spark.range(200).selectExpr("id", "id % 7 AS amount")
    totals_df = frames.add_running_totals(df, ["id"], before="amount").select(
        "id", "before"
    )
    assert_rows(
        totals_df,
        [
            (row_id, sum(prev_id % 7 for prev_id in range(row_id)))
            for row_id in range(200)
        ],
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, many_partitions, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    names_df = create_df(spark, "id long, name string", [(1, "x" * 200)])
    joined_df = spark.range(5).join(frames.broadcast_if_small(names_df), "id")
    assert ("BroadcastHashJoin" in final_plan(joined_df, capsys)) == is_broadcast


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, many_partitions
):
    chain = random.Random(1).sample(range(64), 64)
    save_calls = []
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(100, 200)
    ]
    with scratch_tables(spark) as save:
        edges_df = create_df(spark, "node long, parent long", edges)
        components_df = connected_components(
            edges_df, lambda df: save_calls.append(1) or save(df)
        )
        assert_rows(
            components_df,
            [(node, 0) for node in range(1, 64)]
            + [(node, 100) for node in [*range(101, 200), 500]],
        )
    assert len(save_calls) <= 16
