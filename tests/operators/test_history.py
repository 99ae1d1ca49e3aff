import re

import pytest

from tests.support import assert_rows, create_df
from tierforge import ChangeSpec
from tierforge.operators.history import revise_history, build_version_history
from tierforge.operators.merge import drop_deleted_rows, filter_visible_rows
from tierforge.streaming.capture import extend_history
from tierforge.tables.scratch import materialize

SPEC = ChangeSpec(("key",), ("at",))


def count_shuffled_rows(df, capsys):
    """Return the total rows written by shuffle stages. The DataFrame must already have been collected."""
    df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)",
        capsys.readouterr().out,
    )
    return sum(map(float, counts))


@pytest.mark.parametrize(
    "key", ["id", "id * 0 + 7"], ids=["other keys", "the same key's past"]
)
def test_unaffected_versions_are_not_shuffled_when_broadcast_is_disabled(
    spark, configure, capsys, key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    initial_df = spark.range(20_000).selectExpr(f"{key} AS key", "2 * id AS at")
    changes_df = materialize(
        spark.range(100).selectExpr("7 * id AS key", "39991L AS at")
    )
    revised_df = drop_deleted_rows(
        revise_history(
            materialize(build_version_history(initial_df, SPEC)), changes_df, SPEC
        )
    )

    assert_rows(
        revised_df, build_version_history(initial_df.union(changes_df), SPEC).collect()
    )
    assert 0 < count_shuffled_rows(revised_df, capsys) < 4_000


def test_saturated_key_filter_produces_same_history(spark, table, monkeypatch):
    monkeypatch.setattr("tierforge.operators.key_filter.MAX_SLOTS", 1)
    initial_df = create_df(
        spark,
        "key int, at int",
        [(key, ts) for key in range(300) for ts in (10, 20, 30)],
    )
    changes_df = create_df(
        spark, "key int, at int", [(key, 25 if key else 5) for key in range(200)]
    )
    for batch_df in (initial_df, changes_df):
        extend_history(table, SPEC, batch_df)

    assert_rows(
        table.read(hidden=True),
        build_version_history(initial_df.union(changes_df), SPEC).collect(),
    )
    assert +table.metrics_since(1) == {
        "numTargetRowsInserted": 200,
        "numTargetRowsUpdated": 199,
    }


@pytest.mark.parametrize(
    ("stored_key", "new_key"),
    [
        ("7L", "7"),
        ("0D", "double('-0.0')"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
    ids=["narrower type", "signed zero", "collation"],
)
def test_change_closes_version_of_equal_key_with_different_representation(
    spark, stored_key, new_key
):
    stored_df = materialize(
        build_version_history(spark.sql(f"SELECT {stored_key} AS key, 1 AS at"), SPEC)
    )
    revised_df = revise_history(
        stored_df, spark.sql(f"SELECT {new_key} AS key, 2 AS at"), SPEC
    )
    assert_rows(
        filter_visible_rows(revised_df).select("__start_at", "__end_at"),
        [(1, 2), (2, None)],
    )
