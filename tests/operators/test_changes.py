from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.operators.feeds import (
    DAYS,
    SCHEMA,
    SPEC,
    colour_versions,
    current,
    random_feed,
    versions,
)
from tests.support import assert_rows, create_df
from tierforge import ChangeSpec
from tierforge.monitoring.commits import extract_commit_counts, upsert_metrics
from tierforge.operators.changes import get_current_rows
from tierforge.operators.history import build_version_history
from tierforge.operators.joins import join_as_of
from tierforge.operators.merge import filter_visible_rows
from tierforge.operators.timelines import classify_arrivals, get_rows_as_of
from tierforge.streaming.capture import extend_history, upsert_changes

TRACKED_SPEC = replace(SPEC, tracked_columns=("colour",))


def test_current_rows(spark):
    feed = random_feed(1)
    assert_rows(get_current_rows(create_df(spark, SCHEMA, feed), SPEC), current(feed))


@pytest.mark.parametrize(
    ("spec", "expected"),
    [(SPEC, versions), (TRACKED_SPEC, colour_versions)],
    ids=["all", "tracked"],
)
def test_version_history(spark, any_size, spec, expected):
    feed = random_feed(2)
    assert_rows(
        filter_visible_rows(
            build_version_history(create_df(spark, SCHEMA, feed), spec)
        ),
        expected(feed),
    )


@pytest.mark.parametrize(
    ("apply", "spec", "expected"),
    [
        (upsert_changes, SPEC, current),
        (extend_history, SPEC, versions),
        (extend_history, TRACKED_SPEC, colour_versions),
    ],
    ids=["upsert", "history", "tracked"],
)
def test_incremental_batches_match_full_load_and_replay_is_idempotent(
    spark, table, any_size, apply, spec, expected
):
    feed = random_feed(3)
    for run in (0, 1, 2, 1):
        apply(
            table,
            spec,
            create_df(spark, SCHEMA, [change for change in feed if change.run == run]),
        )

    assert_rows(table.read(), expected(feed))
    assert not any(table.last_commit().metrics.values())


def test_new_changes_do_not_rewrite_old_closed_versions(spark, table, as_if_large):
    spec = ChangeSpec(("key",), ("at",))
    event_times = [*range(0, 400, 2), 391, 500]
    for batch in (event_times[:100], event_times[100:200], event_times[200:]):
        extend_history(
            table, spec, create_df(spark, "key int, at int", [(1, ts) for ts in batch])
        )

    start_times = sorted(event_times)
    assert_rows(
        table.read(),
        [
            (1, ts, ts, end)
            for ts, end in zip(start_times, [*start_times[1:], None], strict=True)
        ],
    )
    assert +table.metrics_since(2) == {
        "numTargetRowsInserted": 2,
        "numTargetRowsUpdated": 2,
    }


def test_extends_long_run_of_untracked_changes_without_rereading_its_start(
    spark, table, as_if_large
):
    spec = ChangeSpec(("key",), ("at",), tracked_columns=("colour",))
    red_changes = [(1, ts, "red") for ts in range(0, 400, 2)]
    for batch in (
        red_changes[:100],
        red_changes[100:],
        [(1, 391, "blue"), (1, 500, "red")],
    ):
        extend_history(
            table, spec, create_df(spark, "key int, at int, colour string", batch)
        )

    versions_df = table.read().select(
        "colour", "__start_at", "__end_at", "__change_count"
    )
    assert_rows(
        versions_df,
        [("red", 0, 391, 196), ("blue", 391, 392, 1), ("red", 392, None, 5)],
    )


def test_upsert_without_tie_breakers_is_independent_of_arrival_order(spark, warehouse):
    tied_rows = [(1, 5, None, "x"), (1, 5, "x", None)]
    for table_name, ordered_rows in (
        ("forward", tied_rows),
        ("backward", tied_rows[::-1]),
    ):
        for row in ordered_rows:
            changes_df = create_df(spark, "key int, at int, a string, b string", [row])
            upsert_changes(
                warehouse.table(table_name), ChangeSpec(("key",), ("at",)), changes_df
            )

    assert warehouse.read("forward").collect() == warehouse.read("backward").collect()


def test_change_differing_only_in_ingestion_time_creates_no_new_version(spark, table):
    for ingestion_time in (1, 2):
        changes_df = create_df(
            spark, "key int, at int, _ingestion_time int", [(1, 5, ingestion_time)]
        )
        extend_history(table, ChangeSpec(("key",), ("at",)), changes_df)
    assert_rows(table.read(), [(1, 5, 1, 5, None)])


def test_upsert_metrics_match_commit_metrics(spark, table):
    changes_df = create_df(spark, SCHEMA, random_feed(4))
    for run in range(3):
        upsert_changes(table, SPEC, changes_df.filter(F.col("run") == run))
    count_columns = ("rows_inserted", "rows_updated", "rows_deleted")

    metrics_df = upsert_metrics(changes_df, SPEC, "run")

    commit_counts_df = extract_commit_counts(table.history()).select(
        F.col("commit_version") - 1, *count_columns
    )
    assert_rows(metrics_df.select("run", *count_columns), commit_counts_df.collect())
    assert_rows(
        metrics_df.filter("run = 2").select("silver_count"), [(table.read().count(),)]
    )


def test_rows_as_of(spark):
    feed = random_feed(5)
    as_of_times = [DAYS[7], DAYS[0], DAYS[3]]
    expected = [
        (*row, ts)
        for ts in as_of_times
        for row in current([c for c in feed if c.at and c.at <= ts])
    ]
    assert_rows(
        get_rows_as_of(create_df(spark, SCHEMA, feed), SPEC, as_of_times), expected
    )


def test_classify_arrivals(spark, any_size):
    feed = random_feed(6)

    def get_expected_arrival(change):
        if None in (change.key, change.at):
            return "rejected"
        prior_ranks = [
            c.rank for c in feed if c.key == change.key and c.at and c.run < change.run
        ]
        if not prior_ranks or change.rank > max(prior_ranks):
            return "fresh"
        return "resent" if change.rank == max(prior_ranks) else "late"

    changes_df = create_df(spark, SCHEMA, feed).withColumn(
        "landed_at", F.timestamp_seconds("run")
    )
    classified_df = classify_arrivals(changes_df, SPEC, "landed_at").select(
        "id", "arrival"
    )
    assert_rows(
        classified_df,
        [(change.id, get_expected_arrival(change)) for change in set(feed)],
    )


def test_as_of_join_matches_version_valid_at_fact_time(spark, any_size):
    feed = random_feed(7)
    facts = [(key, ts) for key in (None, 0, 0, 1, 2, 99) for ts in (None, *DAYS)]

    def get_version_as_of(key, ts):
        return next(
            iter(
                current(
                    [c for c in feed if ts and c.key == key and c.at and c.at <= ts]
                )
            ),
            None,
        )

    joined_df = join_as_of(
        create_df(spark, "key int, sold timestamp_ntz", facts),
        create_df(spark, SCHEMA, feed),
        SPEC,
        "sold",
    )
    assert_rows(joined_df, [(*fact, get_version_as_of(*fact)) for fact in facts])
