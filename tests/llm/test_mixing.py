import math
from collections import Counter

import pytest

from tests.llm.corpus import documents, random_text, split_into_words
from tests.support import assert_rows, create_df
from tierforge.llm.mixing import plan_mix, assign_cyclic_weights

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"
SOURCES = ["hot"] * 12 + ["Z", "a", "a", "é", None, None, "b", "b", "b"]
ROWS = [
    (doc_id, random_text(doc_id, 5 + doc_id % 40), SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(150)
]
ROWS += [
    (200, None, "a"),
    (201, " \n", "blank"),
    (None, "no id here", "hot"),
    (202, random_text("long", 20_000), "hot"),
]


def compute_expected_targets(sizes: Counter, weights: dict) -> dict:
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (budget - sum(targets.values())) / sum(uncapped_weights.values())
        capped_targets = {
            source: 2 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        targets |= capped_targets


def test_each_source_meets_capped_target_exactly_regardless_of_partitioning(
    spark, many_partitions
):
    docs_df = documents(spark, ROWS, SCHEMA)
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_into_words(text))
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    expected_weights = dict(
        zip(
            ["Z", "a", "b", "blank", "hot", "é", None],
            [5, 2, 1, 5, 2, 1, 5],
            strict=True,
        )
    )
    assert_rows(weights_df, expected_weights.items())

    mix = plan_mix(docs_df, weights_df, 1.5, 2)
    report = mix.report().collect()
    targets = compute_expected_targets(sizes, expected_weights)
    assert len(report) == len(ROWS)
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    for source, target in {row.source: row.target for row in report}.items():
        source_rows = [row for row in report if row.source == source]
        assert sum(row.taken for row in source_rows) == math.floor(target)
        assert all(
            row.taken <= 2 * row.size and row.source_size == sizes[source]
            for row in source_rows
        )
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1

    output_word_counts = Counter()
    for row in mix.documents().collect():
        output_word_counts[row.doc_id] += len(split_into_words(row.text))
        assert next(
            text for doc_id, text, _ in ROWS if doc_id == row.doc_id
        ).startswith(row.text)
    assert output_word_counts == {row.doc_id: row.taken for row in report if row.taken}
    assert mix.documents().dtypes == docs_df.dtypes
    assert_rows(plan_mix(docs_df.coalesce(1), weights_df, 1.5, 2).report(), report)


def test_truncates_duplicate_rows_equally_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark, [(1, "a b c d", "s")] * 4 + [(2, "e f g h", "unweighted")], SCHEMA
    )
    mix = plan_mix(
        docs_df, create_df(spark, WEIGHTS, [("s", 1.0), ("absent", 9.0)]), 0.5, 1
    )
    assert_rows(mix.documents().select("doc_id", "text"), [(1, "a b")] * 4)


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [], SCHEMA)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), 1.5, 2)
    assert mix.report().count() == mix.documents().count() == 0
