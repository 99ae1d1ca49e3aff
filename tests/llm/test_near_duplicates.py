import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, replace_words, random_text, split_into_words
from tests.support import assert_rows
from tierforge import ConfigError
from tierforge.llm import near_duplicates
from tierforge.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tierforge.llm.sketches import (
    SimilarityRule,
    count_pairwise_overlaps,
    count_union_samples,
)
from tierforge.llm.words import Ragged, sizes_to_offsets


def shingle_set(text: str | None) -> set:
    words = [word.encode().lower() for word in split_into_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_brute_force(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def build_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    passage = random_text("passage", 80)
    long_text = random_text("long", 30_000)
    chain = [
        replace_words(random_text("chain", 300), range(0, 12 * n_edits, 12))
        for n_edits in range(0, 25, 4)
    ]
    borderline = [
        replace_words(
            random_text("group", 70), rng.sample(range(70), rng.randint(1, 4)), i
        )
        for i in range(40)
    ]
    boilerplate = [
        f"{passage} {random_text(seed, rng.choice([8, 12, 15, 18, 24, 60]))}"
        for seed in range(40)
    ]
    at_threshold = [" ".join(f"e{i}" for i in range(length)) for length in (7, 8)]
    below_threshold = [
        " ".join(f"f{i}" for i in range(length)) for length in (303, 404)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
        replace_words(long_text, [9, 29_999]),
    ]
    texts = (
        chain
        + borderline
        + boilerplate
        + at_threshold
        + below_threshold
        + edge_cases
        + [random_text("copy", 50)] * 30
    )
    rng.shuffle(texts)
    shared_id_rows = [
        (-1, random_text("a", 40)),
        (-2, random_text("b", 40)),
        (900, random_text("a", 40)),
        (900, random_text("b", 40)),
    ]
    return [
        *enumerate(texts),
        *shared_id_rows,
        (None, random_text("copy", 50)),
        (901, "twice"),
        (901, "twice"),
    ]


def test_clusters_match_brute_force(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    rows = build_edge_case_corpus()
    assert_rows(
        cluster_near_duplicates(documents(spark, rows)), cluster_brute_force(rows)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = random_text(1, 200)
    docs_df = documents(
        spark,
        [
            (3, text),
            *[(2, replace_words(text, [50]))] * 2,
            (4, None),
            (5, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "node"),
        [(2, "node"), (4, "node"), (5, "node"), (None, "node")],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows(cluster_near_duplicates(documents(spark, [])), [])


def test_rejects_sketch_size_too_small_for_threshold(spark):
    with pytest.raises(ConfigError, match="large enough"):
        cluster_near_duplicates(documents(spark, []), SimilarityRule(sketch_size=4))


def test_overlap_and_union_sample_counts_match_set_operations():
    rng = random.Random(2)
    sets = [sorted(rng.sample(range(20), rng.randint(1, 8))) for _ in range(12)]
    sketches = Ragged(
        np.concatenate(sets).astype(np.uint64),
        sizes_to_offsets(np.array(list(map(len, sets)))),
    )
    left, right = np.triu_indices(len(sets), 1)
    pairs = [
        ({*sets[a]} & {*sets[b]}, sorted({*sets[a], *sets[b]})[:8])
        for a, b in zip(left, right, strict=True)
    ]

    assert count_pairwise_overlaps(sketches)[left, right].tolist() == [
        len(overlap) for overlap, _ in pairs
    ]
    n_shared, n_sampled = count_union_samples(sketches, left, right, 8)
    assert [*zip(n_shared, n_sampled, strict=True)] == [
        (len(overlap & {*bottom_k}), len(bottom_k)) for overlap, bottom_k in pairs
    ]
