import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, replace_words, random_text
from tests.support import assert_rows, create_df
from tierforge.llm import decontamination
from tierforge.llm.decontamination import drop_contaminated, find_leaks
from tierforge.llm.simhash import HammingIndex, compute_window_fingerprints

ITEMS = {
    length: random_text(("item", length), length) for length in (5, 9, 14, 26, 60, 400)
}
SCHEMA = "item_id long, text string"


def random_hashes(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("sizes", [(1, 8, 255), (30, 700)])
def test_fingerprints_match_bitwise_majority_of_each_window(sizes):
    word_hashes = random_hashes(5_000)
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    for size, fingerprints in compute_window_fingerprints(word_hashes, sizes).items():
        assert len(fingerprints) == len(word_hashes) - size + 1
        for start in (0, 1, 4_095, 4_096, len(fingerprints) - 1):
            assert (
                fingerprints[start]
                == np.packbits(2 * bits[start : start + size].sum(axis=0) > size).view(
                    np.uint64
                )[0]
            )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    fingerprints = random_hashes(300)
    rng = np.random.default_rng(0)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 15, replace=False))
        for i in range(3_000)
    ]
    queries = np.repeat(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    matches = {
        pair
        for hits in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*hits, strict=True)
    }
    assert matches == set(
        zip(
            *np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius),
            strict=True,
        )
    )


def test_detects_leaks_of_any_length_and_position_and_keeps_clean_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 300)
    edge_case_items = [
        (26, ITEMS[26]),
        (1, None),
        (2, "the of"),
        (999, random_text("last", 20)),
    ]
    benchmark = create_df(spark, SCHEMA, [*ITEMS.items(), *edge_case_items])
    contaminated_rows = [
        (length, f"{random_text(length, 30)} {item}\n{random_text(-length, 9)}")
        for length, item in ITEMS.items()
    ]
    contaminated_rows += [
        (100, ITEMS[26].upper().replace(" ", ",\n“")),
        (101, f"{random_text('long', 50_000)} {ITEMS[14]} {ITEMS[14]}"),
        (102, replace_words(ITEMS[60], [30])),
        *[(None, random_text("last", 20))] * 2,
    ]
    halves = ITEMS[60].split()[:30], ITEMS[60].split()[30:]
    clean_texts = [
        None,
        "",
        "the of",
        random_text("clean", 3_000),
        *map(" ".join, halves),
        " ".join(sorted(ITEMS[60].split())),
    ]
    docs = documents(spark, contaminated_rows + list(enumerate(clean_texts, 200)))

    leaks_df = find_leaks(docs, benchmark).selectExpr(
        "doc_id", "item_id", "round(similarity, 2)", "first_word"
    )
    edge_case_leaks = [
        (100, 26, 1.0, 0),
        (101, 14, 1.0, 50_000),
        (102, 60, round(51 / 56, 2), 0),
        *[(None, 999, 1.0, 0)] * 2,
    ]
    assert_rows(
        leaks_df, [(length, length, 1.0, 30) for length in ITEMS] + edge_case_leaks
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert_rows(clean_df.select("doc_id", "text"), enumerate(clean_texts, 200))
    assert clean_df.columns == docs.columns


def test_shared_template_is_not_flagged_as_leak(spark):
    template = random_text("template", 40)
    benchmark = create_df(
        spark,
        SCHEMA,
        [(item_id, f"{template} {random_text(item_id, 6)}") for item_id in range(30)],
    )
    docs = documents(
        spark,
        [
            (1, f"{template} {random_text('other', 6)}"),
            (2, f"{template} {random_text(7, 6)}"),
        ],
    )
    assert_rows(find_leaks(docs, benchmark).select("doc_id", "item_id"), [(2, 7)])


def test_empty_corpus_or_benchmark_yields_no_leaks(spark):
    assert_rows(
        find_leaks(documents(spark, []), create_df(spark, SCHEMA, ITEMS.items())), []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, ITEMS[9])]), create_df(spark, SCHEMA, [])
        ).count()
        == 1
    )


def find_leaks_brute_force(
    texts: list[str], items: list[str], min_similarity: float
) -> dict:
    """Return each leak's similarity and starting word offset by comparing every item at every position."""

    def count_ngrams(words: list[str]) -> Counter:
        return Counter(zip(*(words[offset:] for offset in range(5))))

    def compute_tfidf_vector(words: list[str]) -> dict:
        weights = {
            ngram: count * math.log1p(len(items) / doc_freq.get(ngram, 1))
            for ngram, count in count_ngrams(words).items()
        }
        norm = math.hypot(*weights.values())
        return {ngram: weight / norm for ngram, weight in weights.items()}

    doc_freq = Counter(ngram for item in items for ngram in count_ngrams(item.split()))
    best_matches = {}
    for item_id, item in enumerate(map(str.split, items)):
        item_vector = compute_tfidf_vector(item)
        for doc_id, words in enumerate(map(str.split, texts)):
            for start in (
                range(5 - len(item), len(words) - 4)
                if item_vector.keys() & count_ngrams(words)
                else ()
            ):
                window_vector = compute_tfidf_vector(
                    words[max(start, 0) : start + len(item)]
                )
                similarity = round(
                    sum(
                        weight * item_vector.get(ngram, 0)
                        for ngram, weight in window_vector.items()
                    ),
                    9,
                )
                if (
                    similarity >= min_similarity
                    and similarity > best_matches.get((doc_id, item_id), (0,))[0]
                ):
                    best_matches[doc_id, item_id] = similarity, max(start, 0)
    return best_matches


@pytest.mark.parametrize("min_similarity", [0.75, 0.4])
def test_detection_of_edited_and_truncated_items_matches_brute_force(
    spark, min_similarity
):
    # The benchmark items and their corrupted copies are synthetic.
    items, texts = [], []
    for i in range(40):
        short_item, long_item, item_to_truncate = (
            random_text((j, i), length) for j, length in enumerate((41, 51, 41))
        )
        prefix = " ".join(item_to_truncate.split()[:32])
        start = 5 + i % 25
        variants = (
            replace_words(short_item, range(start, start + 5)),
            replace_words(long_item, range(start, start + 7)),
            prefix,
        )
        items += [short_item, long_item, item_to_truncate]
        texts += [
            f"{random_text(('before', i), 60)} {variant} {random_text(('after', i), 60)}"
            for variant in variants
        ]
        texts += [
            prefix,
            " ".join(item_to_truncate.split()[14:]) + f" {random_text(i, 30)}",
        ]
    template = random_text("template", 40)
    phrase = f"{random_text('refrain', 6)} "
    items += [f"{template} {random_text(('own', i), 3 + i)}" for i in range(8)] + [
        phrase * 5
    ]
    texts += [
        template,
        replace_words(items[-2], [20]),
        phrase * 3,
        f"{random_text(1, 50)} {phrase * 20}{random_text(2, 50)}",
    ]

    expected = find_leaks_brute_force(texts, items, min_similarity)
    assert {doc_id for doc_id, _ in expected} >= set(range(200))
    docs = documents(spark, list(enumerate(texts)))
    benchmark = create_df(spark, SCHEMA, list(enumerate(items)))
    leaks = find_leaks(docs, benchmark, min_similarity=min_similarity).collect()
    assert len(leaks) == len(expected)
    assert {
        (row.doc_id, row.item_id): (round(row.similarity, 9), row.first_word)
        for row in leaks
    } == expected
    clean_df = drop_contaminated(docs, benchmark, min_similarity=min_similarity)
    assert clean_df.count() == len(texts) - len({doc_id for doc_id, _ in expected})
