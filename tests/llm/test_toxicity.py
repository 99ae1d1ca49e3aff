"""Tests for toxicity scoring and filtering. The insults are made-up words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import assert_rows, create_df
from tierforge.llm.block_max import BlockMaxIndex
from tierforge.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tierforge.llm.words import hash_normalised_words

INSULTS = ["grobnik", "snarfle", "vexwit", "drubble"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_document_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=4 * (doc_id % 4 == 0))
    return " ".join([random_text(doc_id, 40 + doc_id % 60), *insults])


def test_block_max_index_returns_exact_top_k_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (3_000, 12)) * (rng.random((3_000, 12)) < 0.2).astype(
        float
    )
    matrix[:200] *= 8
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], *matrix.shape)
    scored_blocks, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    for k in (1, 5, 5, 5, 40, 5_000):
        scored_blocks.clear()
        terms = np.sort(rng.choice(12, 3, replace=False))
        weights = rng.integers(1, 4, 3).astype(float)
        dot_products = matrix[:, terms] @ weights
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        rows, scores = index.nearest(terms, weights, k)
        assert (rows.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )
        assert k > 5 or len(scored_blocks) <= 4


def test_classifies_unlabelled_texts_by_exact_cosine_similarity(spark):
    edge_cases = [
        (900, None),
        (901, ""),
        (None, make_document_text(1)),
        (902, random_text("long", 30_000)),
        *[(903, make_document_text(404))] * 2,
    ]
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)] + edge_cases
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels += [(None, 1), (5, None), (0, 0), (7_777, 1), (900, 0)]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), max_examples=250
    )

    results = score_toxicity(docs_df, model).collect()
    results_by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.score >= 0.5} == {
        *range(0, 400, 4),
        903,
    }
    assert (
        0 < results_by_id[900].score == results_by_id[901].score < 0.05
        and results_by_id[900].evidence == []
    )
    filtered_df = drop_toxic(docs_df, model).select("doc_id", "score")
    assert_rows(
        filtered_df, [(row.doc_id, "score") for row in results if row.score < 0.5]
    )

    doc_frequencies = Counter(
        word for _, text in rows for word in set((text or "").split())
    )

    def compute_tfidf(words: list[str]) -> dict:
        idf = {
            word: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[word]))
            for word in words
        }
        return {word: count * idf[word] for word, count in Counter(words).items()}

    query = compute_tfidf(make_document_text(396).split())
    terms = {
        word
        for word in (*query, *INSULTS)
        if hash_normalised_words(pa.array([word])).values[0] in model.terms
    }
    assert (
        terms >= set(INSULTS) and len(results_by_id[396].evidence) == model.neighbours
    )
    for neighbour in results_by_id[396].evidence:
        example = compute_tfidf(make_document_text(neighbour.doc_id).split())
        dot_product = sum(example.get(word, 0) * query.get(word, 0) for word in terms)
        assert neighbour.toxic and neighbour.doc_id < 300
        cosine = (
            dot_product / math.hypot(*query.values()) / math.hypot(*example.values())
        )
        assert neighbour.similarity == pytest.approx(cosine, 1e-2)


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark):
    benign_text = random_text("innocent", 200)
    rows = [
        (
            doc_id,
            (
                make_document_text(doc_id)
                if doc_id < 200
                else f"{benign_text} grobnik {doc_id}"
            ),
        )
        for doc_id in range(260)
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0 or doc_id >= 200)) for doc_id in range(260)],
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    assert (
        score_toxicity(documents(spark, [(1, benign_text)]), model).first().score < 0.5
    )


def test_benign_examples_with_single_insult_do_not_outweigh_toxic_examples(spark):
    single_insult_rows = [
        (doc_id, f"{random_text(doc_id, 600)} grobnik") for doc_id in range(400, 416)
    ]
    rows = [
        (doc_id, make_document_text(doc_id)) for doc_id in range(400)
    ] + single_insult_rows
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0 and doc_id < 400)) for doc_id, _ in rows],
    )
    model = fit_toxicity(documents(spark, rows), labels_df)

    toxic_rows = [
        (1, random_text("short", 40) + " grobnik" * 4),
        (2, "grobnik"),
        (3, random_text("long", 9_000) + " grobnik" * 900),
    ]
    benign_rows = [
        (4, f"{random_text('stray', 600)} grobnik"),
        (5, random_text("long", 20_000)),
    ]
    assert_rows(
        drop_toxic(documents(spark, toxic_rows + benign_rows), model).select(
            "doc_id", "text"
        ),
        benign_rows,
    )


@pytest.mark.parametrize("rows", [[], [(1, "grobnik")]])
def test_drops_no_rows_when_labels_are_empty(spark, rows):
    docs_df = documents(spark, rows)
    assert drop_toxic(
        docs_df,
        fit_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, []), max_examples=10),
    ).count() == len(rows)


def test_detects_rare_insults_in_large_toxic_vocabulary(spark):
    common_insults = [f"grobnik{i}" for i in range(1_200)]
    rows = [
        (doc_id, " ".join(random.Random(doc_id).sample(common_insults, 800)))
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, random_text(doc_id, 30) + " vexwit" * 6 * (doc_id < 50))
        for doc_id in range(40, 300)
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 50)) for doc_id, _ in rows]
    )
    model = fit_toxicity(documents(spark, rows), labels_df)

    unseen_df = documents(
        spark,
        [
            (1, random_text("abusive", 30) + " vexwit" * 6),
            (2, random_text("harmless", 30)),
        ],
    )
    assert_rows(drop_toxic(unseen_df, model).select("doc_id"), [(2,)])
    assert np.isin(
        hash_normalised_words(pa.array([*common_insults, "vexwit"])).values, model.terms
    ).all()
