import math

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import assert_rows
from tierforge.llm.importance import fit_log_ratios, resample


def test_ranks_target_like_texts_first_and_empty_texts_last(spark, many_partitions):
    clean_rows = [(doc_id, random_text(doc_id, 150)) for doc_id in [*range(61), 60]] + [
        (None, random_text("long", 20_000))
    ]
    noisy_rows = [
        (doc_id, random_text(doc_id, 150).upper().replace(" ", "!! "))
        for doc_id in range(100, 115)
    ]
    docs_df = documents(spark, [*clean_rows, *noisy_rows, (200, None), (201, " ")])
    log_ratios = fit_log_ratios(
        docs_df,
        documents(
            spark, [(doc_id, random_text(-doc_id, 3_000)) for doc_id in range(1, 30)]
        ),
    )

    ranked_rows = (
        resample(docs_df, log_ratios, len(clean_rows) / 80).orderBy("rank").collect()
    )

    assert [row.rank for row in ranked_rows] == list(range(80))
    assert sorted((row.doc_id for row in ranked_rows if row.kept), key=str) == sorted(
        (doc_id for doc_id, _ in clean_rows), key=str
    )
    assert [row[:3] for row in ranked_rows[-2:]] == [(200, 0, 0.0), (201, 0, 0.0)]
    assert_rows(
        resample(docs_df.coalesce(1), log_ratios, len(clean_rows) / 80), ranked_rows
    )


def test_samples_documents_in_proportion_to_weight(spark):
    # With one hash bucket, a two-word text has two more n-grams than a one-word text and three times the weight.
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a b', 'a') AS text"
    )
    sampled_rows = (
        resample(docs_df, np.array([math.log(3) / 2]), 0.05).filter("kept").collect()
    )
    assert len(sampled_rows) == 1_000
    assert sum(row.n_ngrams == 3 for row in sampled_rows) == pytest.approx(750, abs=50)


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    log_ratios = fit_log_ratios(documents(spark, [(1, "a b")]), documents(spark, []))
    assert log_ratios == pytest.approx(0)
    assert_rows(resample(documents(spark, []), log_ratios, 0.5), [])
