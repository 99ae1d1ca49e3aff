import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text, split_into_words
from tests.support import assert_rows, final_plan, create_df
from tierforge.llm.host_quality import (
    QUALITY_METRICS,
    fit_beta_prior,
    evaluate_quality_by_host,
    compute_text_metrics,
)

SCHEMA = "doc_id long, text string, site string"


def measures(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r",
        "\x0b",
        "é 🚚",
        "#|",
    ]
    texts = [
        None,
        "",
        "a " * 8,
        "a " * 9,
        random_text(0, 20_000) + " " + random_text(0, 30),
        "x\n \nx\n \nx ",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, "twice", None)
    ] * 2
    result_df = evaluate_quality_by_host(documents(spark, rows, SCHEMA), "site").select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept"
    )
    assert_rows(
        result_df,
        [(doc_id, *measures(text), not measures(text)[-1]) for doc_id, text, _ in rows],
    )


def test_rejects_entire_low_quality_host_unless_sample_is_small(spark):
    hosts = {f"site{i}": (30, 2 + i % 3) for i in range(20)} | {
        "spam": (60, 48),
        "tiny": (3, 2),
    }
    rows = [
        (n, random_text(n, 5 if n < failures else 40), host)
        for host, (size, failures) in hosts.items()
        for n in range(size)
    ]
    kept_counts_df = (
        evaluate_quality_by_host(documents(spark, rows, SCHEMA), "site")
        .groupBy("host")
        .agg(F.count_if("kept"))
    )
    assert_rows(
        kept_counts_df,
        [
            (host, 0 if host == "spam" else size - failures)
            for host, (size, failures) in hosts.items()
        ],
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = create_df(
        spark,
        "documents long, failures long",
        zip(sizes.tolist(), failures.tolist(), strict=True),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows_and_metrics_avoid_python_udfs_and_shuffles(
    spark, capsys
):
    assert_rows(evaluate_quality_by_host(documents(spark, [], SCHEMA), "site"), [])
    plan = final_plan(
        spark.range(3).select(compute_text_metrics(F.col("id").cast("string"))), capsys
    )
    assert "Python" not in plan and "Exchange" not in plan
