"""Tests for the corpus jobs and pipeline, run against the sample tables."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, replace_words, random_text
from tests.support import assert_matches_sql, assert_rows
from tierforge.llm import jobs, jobs_sql
from tierforge.llm.host_quality import QUALITY_METRICS
from tierforge.tables.scratch import materialize


def test_near_duplicate_clusters_match_reference_sql(spark, sample_estate):
    clusters_df = jobs.group_near_duplicates(spark, sample_estate)
    assert_matches_sql(
        clusters_df.toArrow(), jobs_sql.NEAR_DUPLICATE_CLUSTERS, sample_estate
    )


def test_quality_metrics_match_reference_sql(spark, sample_estate):
    metrics_df = jobs.evaluate_quality_by_source(spark, sample_estate).select(
        "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert_matches_sql(
        metrics_df.toArrow(), jobs_sql.BASE_QUALITY_METRICS, sample_estate
    )


def test_extracted_text_matches_article_element(spark, sample_estate):
    def parse_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = {
        page.page_id: parse_article_text(page.html)
        for page in jobs.read_table(spark, sample_estate, "pages").collect()
    }
    articles_df = jobs.extract_articles(spark, sample_estate).select(
        "page_id", "text", "n_chars"
    )
    assert_rows(
        articles_df, [(page_id, text, len(text)) for page_id, text in texts.items()]
    )


@pytest.mark.parametrize(
    ("job", "verdict", "label"),
    [
        (jobs.rate_toxicity, "predicted", "toxic"),
        (jobs.resample_for_quality, "kept", "quality"),
    ],
)
def test_predictions_beat_majority_baseline_on_held_out_labels(
    spark, sample_estate, job, verdict, label
):
    labels_df = jobs.read_table(spark, sample_estate, "labels").filter(
        jobs.is_held_out()
    )
    pairs = (
        job(spark, sample_estate)
        .join(labels_df, "doc_id")
        .select(verdict, label)
        .collect()
    )
    errors = sum(int(predicted) != expected for predicted, expected in pairs)
    minority_count = min(Counter(expected for _, expected in pairs).values())
    assert errors < 0.07 * len(pairs) and errors < 0.6 * minority_count


def test_each_stage_processes_previous_stage_output(
    spark, sample_estate, tokenizer_dir
):
    sample_df = jobs.read_table(spark, sample_estate, "documents")
    benchmark_text = jobs.read_table(spark, sample_estate, "benchmark").first().text
    clean_text = random_text("clean", 200)
    # The injected toxic text is synthetic and uses words that the sample labels mark as toxic.
    toxic_text = f"{random_text(1, 50)} idiot moron scum loser"
    contaminated_text = f"{random_text(3, 50)} {benchmark_text}"
    texts_to_drop = {
        -1: toxic_text,
        -2: replace_words(clean_text, [9]),
        -3: contaminated_text,
        -4: None,
    }
    rows = [
        (doc_id, text, None)
        for doc_id, text in [
            *texts_to_drop.items(),
            (-5, clean_text),
            (-5, clean_text),
            (None, random_text(6, 30)),
        ]
    ]
    injected_df = documents(spark, rows, "doc_id long, text string, source string")
    docs_df = sample_df.unionByName(injected_df, allowMissingColumns=True)
    remaining_ids = {*texts_to_drop, -5, None}

    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, texts_to_drop):
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, sample_estate)
        )
        remaining_ids.remove(dropped_id)
        assert docs_df.dtypes == input_dtypes
        assert {
            row.doc_id for row in docs_df.filter("source IS NULL").collect()
        } == remaining_ids

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.TOKENIZER_NAME))
    encoded_docs = [
        (row.doc_id, [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0])
        for row in docs_df.collect()
    ]
    stored_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_estate).select(
        "doc_id", "n_tokens", "ids_crc32"
    )
    assert_rows(
        stored_df,
        [
            (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for doc_id, ids in encoded_docs
        ],
    )


def test_pipeline_runs_on_empty_tables(spark, sample_estate, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        jobs.read_table(spark, sample_estate, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")), [])
    assert (tmp_path / "tokens/manifest").is_dir()
