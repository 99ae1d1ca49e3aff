"""Jobs that apply the operators to a directory of corpus tables. Each job takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.decontamination import find_leaks
from tierforge.llm.extraction import extract_main_text
from tierforge.llm.frames import broadcast_if_small
from tierforge.llm.host_quality import evaluate_quality_by_host
from tierforge.llm.importance import fit_log_ratios, resample
from tierforge.llm.licenses import scan_licenses
from tierforge.llm.mixing import DataMix, plan_mix, assign_cyclic_weights
from tierforge.llm.near_duplicates import cluster_near_duplicates
from tierforge.llm.token_files import read_token_files, write_token_files
from tierforge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tierforge.tables.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(docs, read_training_labels(docs.sparkSession, data_dir))


def plan_training_mix(docs: DataFrame) -> DataMix:
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS
    )


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's ``doc_id, start, n_tokens, ids_crc32``.

    ``output_dir`` defaults to a scratch directory, and ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    encoded_docs = read_token_files(docs.sparkSession, output_dir)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).report()


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def recognise_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its position and similarity."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "matched",
    )


def resample_for_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents resembling those labelled high quality, using the positive label rate as the sample fraction."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    target = docs.join(
        broadcast_if_small(labels.filter("quality = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    fraction = labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("int")), F.lit(1.0))
    ).first()[0]
    return resample(docs, fit_log_ratios(docs, target), fraction)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and supporting labelled examples."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def evaluate_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result. Documents have no URL, so ``source`` is the host."""
    return evaluate_quality_by_host(read_table(spark, data_dir, "documents"), "source")
