"""Five-stage pipeline that converts a documents table into token files for training.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read by the next stage,
so losing an executor does not recompute earlier stages. ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm import jobs
from tierforge.llm.decontamination import drop_contaminated
from tierforge.llm.near_duplicates import drop_near_duplicates
from tierforge.llm.toxicity import drop_toxic
from tierforge.session import build_session
from tierforge.tables.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours. Null and empty texts have none."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Documents with no words are dropped.

    Null is treated as a separate source. The document that crosses a source's budget is truncated to fit.
    """
    mixed_df = jobs.plan_training_mix(docs).documents()
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a manifest. Null text yields only the EOS id."""
    return jobs.store_tokens(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Token files persist after the session only if ``token_folder`` is set."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_tokens(spark, docs, sf_dir, token_folder))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("token_folder", help="an empty folder for the token files")
    args = parser.parse_args()
    manifest_df = run(build_session("corpus"), args.tables, args.token_folder)
    manifest_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
