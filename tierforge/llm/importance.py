"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target and one on the raw
corpus. A document's importance weight is the ratio of its probabilities under them. Adding Gumbel noise to the log
weights and keeping the top k samples k documents without replacement, in proportion to their weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.errors import ConfigError
from tierforge.llm.frames import count_hashes, get_counter_indices, add_running_totals
from tierforge.llm.words import apply_text_udf, hash_windows, hash_words_and_punctuation
from tierforge.tables.scratch import materialize_with_metrics

BUCKETS = 10_000
# Log weights scale with length, so the method assumes fixed-size examples. A longer text's log weight is normalised to
# this many n-grams; otherwise its length would matter more than its content.
EXAMPLE_NGRAMS = 512


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    Both models are fitted on untruncated texts. The target is smoothed towards the raw model by one n-gram per bucket,
    so an empty target gives ratios of 1.
    """
    raw_counts = (
        count_hashes(raw, lambda texts: _hash_ngrams(texts)[0], num_buckets) + 1
    )
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        count_hashes(target, lambda texts: _hash_ngrams(texts)[0], num_buckets)
        + num_buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, n_ngrams, log_weight, rank, kept`` per row, marking ``fraction`` of the rows (rounded) as kept.

    ``rank`` is the zero-based sampling order; it comes from a distributed sort, so k may be of any size. The noise is a
    hash of seed, id and text: reruns are deterministic, ids may be null, and duplicate rows get consecutive ranks. A
    null or blank text has no n-grams and a log weight of 0, and is ranked last.
    """
    if not 0 <= fraction <= 1:
        raise ConfigError(["the share to keep must be from 0 to 1"])

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        hashes, row_indices = _hash_ngrams(texts)
        log_weights = np.bincount(
            row_indices,
            log_ratios[get_counter_indices(hashes, len(log_ratios))],
            len(texts),
        )
        ngram_counts = np.bincount(row_indices, minlength=len(texts))
        scaled_weights = log_weights / np.maximum(ngram_counts / EXAMPLE_NGRAMS, 1)
        return pa.StructArray.from_arrays(
            [ngram_counts, scaled_weights], ["n_ngrams", "log_weight"]
        )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weight = apply_text_udf(compute_log_weights, "n_ngrams long, log_weight double")
    weighted = docs.select(
        "doc_id", weight.alias("weight"), (-F.log(-F.log(uniform))).alias("noise")
    )
    sort_key = F.when(
        F.col("weight.n_ngrams") > 0, F.col("weight.log_weight") + F.col("noise")
    )
    keyed = weighted.select(
        "doc_id", "weight.*", sort_key.alias("key"), F.lit(1).alias("one")
    )
    keyed, metrics = materialize_with_metrics(keyed, documents=F.count("*"))
    ranked = add_running_totals(
        keyed, [F.col("key").desc_nulls_last(), "doc_id"], rank="one"
    )
    is_kept = F.col("rank") < round(fraction * metrics["documents"])
    return ranked.select(
        "doc_id", "n_ngrams", "log_weight", "rank", is_kept.alias("kept")
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return unigram and bigram hashes with their row indices. Case and punctuation are kept as quality signals."""
    words = hash_words_and_punctuation(texts)
    row_indices = words.owners
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigrams = hash_windows(words.values, 2)[is_same_row]
    return np.concatenate([words.values, bigrams]), np.concatenate(
        [row_indices, row_indices[1:][is_same_row]]
    )
