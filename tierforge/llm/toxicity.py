"""Score toxicity with a k-nearest-neighbour classifier using TF-IDF cosine similarity.

Full-text similarity is dominated by topic and language rather than by a few insults. As is usual for nearest-neighbour
text classifiers (Yang and Pedersen, 1997), feature selection therefore limits the dot product to terms associated with
the toxic label. All other words contribute only to the vector norm, lowering a text's similarity to every other text.
This prevents a long clean example with one incidental toxic term from outvoting examples that contain many.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.llm.block_max import BlockMaxIndex
from tierforge.llm.frames import count_hashes, get_counter_indices
from tierforge.llm.words import (
    Ragged,
    splitmix64,
    sizes_to_offsets,
    apply_text_udf,
    hash_normalised_words,
    shingles,
    count_values_per_run,
)
from tierforge.tables.scratch import scratch_tables

# Number of hash buckets used to count document frequencies over the whole corpus.
FREQUENCY_COUNTERS = 1 << 20
# Select terms that are at least MIN_LIFT times as likely in toxic examples and pass a G-test at p = 0.001.
MIN_LIFT = 5
MIN_G_STATISTIC = 10.83
# Cosine similarity penalises long texts (Singhal et al., 1996), so votes are scaled by the text's norm to this power.
LENGTH_CORRECTION = 0.25
_MIN_HASHES = 3
_VECTOR_SCHEMA = "norm double, words array<struct<term: long, weight: double>>"
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, toxic: boolean, similarity: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with logistic calibration to convert neighbour votes into a probability."""

    idf: np.ndarray
    terms: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def nearest(self, words: Ragged, weights: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each unit vector's nearest examples and their cosine similarities, most similar first."""
        term_indices = np.searchsorted(self.terms, words.values)
        matches = np.flatnonzero(
            np.append(self.terms, np.uint64(0))[term_indices] == words.values
        )
        matches = Ragged(matches, np.searchsorted(matches, words.offsets))
        sizes = np.zeros_like(matches.sizes)
        examples = [np.empty(0, np.int64)]
        similarities = [np.empty(0)]
        for row in np.flatnonzero(matches.sizes):
            row_matches = matches.run(row)
            indices, dot_products = self.index.nearest(
                term_indices[row_matches], weights[row_matches], self.neighbours
            )
            sizes[row] = len(indices)
            examples.append(indices)
            similarities.append(dot_products)
        return Ragged(
            np.concatenate(examples), sizes_to_offsets(sizes)
        ), np.concatenate(similarities)

    def judge(self, texts: pa.Array) -> pa.Array:
        words, weights, norms = _compute_normalised_tfidf(texts, self.idf)
        examples, similarities = self.nearest(words, weights)
        is_toxic = self.is_toxic[examples.values]
        margins = (
            np.bincount(
                examples.owners,
                np.where(is_toxic, similarities, -similarities),
                len(texts),
            )
            / self.neighbours
        )
        neighbours = pa.StructArray.from_arrays(
            [self.example_ids[examples.values], is_toxic, similarities],
            ["doc_id", "toxic", "similarity"],
        )
        evidence = pa.ListArray.from_arrays(
            examples.offsets.astype(np.int32), neighbours
        )
        scores = _sigmoid(
            _build_calibration_features(margins, norms) @ self.calibration
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    def verdict(self, text: Column | str = "text") -> Column:
        """Return the prediction for ``text`` as a struct column of ``score`` and ``evidence``."""
        return apply_text_udf(self.judge, _PREDICTION_SCHEMA, text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_neighbours: int = 15,
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents. ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a hash-based sample of at most ``max_examples`` labelled documents, which bounds the model size. All
    discriminative terms in the sample are indexed. Exact and near duplicates are removed, since otherwise every word
    of a heavily duplicated text would appear discriminative. Scores are calibrated on the examples' leave-one-out
    votes (Platt, 1999).

    Label rows with a null value or an unknown ID are ignored, and conflicting labels resolve to toxic. If there are no
    toxic examples, every score is below 0.5.
    """
    doc_freqs = count_hashes(
        docs,
        lambda texts: count_values_per_run(hash_normalised_words(texts))[0].values,
        FREQUENCY_COUNTERS,
    )
    idf = (1 + np.log((1 + docs.count()) / (1 + doc_freqs)).clip(0)).astype(np.float32)
    with scratch_tables(docs.sparkSession) as save:
        min_hashes = apply_text_udf(_compute_minhashes, "array<long>")
        sample_df = save(
            _sample_labelled_docs(docs, labels, max_examples).withColumn(
                "min_hashes", min_hashes
            )
        )
        deduped_df = save(_deduplicate_sample(sample_df.drop("text")))
        examples_df = sample_df.join(
            F.broadcast(deduped_df), deduped_df.columns
        ).dropDuplicates(["doc_id"])
        examples_df = save(
            examples_df.withColumn(
                "vector",
                apply_text_udf(
                    lambda texts: _vectorise_texts(texts, idf), _VECTOR_SCHEMA
                ),
            )
        )
        words_df = examples_df.select("doc_id", "toxic", F.inline("vector.words"))
        n_toxic, n_clean = deduped_df.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        postings_df = words_df.join(
            F.broadcast(_select_toxic_terms(words_df, n_toxic, n_clean)), "term"
        )
        model = _index_examples(postings_df.toArrow(), idf, n_neighbours)
        return replace(
            model,
            calibration=_calibrate(
                _compute_leave_one_out_margins(examples_df, model).toArrow()
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability (``score``) and the nearest examples (``evidence``) for each row.

    Scoring uses only the text, without truncation, so IDs may be null or duplicated. Each neighbour's vote is weighted
    by its cosine similarity. A text that is null, empty or has no neighbours gets the zero-margin score and no evidence.
    """
    return docs.select("doc_id", model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.verdict()["score"] < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    doc_shingles = shingles(hash_normalised_words(texts))
    signatures = np.zeros((len(texts), _MIN_HASHES), np.uint64)
    hashes = doc_shingles.values
    non_empty_rows = np.flatnonzero(doc_shingles.sizes)
    for i in range(_MIN_HASHES):
        hashes = splitmix64(hashes)
        signatures[non_empty_rows, i] = np.minimum.reduceat(
            hashes, doc_shingles.offsets[non_empty_rows]
        )
    return Ragged(
        signatures.ravel(), np.arange(len(texts) + 1) * _MIN_HASHES
    ).to_arrow()


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    for key in (F.col("doc_id"), *(F.col("min_hashes")[i] for i in range(_MIN_HASHES))):
        row_number = F.row_number().over(
            Window.partitionBy("toxic", key).orderBy("doc_id", "min_hashes")
        )
        sample_df = (
            sample_df.withColumn("place", row_number).filter("place = 1").drop("place")
        )
    return sample_df


def _compute_normalised_tfidf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each text's distinct word hashes, their L2-normalised TF-IDF weights, and the original norm."""
    words, counts = count_values_per_run(hash_normalised_words(texts))
    weights = counts * idf[get_counter_indices(words.values, len(idf))]
    row_indices = words.owners
    norms = np.sqrt(np.bincount(row_indices, weights * weights, len(texts)))
    return words, weights / norms[row_indices], norms


def _vectorise_texts(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    words, weights, norms = _compute_normalised_tfidf(texts, idf)
    entries = pa.StructArray.from_arrays(
        [words.values.view(np.int64), weights], ["term", "weight"]
    )
    sparse_vectors = pa.ListArray.from_arrays(words.offsets.astype(np.int32), entries)
    return pa.StructArray.from_arrays([norms, sparse_vectors], ["norm", "words"])


def _select_toxic_terms(words_df: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Select terms associated with toxicity, using a likelihood-ratio test on each term's 2x2 contingency table."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    counts_df = words_df.groupBy("term").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    selected_df = counts_df.filter(
        (toxic * n_clean >= MIN_LIFT * clean * n_toxic)
        & (g_statistic >= MIN_G_STATISTIC)
    )
    return selected_df.select("term")


def _index_examples(
    postings: pa.Table, idf: np.ndarray, n_neighbours: int
) -> ToxicityModel:
    """Index the examples, ordered by top-weighted term and its weight so that similar examples share a block."""
    postings = postings.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    terms, term_indices = np.unique(
        postings["term"].to_numpy().view(np.uint64), return_inverse=True
    )
    doc_ids, doc_starts, doc_indices = np.unique(
        postings["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    weights = postings["weight"].to_numpy()
    top_postings = np.lexsort((-weights, doc_indices))[doc_starts]
    order = np.lexsort((-weights[top_postings], term_indices[top_postings]))
    index = BlockMaxIndex(
        np.argsort(order)[doc_indices], term_indices, weights, len(doc_ids), len(terms)
    )
    is_toxic = postings["toxic"].to_numpy()[doc_starts][order]
    return ToxicityModel(
        idf, terms, index, doc_ids[order], is_toxic, n_neighbours, np.zeros(2)
    )


def _compute_leave_one_out_margins(
    examples_df: DataFrame, model: ToxicityModel
) -> DataFrame:
    predictions_df = examples_df.withColumn(
        "verdict", replace(model, neighbours=model.neighbours + 1).verdict()
    )
    neighbours = F.slice(
        F.filter("verdict.evidence", lambda x: x.doc_id != F.col("doc_id")),
        1,
        model.neighbours,
    )
    votes = F.transform(
        neighbours, lambda x: F.when(x.toxic, x.similarity).otherwise(-x.similarity)
    )
    margin = (
        F.aggregate(votes, F.lit(0.0), lambda acc, vote: acc + vote) / model.neighbours
    )
    return predictions_df.select(
        "doc_id", "toxic", margin.alias("margin"), "vector.norm"
    )


def _calibrate(margins: pa.Table) -> np.ndarray:
    """Fit Platt scaling coefficients with Newton's method, smoothing the targets to keep the coefficients finite."""
    margins = margins.sort_by("doc_id")
    is_toxic = margins["toxic"].to_numpy()
    features = _build_calibration_features(
        margins["margin"].to_numpy(), margins["norm"].to_numpy()
    )
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    if not n_toxic:
        return np.array([-np.log(n_clean + 2), 0])
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))

    def log_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        while log_loss(weights + step) > log_loss(weights) + 1e-9:
            step /= 2
        weights += step
    return weights


def _build_calibration_features(margins: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return an intercept column and the signed square root of the length-corrected margin.

    The square root spreads out the small cosine similarities of long texts.
    """
    corrected = margins * norms**LENGTH_CORRECTION
    return np.column_stack(
        [np.ones(len(margins)), np.sign(corrected) * np.sqrt(np.abs(corrected))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
