"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Each item's length is rounded down to one of a series of window sizes that grow by at most 25% per step, and all of its
windows of that size are indexed. Every document window of those sizes is then looked up, so an exact copy always
matches at Hamming distance 0 and no fingerprint within the radius is missed. Each hit gives a candidate alignment of
the item in the document, which is verified by the exact cosine similarity of their weighted shingles.

An edited or truncated copy may fall outside any radius, but it cannot reach the similarity threshold without sharing
five-word shingles with the item. Shingles are indexed too, and all alignments around them are scored, so every leak is
found at its best alignment regardless of the radius.

Documents are not shuffled. The benchmark is sent to the tasks in shards of bounded size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.errors import ConfigError
from tierforge.llm.frames import add_running_totals
from tierforge.llm.shingle_index import EPSILON, ShingleIndex, compute_sliding_cosines
from tierforge.llm.simhash import HammingIndex, compute_window_fingerprints
from tierforge.llm.words import (
    SHINGLE_WORDS,
    Ragged,
    apply_text_udf,
    hash_normalised_words,
    concat_ranges,
    shingles,
    count_values_per_run,
    hash_windows,
)
from tierforge.tables.scratch import materialize, materialize_with_metrics

HAMMING_RADIUS = 11
MIN_SIMILARITY = 0.75
# Word limit per shard, which its last item may exceed. Each task keeps one shard's index in memory.
SHARD_WORDS = 250_000

_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_LEAKS_TYPE = (
    "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = HAMMING_RADIUS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, first_word, n_words`` for the best match of each item found in each row.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case, whitespace and punctuation are ignored, and texts are
    never truncated. Shingles have five words and are IDF-weighted over the benchmark items. Ties go to the earliest
    match, and word offsets are zero-based.

    Null and empty texts never match, nor do items under five words, which have no shingles. IDs are only passed
    through, so they may be null. Duplicate documents are each reported, while duplicate items are deduplicated.
    """
    leak_columns = _build_leak_columns(benchmark, radius, min_similarity)
    shard_dfs = (
        docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))
        for leaks in leak_columns
    )
    return reduce(lambda acc, df: acc.unionByName(df), shard_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = HAMMING_RADIUS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, using the same matching as ``find_leaks``."""
    for shard, leaks in enumerate(
        _build_leak_columns(benchmark, radius, min_similarity)
    ):
        docs = (materialize(docs) if shard else docs).filter(F.size(leaks) == 0)
    return docs


def select_window_size(n_words: int) -> int:
    """Return the largest window size in the series that fits an item of ``n_words`` words."""
    size = SHINGLE_WORDS
    while size + size // 4 <= n_words:
        size += size // 4
    return size


def _build_leak_columns(
    benchmark: DataFrame, radius: int, min_similarity: float
) -> Iterator[Column]:
    """Yield one array column per benchmark shard, listing the shard's items found in ``text``."""
    if not 0 <= radius < 16 or not 0 < min_similarity <= 1:
        raise ConfigError(
            [
                "the radius must be from 0 to 15 bits, and the similarity above 0 and at most 1"
            ]
        )
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    ).distinct()
    items = items.withColumn(
        "parsed",
        apply_text_udf(_count_and_shingle, "n_words long, shingles array<long>"),
    )
    items = items.select("item_id", "text", "parsed.*").filter(
        F.col("n_words") >= SHINGLE_WORDS
    )
    items, totals = materialize_with_metrics(
        items, items=F.count("*"), words=F.sum("n_words")
    )
    items = add_running_totals(items, ["item_id", "text"], before="n_words")
    items = items.withColumn("shard", F.floor(F.col("before") / SHARD_WORDS))
    exploded = items.select("shard", F.explode("shingles").alias("shingle"))
    doc_freqs = materialize(
        exploded.join(
            exploded.groupBy("shingle").count().filter("count > 1"), "shingle"
        ).distinct()
    )
    for shard in range(max(math.ceil((totals["words"] or 0) / SHARD_WORDS), 1)):
        in_shard = F.col("shard") == shard
        texts = items.filter(in_shard).select("item_id", "text").toArrow()
        counts = doc_freqs.filter(in_shard).toArrow()
        yield apply_text_udf(
            _BenchmarkShard(
                texts, counts, totals["items"], radius, min_similarity
            ).search,
            _LEAKS_TYPE,
        )


def _count_and_shingle(texts: pa.Array) -> pa.Array:
    words = hash_normalised_words(texts)
    return pa.StructArray.from_arrays(
        [words.sizes, count_values_per_run(shingles(words))[0].to_arrow()],
        ["n_words", "shingles"],
    )


def _compute_fingerprints(words: Ragged, sizes: list[int]) -> dict[int, np.ndarray]:
    """Compute window SimHashes from bigrams. With unigrams, frequent words would make unrelated windows similar."""
    fingerprints = compute_window_fingerprints(
        hash_windows(words.values, 2), [size - 1 for size in sizes]
    )
    return {size: fingerprints[size - 1] for size in sizes}


class _BenchmarkShard:
    """A shard of benchmark items, with an index per window size and document frequencies for shared shingles."""

    def __init__(
        self,
        items: pa.Table,
        doc_freqs: pa.Table,
        n_items: int,
        radius: int,
        min_similarity: float,
    ):
        self._ids = items["item_id"].to_pylist()
        self._words = hash_normalised_words(items["text"].combine_chunks())
        shared_shingles = doc_freqs["shingle"].to_numpy().view(np.uint64).tolist()
        self._holders = dict(
            zip(shared_shingles, doc_freqs["count"].to_pylist(), strict=True)
        )
        self._n_items = n_items
        self._min_similarity = min_similarity
        vectors = [
            self._weighted_shingles(self._words.run(item))
            for item in range(len(self._ids))
        ]
        self._runs = ShingleIndex(
            vectors, self._words.sizes, self._holders, min_similarity
        )
        self._indexes = {}
        sizes = np.array(
            [select_window_size(length) for length in self._words.sizes], np.int64
        )
        for size in np.unique(sizes).tolist():
            bucket = self._words.heads(self._words.sizes * (sizes == size))
            starts = concat_ranges(
                bucket.offsets[:-1], np.maximum(bucket.sizes - size + 1, 0)
            )
            index = HammingIndex(
                _compute_fingerprints(bucket, [size])[size][starts], radius
            )
            self._indexes[size] = (
                index,
                bucket.owners[starts],
                starts - bucket.offsets[bucket.owners[starts]],
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words = hash_normalised_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        score_cache = {}
        for row, item, start in self._placements(words).tolist():
            item_words = self._words.run(item)
            first_word = max(start, 0)
            passage = words.run(row)[first_word : start + len(item_words)]
            if (key := (item, passage.tobytes())) not in score_cache:
                score_cache[key] = self._cosine(item_words, passage)
            if (
                score_cache[key] >= self._min_similarity
                and score_cache[key] > best_matches[row].get(item, (None, 0))[1]
            ):
                best_matches[row][item] = (
                    self._ids[item],
                    score_cache[key],
                    first_word,
                    len(passage),
                )
        return pa.array(
            [list(leaks.values()) for leaks in best_matches], pa.list_(_LEAK_ARROW_TYPE)
        )

    def _placements(self, words: Ragged) -> np.ndarray:
        """Return the sorted, distinct candidate alignments to verify, as (row, item, start word offset)."""
        candidates = [
            np.array(list(self._best_around_runs(words)), np.int64).reshape(-1, 3)
        ]
        fingerprints = (
            _compute_fingerprints(words, list(self._indexes)) if self._indexes else {}
        )
        for size, (index, items, window_offsets) in self._indexes.items():
            for windows, entries in index.search(fingerprints[size]):
                rows = np.searchsorted(words.offsets, windows, "right") - 1
                hits = np.column_stack(
                    [
                        rows,
                        items[entries],
                        windows - words.offsets[rows] - window_offsets[entries],
                    ]
                )
                candidates.append(hits[windows + size <= words.offsets[rows + 1]])
        return np.unique(np.concatenate(candidates), axis=0)

    def _best_around_runs(self, words: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield the best alignments in each text span that shares enough shingles with an item."""
        for row, item, span_start, span_end in self._runs.stretches(words):
            item_words = self._words.run(item)
            doc_words = words.run(row)
            span, width = (
                hash_windows(doc_words[span_start:span_end], SHINGLE_WORDS),
                len(item_words) - SHINGLE_WORDS + 1,
            )
            weights = np.array([self._weight(shingle) for shingle in span.tolist()])
            cosines = compute_sliding_cosines(
                span, weights, self._weighted_shingles(item_words), width
            )
            starts = np.arange(len(cosines)) + span_start + 1 - width
            # A passage may be truncated by the document boundaries, but not by the span boundaries.
            cosines *= (np.maximum(starts, 0) >= span_start) & (
                np.minimum(starts + len(item_words), len(doc_words)) <= span_end
            )
            for start in starts[
                cosines >= max(cosines.max(), self._min_similarity) - EPSILON
            ].tolist():
                yield row, item, start

    def _cosine(self, item_words: np.ndarray, passage: np.ndarray) -> float:
        item_vector = self._weighted_shingles(item_words)
        passage_vector = self._weighted_shingles(passage)
        dot_product = sum(
            weight * passage_vector.get(shingle, 0)
            for shingle, weight in item_vector.items()
        )
        return round(
            dot_product
            / (
                math.hypot(*item_vector.values()) * math.hypot(*passage_vector.values())
            ),
            12,
        )

    def _weighted_shingles(self, words: np.ndarray) -> dict[int, float]:
        weights = {}
        for shingle in hash_windows(words, SHINGLE_WORDS).tolist():
            weights[shingle] = weights.get(shingle, 0) + self._weight(shingle)
        return weights

    def _weight(self, shingle: int) -> float:
        return math.log1p(self._n_items / self._holders.get(shingle, 1))
