"""Bottom-k sketches of shingle sets (Broder, 1997) and pairwise comparison of the documents in a bounded tile."""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tierforge.errors import ConfigError
from tierforge.llm.components import build_star_edges
from tierforge.llm.words import (
    SHINGLE_WORDS,
    Ragged,
    shingles,
    hash_whitespace_tokens,
    count_values_per_run,
)

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, sketch array<long>"
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate criterion: sets of ``width``-word shingles must have a Jaccard similarity of at least ``percent``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. The sketch filter's threshold is low enough to keep the
    false negative rate below ``miss_probability``. Pairs that pass the filter are verified against the full sets.
    """

    width: int = SHINGLE_WORDS
    percent: int = 75
    sketch_size: int = 64
    miss_probability: float = 1e-9

    @property
    def least_shared(self) -> int:
        """Minimum number of values in a full union sketch that must be in both sets, from the binomial lower tail."""
        size = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        return sum(probability <= self.miss_probability for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        return count_values_per_run(
            shingles(hash_whitespace_tokens(texts), self.width)
        )[0]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and sketch of each text's shingle set."""
        sets = self.shingle_sets(texts)
        digests = [
            hashlib.blake2b(sets.run(row), digest_size=16).digest()
            for row in range(len(texts))
        ]
        fields = [
            sets.sizes,
            pa.array(digests, pa.binary()),
            sets.heads(self.sketch_size).to_arrow(),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "fingerprint", "sketch"]
        )


def validate_similarity_rule(rule: SimilarityRule) -> None:
    if rule.width < 1 or not 0 < rule.percent <= 100 or rule.least_shared < 1:
        raise ConfigError(
            [
                f"{rule} needs a width of 1 or more, a percentage, and a sketch large enough for it"
            ]
        )


def find_tile_edges(
    texts: pa.Array, nodes: np.ndarray, rule: SimilarityRule, min_shared: int
) -> pa.RecordBatch:
    """Compare texts from different ``nodes`` and return at most one edge per node, to its component's minimum node."""
    sets = rule.shingle_sets(texts)
    sketches = sets.heads(rule.sketch_size)
    min_overlap = np.minimum(min_shared, -(-sets.sizes * rule.percent // 100)).clip(1)
    left, right = np.nonzero(
        (count_pairwise_overlaps(sketches) >= min_overlap[:, None])
        & (nodes[:, None] < nodes)
    )

    n_shared, n_sampled = count_union_samples(sketches, left, right, rule.sketch_size)
    is_candidate = n_shared >= np.minimum(min_shared, n_sampled * rule.percent / 100)
    left = left[is_candidate]
    right = right[is_candidate]

    has_candidate = np.zeros(len(nodes), bool)
    has_candidate[left] = has_candidate[right] = True
    overlaps = count_pairwise_overlaps(sets.heads(sets.sizes * has_candidate))[
        left, right
    ]
    is_match = 100 * overlaps >= rule.percent * (
        sets.sizes[left] + sets.sizes[right] - overlaps
    )
    return build_star_edges(nodes[left[is_match]], nodes[right[is_match]])


def count_pairwise_overlaps(sets: Ragged) -> np.ndarray:
    """Return the intersection size for each pair of different sets, using posting lists of values in multiple sets."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = sets.owners[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    list_ids = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]

    n_sets = len(sets.sizes)
    counts = np.zeros((n_sets, n_sets), np.int64)
    batch_size = max(_CELLS_PER_BATCH // n_sets, 1)
    n_lists = int(list_ids[-1]) + 1 if len(list_ids) else 0
    for start in range(0, n_lists, batch_size):
        batch = slice(*np.searchsorted(list_ids, [start, start + batch_size]))
        incidence = np.zeros((n_sets, min(batch_size, n_lists - start)), np.float32)
        incidence[set_ids[batch], list_ids[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def count_union_samples(
    sketches: Ragged, left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the bottom-``k`` sample of each pair's union, return the number of values in both sets and the sample size."""
    sentinel = np.iinfo(np.uint64).max
    padded_sketches = np.full((len(sketches.sizes), k), sentinel, np.uint64)
    padded_sketches[np.arange(k) < sketches.sizes[:, None]] = sketches.values
    n_shared, n_sampled = np.zeros((2, len(left)), np.int64)
    batch_size = max(_CELLS_PER_BATCH // (2 * k), 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        merged = np.sort(
            np.hstack([padded_sketches[left[batch]], padded_sketches[right[batch]]])
        )
        is_valid = merged[:, 1:] != sentinel
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        rank = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
        n_shared[batch], n_sampled[batch] = (is_valid & is_duplicate & (rank <= k)).sum(
            axis=1
        ), np.minimum(rank[:, -1], k)
    return n_shared, n_sampled
