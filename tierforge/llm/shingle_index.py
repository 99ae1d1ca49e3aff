"""Exact search for passages whose weighted shingles meet a cosine similarity threshold against an indexed item."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

from tierforge.llm.frames import get_counter_indices
from tierforge.llm.words import (
    SHINGLE_WORDS,
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    hash_windows,
)

# Tolerance applied to bounds so that floating-point rounding cannot cause false negatives.
EPSILON = 1e-7
_FILTER_CELLS = 1 << 20
_HITS_PER_BATCH = 1 << 19


class ShingleIndex:
    """Inverted index from each shingle to the items containing it and its share of each item's squared norm.

    A passage's cosine similarity with an item is at most the square root of the summed shares of their common shingles.
    Shingles that occur in several items are therefore omitted, most frequent first, as long as the omitted shingles
    alone could not produce a match.
    """

    def __init__(
        self,
        items: Sequence[Mapping[int, float]],
        lengths: np.ndarray,
        doc_freqs: Mapping[int, int],
        similarity: float,
    ):
        self._lengths, self._needed, entries = (
            lengths,
            np.full(len(items), similarity**2 - EPSILON),
            [],
        )
        for item, weights in enumerate(items):
            squared_norm = sum(weight**2 for weight in weights.values())
            for shingle in sorted(
                weights, key=lambda shingle: -doc_freqs.get(shingle, 1)
            ):
                if (share := weights[shingle] ** 2 / squared_norm) < self._needed[
                    item
                ] and shingle in doc_freqs:
                    self._needed[item] -= share
                else:
                    entries.append((shingle, item, share))
        entries = np.array(
            sorted(entries),
            [("shingle", np.uint64), ("item", np.int64), ("share", float)],
        )
        self._shingles, self._items, self._shares = (
            entries[name].copy() for name in entries.dtype.names
        )
        self._used = (
            np.bincount(
                get_counter_indices(self._shingles, _FILTER_CELLS),
                minlength=_FILTER_CELLS,
            )
            > 0
        )

    def stretches(self, words: Ragged) -> Iterator[list[int]]:
        """Yield candidate word spans as (row, item, start, end). Together they cover every passage matching an item."""
        hashes = hash_windows(words.values, SHINGLE_WORDS)
        positions = np.flatnonzero(
            self._used.take(get_counter_indices(hashes, _FILTER_CELLS))
        )
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        entry_starts, entry_ends = (
            np.searchsorted(self._shingles, hashes[positions], side)
            for side in ("left", "right")
        )
        counts = (entry_ends - entry_starts) * (
            positions + SHINGLE_WORDS <= words.offsets[rows + 1]
        )
        batch_ids = (
            sizes_to_offsets(counts)[np.searchsorted(rows, rows)] // _HITS_PER_BATCH
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(positions)]
        ):
            if len(hits := np.repeat(np.arange(start, end), counts[start:end])):
                entries = concat_ranges(entry_starts[start:end], counts[start:end])
                yield from self._around(
                    rows[hits], positions[hits] - words.offsets[rows[hits]], entries
                )

    def _around(
        self, rows: np.ndarray, positions: np.ndarray, entries: np.ndarray
    ) -> list[list[int]]:
        """Merge hits close enough to share a passage into spans, keeping those that meet their item's threshold."""
        order = np.argsort(self._items[entries], kind="stable")
        rows = rows[order]
        positions = positions[order]
        entries = entries[order]
        items = self._items[entries]
        max_gaps = self._lengths[items] - SHINGLE_WORDS
        boundaries = np.flatnonzero(
            (np.diff(items) != 0)
            | (np.diff(rows) != 0)
            | (np.diff(positions) > max_gaps[1:])
        )
        first_hits = np.append(0, boundaries + 1)
        last_hits = np.append(boundaries, len(items) - 1)
        starts = np.maximum(positions - max_gaps, 0)[first_hits]
        ends = (positions + max_gaps)[last_hits] + SHINGLE_WORDS
        meets_threshold = (
            np.add.reduceat(self._shares[entries], first_hits)
            >= self._needed[items[first_hits]]
        )
        return np.column_stack([rows[first_hits], items[first_hits], starts, ends])[
            meets_threshold
        ].tolist()


def compute_sliding_cosines(
    shingles: np.ndarray, weights: np.ndarray, item: Mapping[int, float], width: int
) -> np.ndarray:
    """Return the cosine similarity of ``item`` with each sliding window of ``width`` shingles.

    Windows start at position ``1 - width`` and are clipped at both ends of the sequence.
    """
    keys = np.unique(shingles, return_inverse=True)[1] * (
        len(shingles) + width
    ) + np.arange(len(shingles))
    sorted_keys = np.sort(keys)
    ranks = np.searchsorted(sorted_keys, keys)
    # The change in squared norm when a shingle enters or leaves the window grows with its other occurrences there.
    n_preceding = ranks - np.searchsorted(sorted_keys, keys - width + 1)
    n_following = np.searchsorted(sorted_keys, keys + width) - ranks - 1

    def rolling_sum(entering: np.ndarray, leaving: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(entering, np.zeros(width)) - np.append(np.zeros(width), leaving)
        )[:-1]

    products = weights * [item.get(shingle, 0) for shingle in shingles.tolist()]
    squared_norms = rolling_sum(
        weights**2 * (2 * n_preceding + 1), weights**2 * (2 * n_following + 1)
    )
    return rolling_sum(products, products) / np.sqrt(
        squared_norms * sum(weight**2 for weight in item.values())
    )
