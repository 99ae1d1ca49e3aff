"""SimHash fingerprints of sliding windows (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

from collections.abc import Iterator, Sequence

import numpy as np

from tierforge.llm.words import sizes_to_offsets, concat_ranges

NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# Process windows and candidates in batches that fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 12
_CANDIDATES_PER_BATCH = 1 << 14


def compute_window_fingerprints(
    word_hashes: np.ndarray, window_sizes: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return every window's fingerprint (the bitwise majority of its word hashes), keyed by window size.

    A single prefix sum is reused for all sizes. Several bit counters are packed into each machine word. Carries
    between them cancel on subtraction, since no window can overflow a counter.
    """
    max_size = max(window_sizes)
    counter_dtype = np.min_scalar_type(max_size)
    fingerprints = {
        size: np.empty(max(len(word_hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    batch_size = max(_WINDOWS_PER_BATCH, max_size)
    for start in range(0, len(word_hashes), batch_size):
        batch = word_hashes[start : start + batch_size + max_size - 1]
        bits = (
            np.unpackbits(batch.view(np.uint8))
            .astype(counter_dtype, copy=False)
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        prefix_sums = np.zeros((len(batch) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size in window_sizes:
            n_windows = min(batch_size, len(batch) - size + 1)
            if n_windows > 0:
                bit_counts = (
                    prefix_sums[size : size + n_windows] - prefix_sums[:n_windows]
                ).view(counter_dtype)
                fingerprints[size][start : start + n_windows] = np.packbits(
                    bit_counts > size // 2
                ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    The radius is split across four 16-bit blocks, so any matching pair is within the sub-radius of at least one block.
    Each block's table indexes a fingerprint under every value within that sub-radius of its own block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        self._tables = []
        for block in range(NUM_BLOCKS):
            flip_masks = values[
                np.bitwise_count(values).astype(int) <= (radius - block) // NUM_BLOCKS
            ]
            keys = (_block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            entries = (
                np.argsort(keys, kind="stable") // max(len(flip_masks), 1)
            ).astype(np.int32)
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, sizes_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query indices, fingerprint indices). A pair may be yielded once per block."""
        for block, (is_occupied, offsets, entries) in enumerate(self._tables):
            keys = _block(queries, block).astype(np.intp)
            hits = np.flatnonzero(is_occupied.take(keys))
            batch_size = max(
                _CANDIDATES_PER_BATCH // (1 + len(entries) // _BLOCK_VALUES), 1
            )
            for batch_start in range(0, len(hits), batch_size):
                query_indices = hits[batch_start : batch_start + batch_size]
                starts = offsets.take(keys.take(query_indices))
                sizes = offsets[1:].take(keys.take(query_indices)) - starts
                query_indices = np.repeat(query_indices, sizes)
                candidates = entries.take(concat_ranges(starts, sizes))
                distances = np.bitwise_count(
                    queries.take(query_indices) ^ self.fingerprints.take(candidates)
                )
                matches = np.flatnonzero(distances <= self.radius)
                yield query_indices[matches], candidates[matches]


def _block(fingerprints: np.ndarray, block_index: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block_index::NUM_BLOCKS]
