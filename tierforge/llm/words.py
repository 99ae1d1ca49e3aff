"""Vectorised 64-bit hashing of words and shingles, computed directly on Arrow buffers."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
# Approximate bytes of text a task processes at a time, to bound memory usage. A longer text is never split.
SLICE_BYTES = 1 << 19

_WHITESPACE = string.whitespace.encode()
_LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
# Byte class lookup tables. A word is a run of bytes with the same non-zero class.
_NOT_SPACE = bytes(byte not in _WHITESPACE for byte in range(256))
_LETTER = bytes(byte in _LETTERS for byte in range(256))
_LETTER_OR_PUNCTUATION = bytes(
    0 if byte in _WHITESPACE else 1 if byte in _LETTERS else 2 for byte in range(256)
)
# UTF-8 encodings of Latin-1, general and CJK punctuation as (lead byte, maximum second byte, length).
_MULTIBYTE_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array with one run of values per text: run ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The run index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def run(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def heads(self, max_lengths: np.ndarray | int) -> "Ragged":
        """Truncate each run to at most ``max_lengths`` values."""
        sizes = np.minimum(self.sizes, max_lengths)
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to cumulative offsets, starting at 0 and ending at their sum."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a permutation of 64-bit values in which every input bit affects every output bit."""
    mixed = values + _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Hash tokens delimited by ASCII whitespace, lowercasing ASCII letters only."""
    encoded = to_utf8_bytes(pc.ascii_lower(texts))
    return _hash_runs(encoded, _classify_bytes(encoded, _NOT_SPACE))


def hash_normalised_words(texts: pa.Array) -> Ragged:
    """Hash lowercased alphanumeric runs, so that case, spacing and punctuation are ignored."""
    encoded = to_utf8_bytes(pc.utf8_lower(texts))
    classes = _classify_bytes(encoded, _LETTER)
    for lead_byte, max_second_byte, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(encoded.values == lead_byte)
        classes[
            positions[encoded.values[positions + 1] <= max_second_byte, None]
            + np.arange(length)
        ] = 0
    return _hash_runs(encoded, classes)


def hash_words_and_punctuation(texts: pa.Array) -> Ragged:
    """Hash alphanumeric runs and ASCII punctuation runs without normalising them."""
    encoded = to_utf8_bytes(texts)
    return _hash_runs(encoded, _classify_bytes(encoded, _LETTER_OR_PUNCTUATION))


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    n_windows = max(len(words) - width + 1, 0)
    combined = words[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += words[offset : offset + n_windows]
    return splitmix64(combined)


def shingles(words: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Return each text's shingle hashes in order.

    A text with fewer than ``width`` words is padded to one shingle, and a text with no words produces none.
    """
    sizes = words.sizes
    padding = np.maximum(width - sizes, 0)
    padded = (
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        if padding.any()
        else words.values
    )
    counts = np.where(sizes > 0, sizes + padding - width + 1, 0)
    return Ragged(hash_windows(padded, width), sizes_to_offsets(sizes + padding)).heads(
        counts
    )


def count_values_per_run(runs: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each run's distinct values in ascending order, and their counts within the run."""
    values = runs.values.copy()
    for start, end in pairwise(runs.offsets.tolist()):
        values[start:end].sort()
    boundaries = _find_run_boundaries(values, runs.offsets)
    return (
        Ragged(values[boundaries[:-1]], np.searchsorted(boundaries, runs.offsets)),
        boundaries[1:] - boundaries[:-1],
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split the rows into consecutive slices of roughly ``target_bytes`` bytes of text."""
    end_offsets = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64
    )
    boundaries = _find_run_boundaries(
        end_offsets // target_bytes, np.array([0, len(texts)])
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice of rows at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
            or [func(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it once for a filter and again for the projection.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)


def _classify_bytes(encoded: Ragged, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(encoded.values).translate(lookup_table), np.uint8)


def _find_run_boundaries(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions where the value changes, merged with ``offsets``, which must include both ends."""
    is_boundary = np.empty(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _hash_runs(encoded: Ragged, classes: np.ndarray) -> Ragged:
    """Hash each word in eight-byte chunks. Most words fit in the first chunk."""
    boundaries = _find_run_boundaries(classes, encoded.offsets)
    word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    lengths = boundaries[word_runs + 1] - starts
    padded = np.concatenate([encoded.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(classes), "<u8", padded, strides=(1,))
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunks = (
        uint64_view[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, splitmix64(splitmix64(chunks) + offsets.view(np.uint64))
    )
    return Ragged(
        splitmix64(hashes + lengths.view(np.uint64)),
        np.searchsorted(starts, encoded.offsets),
    )
