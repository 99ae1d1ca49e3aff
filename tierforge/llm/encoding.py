"""Batch encoding of texts to token ids, using a serialised tokenizer from the ``tokenizers`` library."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tierforge.llm.words import Ragged, to_utf8_bytes

# A task clears its cache when the cached segments and their token ids exceed this size.
MEMO_BYTES = 32 << 20
_PIECES_PER_CALL = 512
# UTF-8 lead bytes that cannot start a whitespace character. Multi-byte spaces start with the four excluded bytes.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE always starts a token at the last whitespace before a word, and at a full stop or comma after a
    letter. With such a tokenizer, texts are split at those boundaries and each distinct segment is encoded once and
    cached. Any other tokenizer encodes the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = _get_token_byte_lengths(config)
        # Added tokens are split out first, so whitespace before one is trailing, not the start of a word.
        self._begins_word = _IS_WORD_START.copy()
        self._begins_word[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, treating null as an empty string."""
        if self._token_bytes is None:
            ids = self._tokenize(pc.fill_null(texts, ""))
            return Ragged(ids.flatten().to_numpy(), ids.offsets.to_numpy())
        data, offsets = to_utf8_bytes(texts)
        is_boundary = self._word_gaps(data, offsets)
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        is_boundary[before_punct[_IS_LETTER[data[before_punct]]] + 1] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _build_string_array(data, boundaries).dictionary_encode()
        ids = self._recall(segments.dictionary).take(segments.indices)
        return Ragged(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _recall(self, segments: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        # Probe with the cached segments so that the hash table is built on the smaller input batch.
        matches = pc.fill_null(pc.index_in(self._pieces, segments), -1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, segments.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(segments.take(misses))]
        )
        return self._ids.take(cache_indices)

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Encode segments in chunks. One that starts with a word separator cannot merge with the previous segment."""
        data, offsets = to_utf8_bytes(segments)
        is_chunk_boundary = ~self._word_gaps(data, offsets)[offsets]
        is_chunk_boundary[::_PIECES_PER_CALL] = True
        ids = self._tokenize(
            _build_string_array(data, offsets[is_chunk_boundary])
        ).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _word_gaps(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag each space or line feed directly before a word in the same text. The mask includes the end offset."""
        is_separator = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_separator[spaces[self._begins_word[data[spaces + 1]]]] = True
        is_separator[offsets - 1] = False
        return is_separator

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length for a plain byte-level BPE, or None if texts cannot be split safely."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or "merges" not in model
        or any(map(model.get, unsupported_options))
    ):
        return None
    spans_boundary = (
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in added_tokens
    )
    if any(spans_boundary) or not model["vocab"].keys() >= set(
        pre_tokenizers.ByteLevel.alphabet()
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
