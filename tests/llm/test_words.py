import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_into_words
from tierforge.llm.words import (
    hash_normalised_words,
    shingles,
    iter_text_slices,
    hash_whitespace_tokens,
    count_values_per_run,
    hash_words_and_punctuation,
)

TEXTS = st.lists(
    st.none() | st.text("aAb \t\n\x0b\x00.éÉ “🚚", max_size=30), max_size=6
)


def assert_hashes_match_words(hashed, expected: list[list]) -> None:
    """Assert that word counts match and that words map one-to-one to hashes."""
    assert hashed.sizes.tolist() == [len(words) for words in expected]
    words = [word for text in expected for word in text]
    hashes = hashed.values.tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokenizers_match_reference_regexes(texts):
    array, texts = pa.array(["skipped", *texts], pa.string())[1:], [
        text or "" for text in texts
    ]
    whitespace_tokens = [split_into_words(text.replace("A", "a")) for text in texts]
    assert_hashes_match_words(hash_whitespace_tokens(array), whitespace_tokens)
    assert_hashes_match_words(
        hash_normalised_words(array),
        [re.findall("[abé🚚]+", text.lower()) for text in texts],
    )
    assert_hashes_match_words(
        hash_words_and_punctuation(array),
        [re.findall(r"[.\0]+|[^.\0 \t\n\v]+", text) for text in texts],
    )

    expected_shingles = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in whitespace_tokens
    ]
    assert_hashes_match_words(
        shingles(hash_whitespace_tokens(array), 3), expected_shingles
    )
    distinct, counts = count_values_per_run(hash_whitespace_tokens(array))
    assert (distinct.sizes.tolist(), counts.sum()) == (
        [len(set(words)) for words in whitespace_tokens],
        sum(map(len, whitespace_tokens)),
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * offset + "b" + "a" * (99 - offset) for offset in range(100)] + [
        "a" * 99,
        "a" * 100,
    ]
    assert_hashes_match_words(
        hash_whitespace_tokens(pa.array(variants)), [[word] for word in variants]
    )


def test_slices_cover_all_rows_in_order():
    texts = pa.array(["a" * 30, None, "b", "c" * 8, "d" * 8])
    assert [
        text
        for row_slice in iter_text_slices(texts, 10)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()
    assert len(list(iter_text_slices(texts, 10))) > 1
