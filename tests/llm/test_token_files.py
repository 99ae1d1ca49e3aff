import io
import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text
from tests.support import assert_rows
from tierforge import WriteRefused
from tierforge.llm import encoding
from tierforge.llm.elias_fano import EliasFano
from tierforge.llm.token_files import TokenShard, read_token_files, write_token_files

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    " ",
    " ",
    "　",
    "a",
    "The",
    "'s",
    "7",
    ".",
    ",",
    "é",
    "🚚",
    "<|endoftext|>",
]


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=600))
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(sorted(values), np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_encodes_boundaries_in_near_optimal_space():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 900, 50_000))
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < math.log2(900) + 2.3
    assert (encoded.select(np.arange(0, 50_000, 7)) == boundaries[::7]).all()
    with pytest.raises(IndexError):
        encoded.select(np.array([50_000]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_tokenization(
    tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    rng = np.random.default_rng(0)
    encoder = encoding.TextEncoder((tokenizer_dir / name).read_text())
    for count in (0, 1, 300, 300, 300):
        texts = [
            None,
            "",
            *(
                "".join(rng.choice(TEXT_FRAGMENTS, rng.integers(25)))
                for _ in range(count)
            ),
        ]
        ids = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.run(row).tolist() for row in range(len(texts))] == expected


def test_token_files_round_trip_all_documents_in_order(
    spark, many_partitions, tokenizer_dir, tmp_path
):
    tokenizer_file = str(tokenizer_dir / "byte_bpe_50k.json")
    output_dir = tmp_path / "token files"
    rows = [
        (None, "no id"),
        (-(2**63), None),
        (0, ""),
        (1, "a tie"),
        (1, "a tie"),
        (1, "b tie"),
        (2, random_text(0, 30_000)),
    ]
    rows += [(doc_id, random_text(doc_id, 3)) for doc_id in range(10, 3_500)] + [
        (2**63 - 1, "é🚚")
    ]
    write_token_files(documents(spark, rows), str(output_dir), tokenizer_file)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, ids, offset in zip(rows, encoded_docs, offsets)
    ]
    assert_rows(read_token_files(spark, str(output_dir)), expected)
    shards = sorted(output_dir.glob("*.bin"))
    assert len(shards) == 3
    assert np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist() == [
        token_id for ids in encoded_docs for token_id in ids
    ]
    assert TokenShard(str(output_dir), 0)[6].tolist() == encoded_docs[6]
    with pytest.raises(WriteRefused, match="not empty"):
        write_token_files(documents(spark, rows), str(output_dir), tokenizer_file)


def test_empty_input_writes_empty_manifest(spark, tokenizer_dir, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), str(tokenizer_dir / "byte_bpe_50k.json")
    )
    assert_rows(read_token_files(spark, str(tmp_path)), [])
