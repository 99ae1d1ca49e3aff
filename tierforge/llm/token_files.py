"""Store a corpus as binary token files with Elias-Fano encoded document boundaries.

A folder contains shards in ascending ``doc_id`` order:

- ``shard-N.bin``: the concatenated token IDs of the shard's documents, little-endian, two bytes each if the vocabulary
  fits and four otherwise. It has no header, so a trainer can memory-map it.
- ``shard-N.idx``: a header, followed by the document boundaries and document IDs as two Elias-Fano sequences.
- ``manifest``: a Parquet table listing each shard and its global token offset. It is written last, so a folder
  without it is incomplete.

Writes are idempotent: a retried task writes the same bytes to the same paths, and each file is renamed to its final
path only once it is complete.
"""

import io
import re
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierforge.errors import WriteRefused
from tierforge.filesystem import FileSystem
from tierforge.llm.elias_fano import EliasFano
from tierforge.llm.encoding import TextEncoder
from tierforge.llm.frames import add_running_totals
from tierforge.llm.words import Ragged, sizes_to_offsets, iter_text_slices
from tierforge.tables.scratch import materialize

_MAGIC = b"TFEF0001"
# Magic number, bytes per token ID, number of leading documents with a null doc_id, minimum doc_id.
_HEADER = "<8sIIq"
_TEXT_BYTES_PER_BATCH = 2 << 20
_DOCUMENTS_PER_BATCH = 1 << 10
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, eos_token_id: int = 0
) -> None:
    """Tokenize each text in full, append ``eos_token_id``, and write the shards and manifest to an empty ``folder``.

    Documents are range-partitioned and sorted. Each task streams its partition to storage as one shard, so
    ``spark.sql.shuffle.partitions`` controls shard size. A null or empty text produces only the EOS token. Rows with a
    null ``doc_id`` come first, and rows with duplicate IDs are all written, ordered by text. Empty input produces an
    empty manifest.
    """
    fs = FileSystem(docs.sparkSession, folder)
    if fs.names(folder):
        raise WriteRefused(f"{folder} is not empty")
    fs.make_folder(folder)
    folder, tokenizer_json = fs.qualify(folder), Path(tokenizer_file).read_text(
        encoding="utf-8"
    )
    id_bytes = (
        2
        if max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = TextEncoder(tokenizer_json)
        doc_ids = []
        lengths = []
        with _create(_shard_path(folder, shard, "bin")) as stream:
            for batch in chain([first_batch], batches):
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                    tokens = encoder.encode(batch["text"][row_slice])
                    stream.write(
                        np.insert(
                            tokens.values.astype(f"<u{id_bytes}"),
                            tokens.offsets[1:],
                            eos_token_id,
                        )
                    )
                    lengths.append(tokens.sizes + 1)
        boundaries = sizes_to_offsets(np.concatenate(lengths))
        with _create(_shard_path(folder, shard, "idx")) as stream:
            stream.write(
                _serialise_index(pa.concat_arrays(doc_ids), boundaries, id_bytes)
            )
        yield pa.record_batch(
            {
                "shard": [shard],
                "n_documents": [len(boundaries) - 1],
                "n_tokens": boundaries[-1:],
            }
        )

    texts_df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Including a text prefix lets rows with the same ID span partitions while keeping the sampled keys short.
    sorted_df = texts_df.repartitionByRange(
        "doc_id", F.substring("text", 1, 32)
    ).sortWithinPartitions("doc_id", "text")
    shards_df = materialize(
        sorted_df.mapInArrow(write_shard, "shard long, n_documents long, n_tokens long")
    )
    add_running_totals(shards_df, ["shard"], start="n_tokens").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document.

    ``start`` is the document's global token offset, and ``ids`` holds its token IDs as little-endian 32-bit integers.
    """
    folder = FileSystem(spark, folder).qualify(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, starts, tokens in TokenShard(folder, entry["shard"]).scan():
                buffers = [
                    None,
                    *map(
                        pa.py_buffer,
                        (
                            4 * tokens.offsets.astype(np.int32),
                            tokens.values.astype("<u4"),
                        ),
                    ),
                ]
                packed_ids = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + starts,
                        "n_tokens": tokens.sizes,
                        "ids": packed_ids,
                    }
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "shard"
    )
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for one shard, used by tasks and data loaders. Only the index is held in memory."""

    def __init__(self, folder: str, shard: int):
        fs, path = _resolve_filesystem(_shard_path(folder, shard, "idx"))
        with fs.open_input_file(path) as stream:
            index = io.BytesIO(stream.read())
        magic, self._id_bytes, self._unnamed, self._least_id = struct.unpack(
            _HEADER, index.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError(f"{path} is no token index")
        self._boundaries = EliasFano.read(index)
        self._id_steps = EliasFano.read(index)
        self._files, self._path = _resolve_filesystem(_shard_path(folder, shard, "bin"))

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token IDs of the document at ``position`` in the shard."""
        with self._files.open_input_file(self._path) as stream:
            return self._read(
                stream,
                *self._boundaries.select(np.array([position, position + 1])).tolist(),
            )

    def doc_ids(self, positions: np.ndarray) -> pa.Array:
        is_null = positions < self._unnamed
        id_offsets = np.zeros(len(positions), np.uint64)
        id_offsets[~is_null] = self._id_steps.select(
            positions[~is_null] - self._unnamed
        )
        return pa.array(id_offsets.view(np.int64) + self._least_id, mask=is_null)

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, Ragged]]:
        """Yield all documents in bounded batches of (document IDs, token offsets within the shard, tokens)."""
        batch_start = 0
        with self._files.open_input_file(self._path) as stream:
            while batch_start < len(self):
                positions = np.arange(
                    batch_start, min(batch_start + _DOCUMENTS_PER_BATCH, len(self)) + 1
                )
                bounds = self._boundaries.select(positions).view(np.int64)
                bounds = bounds[
                    : np.searchsorted(bounds, bounds[0] + _TOKENS_PER_BATCH) + 1
                ]
                tokens = Ragged(
                    self._read(stream, bounds[0], bounds[-1]), bounds - bounds[0]
                )
                yield self.doc_ids(positions[: len(bounds) - 1]), bounds[:-1], tokens
                batch_start += len(bounds) - 1

    def _read(self, stream: pa.NativeFile, start: int, end: int) -> np.ndarray:
        data = stream.read_at(
            int(end - start) * self._id_bytes, int(start) * self._id_bytes
        )
        return np.frombuffer(data, f"<u{self._id_bytes}", end - start)


def _serialise_index(doc_ids: pa.Array, boundaries: np.ndarray, id_bytes: int) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    min_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    header = struct.pack(_HEADER, _MAGIC, id_bytes, doc_ids.null_count, min_doc_id)
    id_offsets = (non_null_ids - min_doc_id).view(np.uint64)
    return (
        header
        + EliasFano.encode(boundaries).to_bytes()
        + EliasFano.encode(id_offsets).to_bytes()
    )


def _shard_path(folder: str, shard: int, suffix: str) -> str:
    return f"{folder}/shard-{shard:07d}.{suffix}"


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a local path or Hadoop-qualified URI to an Arrow filesystem and the path within it."""
    uri_match = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL)
    if not uri_match:
        return arrow_fs.LocalFileSystem(), path
    scheme, authority, uri_path = uri_match.groups("")
    fs, base_path = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme.startswith('s3') else scheme}://{authority}/"
    )
    return fs, base_path.rstrip("/") + uri_path


@contextmanager
def _create(qualified: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(qualified)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)
