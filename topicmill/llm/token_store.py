"""On-disk storage of token ids, compressed per document with a shared Zstandard dictionary.

A store is a folder containing:

- ``dictionary.bin``: the dictionary, trained on serialized ids.
- ``frames/*.zst``: a skippable frame with the dictionary's SHA-256, then one frame per document
  in ascending ``doc_id`` order. A frame holds little-endian unsigned ids of 16 or 32 bits.
- ``index/``: Parquet rows of ``doc_id, n_tokens, file, offset, size`` and ``start``, the total
  token count of all preceding documents.
- ``_manifest.json``: the dictionary's SHA-256, the id type and totals. It is written last.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from topicmill.errors import InvalidInput
from topicmill.llm.dictionaries import train_dictionary
from topicmill.llm.frames import (
    WorkerSingleton,
    MaterializedTable,
    stratified_sample,
    select_id_and_text,
    deduplicate_by_id,
)
from topicmill.llm.texts import (
    CHUNK_BYTES,
    as_binaries,
    lengths_to_bounds,
    chunk_slices,
)
from topicmill.llm.tokenizer import Tokenizer
from topicmill.operators.ranking import assign_offsets
from topicmill.sources import filesystem

_SAMPLE_BLOCK_BYTES = 4096
# Zstandard's skippable frame magic number, followed by the length of a SHA-256 digest.
_SKIPPABLE_FRAME = struct.pack("<II", 0x184D2A50, 32)
_FRAME_INDEX_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, file STRING, offset BIGINT, size BIGINT"
)


@dataclass(frozen=True)
class _TokenSerializer:
    """Tokenizes texts and serializes their token ids to bytes."""

    tokenizer: WorkerSingleton
    end_id: int
    id_type: str

    def chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
        for batch in batches:
            tokenizer = self.tokenizer.value
            for chunk in chunk_slices(batch["text"]):
                ids, bounds = tokenizer.encode_documents(
                    batch["text"][chunk], self.end_id
                )
                ids = ids.astype(self.id_type)
                yield batch["doc_id"][chunk], [
                    ids[start:end].tobytes() for start, end in pairwise(bounds)
                ]

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = _SAMPLE_BLOCK_BYTES
        for _, payloads in self.chunks(batches):
            blocks = [
                ids[offset : offset + size]
                for ids in payloads
                for offset in range(0, len(ids), size)
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.binary())})


@dataclass(frozen=True)
class _FrameFiles:
    """Reads and writes Zstandard frame files from within Spark tasks."""

    uri: str
    dictionary: bytes
    id_type: str

    def _header(self) -> bytes:
        return _SKIPPABLE_FRAME + hashlib.sha256(self.dictionary).digest()

    def write(
        self, chunks: Iterator[tuple[pa.Array, list[bytes]]], level: int
    ) -> Iterator[pa.RecordBatch]:
        """Write one file per task attempt. Only the successful attempt's file is indexed."""
        if (first_chunk := next(chunks, None)) is None:
            return
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        name = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as file:
            file.write(self._header())
            for doc_ids, payloads in chain([first_chunk], chunks):
                frames = [compressor.compress(ids) for ids in payloads]
                sizes = np.array([len(frame) for frame in frames])
                offsets = file.tell() + lengths_to_bounds(sizes)[:-1]
                file.write(b"".join(frames))
                n_tokens = [
                    len(ids) // np.dtype(self.id_type).itemsize for ids in payloads
                ]
                yield pa.record_batch(
                    [doc_ids, n_tokens, [name] * len(frames), offsets, sizes],
                    ["doc_id", "n_tokens", "file", "offset", "size"],
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decompress the frames for the given index rows, coalescing reads of adjacent frames."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        fs, folder = FileSystem.from_uri(self.uri)
        header = self._header()
        for run in chain.from_iterable(map(_group_adjacent_frames, batches)):
            bounds = lengths_to_bounds(run["size"].to_numpy())
            with fs.open_input_file(f"{folder}/{run['file'][0]}") as file:
                if file.read_at(len(header), 0) != header:
                    raise InvalidInput(
                        f"{run['file'][0]} was written with another dictionary"
                    )
                frames = file.read_at(bounds[-1], run["offset"][0].as_py())
            payloads = [
                decompressor.decompress(frames[start:end])
                for start, end in pairwise(bounds)
            ]
            ids = np.frombuffer(b"".join(payloads), self.id_type)
            n_tokens = np.array([len(payload) for payload in payloads]) // ids.itemsize
            uint32_ids = as_binaries(
                ids.astype("<u4"), 4 * lengths_to_bounds(n_tokens)
            ).cast(pa.binary())
            decoded = {"n_tokens": n_tokens, "ids": uint32_ids}
            yield pa.record_batch(
                {"doc_id": run["doc_id"], "start": run["start"], **decoded}
            )


def _group_adjacent_frames(places: pa.RecordBatch) -> list[pa.RecordBatch]:
    file_ids = places["file"].dictionary_encode().indices.to_numpy()
    offsets = places["offset"].to_numpy()
    sizes = places["size"].to_numpy()
    breaks = (
        np.diff(file_ids)
        | (np.diff(offsets) - sizes[:-1])
        | np.diff(offsets // CHUNK_BYTES)
    )
    bounds = [0, *(np.flatnonzero(breaks) + 1).tolist(), len(places)]
    return [places[start:end] for start, end in pairwise(bounds) if end > start]


class TokenStore:
    """Reads a completed token store. The dictionary's checksum is verified on open."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.facts = filesystem.require_manifest(
            spark, folder, "dictionary_sha256", "token store"
        )
        dictionary = filesystem.read_bytes(spark, f"{folder}/dictionary.bin")
        if hashlib.sha256(dictionary).hexdigest() != self.facts["dictionary_sha256"]:
            raise InvalidInput(
                f"the dictionary in {folder} is not the one that was written"
            )
        uri = filesystem.qualify_path(spark, f"{folder}/frames")
        self._files = _FrameFiles(uri, dictionary, self.facts["id_type"])
        self.index = spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, start BIGINT").parquet(
            f"{folder}/index"
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

        If a ``predicate`` on the index is given, only the frames of matching documents are read.
        """
        index_rows = self.index if predicate is None else self.index.where(predicate)
        return index_rows.mapInArrow(
            self._files.read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    definition: str,
    end_id: int,
    *,
    sample_size: int = 2000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
) -> TokenStore:
    """Tokenize every document, append ``end_id`` and write a store to a new or empty folder.

    The dictionary is trained on at most ``sample_size`` blocks of 4 KiB, from as many documents.
    Each task then writes one ``doc_id`` range, so executors need PyArrow access to the folder.

    A null or empty text is stored as just ``end_id``, and each text is one frame regardless of
    length. Rows are deduplicated with ``deduplicate_by_id``, and other columns are ignored. Empty
    input yields an empty store.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(select_id_and_text(docs))
    if filesystem.list_child_names(spark, folder):
        raise InvalidInput(f"{folder} is not empty")
    max_token_id = max(end_id, *Tokenizer(definition).library.get_vocab().values())
    tokenizer = WorkerSingleton(spark, lambda: Tokenizer(definition))
    serializer = _TokenSerializer(
        tokenizer, end_id, "<u2" if max_token_id < 1 << 16 else "<u4"
    )

    sample = stratified_sample(docs, lit(0), {0: docs.count()}, sample_size)
    blocks = sample.mapInArrow(serializer.blocks, "block BINARY")
    sampled_blocks = blocks.orderBy(xxhash64("block")).limit(sample_size).collect()
    dictionary = train_dictionary(
        [bytes(row.block) for row in sampled_blocks], dictionary_bytes, level
    )
    filesystem.write_bytes(spark, f"{folder}/dictionary.bin", dictionary)

    uri = filesystem.qualify_path(spark, f"{folder}/frames")
    files = _FrameFiles(uri, dictionary, serializer.id_type)
    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index_rows = sorted_docs.mapInArrow(
        lambda batches: files.write(serializer.chunks(batches), level),
        _FRAME_INDEX_SCHEMA,
    )
    frame_index = MaterializedTable(index_rows, "places", n_tokens=F.sum("n_tokens"))
    assign_offsets(frame_index.rows, ["doc_id"], "start", "n_tokens").write.parquet(
        f"{folder}/index"
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": serializer.id_type,
        "end_id": end_id,
        "n_documents": frame_index.n_rows,
        "n_tokens": frame_index.figures["n_tokens"] or 0,
    }
    filesystem.write_manifest(spark, folder, manifest)
    frame_index.discard()
    return TokenStore(spark, folder)
