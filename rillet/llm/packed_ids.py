"""Token ids in files of fixed-width bits.

A file holds the ids of consecutive documents. Every id takes the fewest bits
that the vocabulary needs. Ids are packed in blocks; a block starts at a whole
byte, so any range of ids is read by seeking to its blocks and unpacking them
with numpy.

Layout, all integers little-endian: the packed blocks; the byte offset of each
block (int64); for each document its id, a flag that is 0 for a null id, and
the file's ids up to its end (int64 each); then five int64: number of blocks,
number of documents, bits per id, ids per block, and the format's mark.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, map_slices, slices, tokenizer_file
from rillet.llm.words import Remembered, WordSplitter, byte_level
from rillet.session import fresh_dir, ship_package

MARK = 0x3153444944454B50
BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide numbers, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    one_per_bit = (ids.astype("<u4")[:, None] >> np.arange(bits, dtype="<u4")) & 1
    return np.packbits(one_per_bit.astype(np.uint8), axis=None, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits == 16:
        return np.frombuffer(data, "<u2", count).astype("<u4")
    one_per_bit = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    return (one_per_bit.reshape(count, bits).astype("<u4") << np.arange(bits, dtype="<u4")).sum(axis=1, dtype="<u4")


class PackedWriter:
    """Write documents one after the other; only one block is held in memory."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.rest: list[np.ndarray] = []
        self.waiting = self.written = self.bytes = 0
        self.blocks: list[int] = []
        self.index: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.waiting += len(ids)
        self.index.append((doc_id or 0, int(doc_id is not None), self.written + self.waiting))
        if self.waiting >= BLOCK_IDS:
            waiting = np.concatenate(self.rest)
            whole = len(waiting) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._block(waiting[at:at + BLOCK_IDS])
            self.rest, self.waiting = [waiting[whole:]], len(waiting) - whole

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.blocks.append(self.bytes)
        self.stream.write(data)
        self.bytes += len(data)
        self.written += len(ids)

    def close(self) -> None:
        if self.waiting:
            self._block(np.concatenate(self.rest))
        self.stream.write(np.array(self.blocks, "<i8").tobytes())
        self.stream.write(np.array(self.index, "<i8").tobytes())
        self.stream.write(np.array([len(self.blocks), len(self.index), self.bits, BLOCK_IDS, MARK], "<i8").tobytes())


class PackedReader:
    """Random access to the ids of a file, given an open file that can seek."""

    def __init__(self, stream, size: int):
        self.stream = stream
        stream.seek(size - 40)
        n_blocks, n_docs, self.bits, self.per_block, mark = np.frombuffer(stream.read(40), "<i8").tolist()
        if mark != MARK:
            raise ValueError("not a file of packed ids")
        stream.seek(size - 40 - 24 * n_docs - 8 * n_blocks)
        self.end_of_blocks = size - 40 - 24 * n_docs - 8 * n_blocks
        self.blocks = np.frombuffer(stream.read(8 * n_blocks), "<i8")
        index = np.frombuffer(stream.read(24 * n_docs), "<i8").reshape(n_docs, 3)
        self.doc_ids, self.known, self.ends = index[:, 0], index[:, 1].astype(bool), index[:, 2]
        self._held: tuple[int, np.ndarray] = -1, np.empty(0, "<u4")

    def _block(self, k: int) -> np.ndarray:
        if self._held[0] != k:
            total = int(self.ends[-1])
            stop = int(self.blocks[k + 1]) if k + 1 < len(self.blocks) else self.end_of_blocks
            self.stream.seek(int(self.blocks[k]))
            data = self.stream.read(stop - int(self.blocks[k]))
            self._held = k, unpack(data, self.bits, min(self.per_block, total - k * self.per_block))
        return self._held[1]

    def pieces(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``stop`` of the file, block by block."""
        while start < stop:
            k = start // self.per_block
            end = min(stop, (k + 1) * self.per_block)
            yield self._block(k)[start - k * self.per_block:end - k * self.per_block]
            start = end

    def document(self, n: int) -> np.ndarray:
        """The ids of the file's n-th document."""
        start = int(self.ends[n - 1]) if n else 0
        return np.concatenate([np.empty(0, "<u4"), *self.pieces(start, int(self.ends[n]))])


class LibraryEncoder:
    """Texts to ids with the tokenizers library, which is asked once per word."""

    def __init__(self, path: str):
        self.splitter = WordSplitter(path)
        self.model = self.splitter.tokenizer.model
        self.remembered = Remembered(self._word, 96 << 20)

    def _word(self, word: str) -> bytes:
        special = self.splitter.special.get(word)
        ids = [t.id for t in self.model.tokenize(byte_level(word))] if special is None else [special]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.remembered.__getitem__, self.splitter.words(text or "")))


@lru_cache(maxsize=2)
def _encoder(path: str) -> LibraryEncoder:
    """One encoder, with its memory, per Python worker."""
    return LibraryEncoder(path)


def encoded(docs: DataFrame, path: str, bits: int, end_id: int) -> DataFrame:
    """``doc_id`` and the packed ids of each text, with ``end_id`` appended, and their number."""

    def make():
        encoder = _encoder(path)
        end = np.array([end_id], "<u4").tobytes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, packed = [], []
            for text in batch.column("text").to_pylist():
                ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                counts.append(len(ids))
                packed.append(pack(ids, bits))
            return pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n", "packed"])

        return step

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(source, "text", make, "doc_id long, n long, packed binary")


def write_packed(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Tokenize every text and write the ids to ``folder`` in ascending order of ``doc_id``.

    Returns one row per file in that order: ``part``, ``path``, ``n_docs``,
    ``n_ids`` and ``start``, the number of ids in the files before it. A null
    text counts as empty and holds the end id alone. Null ids come first;
    rows with the same id lie next to each other. A task that is repeated
    writes a new file, and only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    path = tokenizer_file(tokenizer_path)
    bits = max(1, (max(WordSplitter(path).tokenizer.get_vocab_size() - 1, end_id)).bit_length())
    # Ranges come from the id column alone, so no text is read or tokenized twice.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("long").alias("doc_id")).approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = sorted({int(c) for c in cuts})
    placed = encoded(docs, path, bits, end_id).repartitionById(len(cuts) + 1, _range_of("doc_id", cuts)).sortWithinPartitions("doc_id", "packed")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/{uuid.uuid4().hex}.ids"
        writer = stream = first = None
        for batch in batches:
            for piece in slices(batch, "packed"):
                for doc_id, n, data in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "n", "packed")), strict=True):
                    if writer is None:
                        stream, first = store.open_output_stream(name), doc_id
                        writer = PackedWriter(stream, bits)
                    writer.add(doc_id, unpack(data, bits, n))
        if writer:
            writer.close()
            stream.close()
            columns = [pa.array([x]) for x in (name, len(writer.index), writer.written)]
            yield pa.record_batch([pa.array([first], pa.int64()), *columns], ["first_id", "path", "n_docs", "n_ids"])

    ship_package(spark)
    files = sorted(placed.mapInArrow(write, "first_id long, path string, n_docs long, n_ids long").collect(), key=lambda r: (r.first_id is not None, r.first_id))
    starts = np.cumsum([0, *(r.n_ids for r in files)]).tolist()
    rows = [(k, r.path, r.n_docs, r.n_ids, start) for k, (r, start) in enumerate(zip(files, starts, strict=False))]
    return spark.createDataFrame(rows, "part int, path string, n_docs long, n_ids long, start long")


def _range_of(column: str, cuts: list[int]) -> F.Column:
    """How many of the ascending ``cuts`` are at or below the value; 0 for null."""
    if not cuts:
        return F.lit(0)
    ordered = F.array(*map(F.lit, cuts))
    return F.coalesce(F.size(F.filter(ordered, lambda cut: cut <= F.col(column))), F.lit(0))


def read_packed(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and the ids' unsigned CRC-32."""
    n = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                size = store.get_file_info(row["path"]).size
                with store.open_input_file(row["path"]) as stream:
                    reader = PackedReader(stream, size)
                    starts = np.concatenate([[0], reader.ends[:-1]]).astype(np.int64)
                    sums = np.zeros(len(starts), np.int64)
                    for k, (start, stop) in enumerate(zip(starts.tolist(), reader.ends.tolist(), strict=True)):
                        for ids in reader.pieces(start, stop):
                            sums[k] = zlib.crc32(ids.tobytes(), int(sums[k]))
                    yield pa.record_batch(
                        [pa.array(reader.doc_ids, mask=~reader.known), pa.array(starts + row["start"]), pa.array(reader.ends - starts), pa.array(sums)],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    ship_package(files.sparkSession)
    return files.repartitionById(n, F.col("part")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to packed files in the shared folder, and describe each document from them."""
    folder = fresh_dir(spark, "packed-ids")
    return read_packed(write_packed(documents(spark, tables_dir), folder), folder)
