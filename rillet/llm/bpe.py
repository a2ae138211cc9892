"""BPE encoding by dynamic programming over prefixes, and decoding.

Merging pairs in rank order gives every prefix of a word exactly one last
token. So instead of merging, the encoder walks over the word once: an
automaton over the vocabulary reports the tokens that end at each position,
and the one that is compatible with the last token of the prefix before it is
stored. Following these tokens back from the word's end gives the exact ids.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, map_slices, tokenizer_file
from rillet.llm.words import Remembered, WordSplitter, byte_level, byte_symbols

_END_SHIFT = 0x1000  # the last symbol of a word is another symbol than the same byte elsewhere


class BpeCodec:
    """Encoder and decoder for a vocabulary file with merges and word ends."""

    def __init__(self, path: str):
        self.splitter = WordSplitter(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        vocabulary: dict[str, int] = model["vocab"]
        self.text_of = dict((i, t) for t, i in vocabulary.items()) | {i: t for t, i in self.splitter.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (rank, *pair))
        self.automaton = ahocorasick.Automaton()
        symbols = set(byte_symbols())
        for token, i in vocabulary.items():
            spelled = self._spelled(token)
            if symbols.issuperset(token.removesuffix(self.suffix)) and self._reachable(i):
                self.automaton.add_word(spelled, (i, len(spelled)))
        self.automaton.make_automaton()
        self.fits = Remembered(lambda pair: self.compatible(pair >> 32, pair & 0xFFFFFFFF), 48 << 20)
        self.remembered = Remembered(lambda word: struct.pack(f"<{len(ids := self.encode_word(word))}I", *ids), 96 << 20)

    def _spelled(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix):
            token = token.removesuffix(self.suffix)
            return token[:-1] + chr(ord(token[-1]) + _END_SHIFT)
        return token

    def _reachable(self, token: int) -> bool:
        """Whether merging a token's own text gives that token."""
        if token not in self.parts:
            return True
        rank, left, right = self.parts[token]
        return self.compatible(left, right, rank)

    def compatible(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether two tokens stay apart when their joint text is merged (up to rank ``before``).

        Undo the merges of both sides from the latest to the first. At every
        moment the tokens that touch at the border must not have been a pair
        that merges before the next event on either side.
        """
        until = len(self.rank) if before is None else before
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < until:
                return False
            left_made, right_made = self.parts.get(left), self.parts.get(right)
            if left_made is None and right_made is None:
                return True
            # Of equal pairs in a row the left one merges first, so a tie goes to the left side's past.
            if right_made is None or (left_made is not None and left_made[0] > right_made[0]):
                until, left = left_made[0], left_made[2]
            else:
                until, right = right_made[0] + 1, right_made[1]

    def encode_word(self, word: str) -> list[int]:
        if word in self.splitter.special:
            return [self.splitter.special[word]]
        spelled = self._spelled(byte_level(word) + self.suffix)
        # last[n] is the last token of the first n symbols, length[n] how many symbols it spells.
        last, length, fits = [-1] * (len(spelled) + 1), [0] * (len(spelled) + 1), self.fits
        for end, (token, size) in self.automaton.iter(spelled):
            end += 1
            if last[end] < 0 and (end == size or fits[last[end - size] << 32 | token]):
                last[end], length[end] = token, size
        ids, at = [], len(spelled)
        while at:
            ids.append(last[at])
            at -= length[at]
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.remembered.__getitem__, self.splitter.words(text or "")))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> BpeCodec:
    """The codec of a file, loaded once per Python worker."""
    return BpeCodec(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of every row.

    A null text counts as empty; an empty text has no ids and decodes to an
    empty text. Every row gives one row, also repeated ones and those with a
    null ``doc_id``. Other columns are not read.
    """
    path = tokenizer_file(tokenizer_path)

    def make():
        bpe = codec(path)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [bpe.encode(text) for text in batch.column("text").to_pylist()]
            decoded = pa.array(map(bpe.decode, ids), pa.string())
            return pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

        return step

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_slices(source, "text", make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the decoded text."""
    return encode_and_decode(docs, tokenizer_path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check sums of every document's token ids and of the text they decode to."""
    return token_digests(documents(spark, tables_dir))
