"""SentencePiece encoding by a table of last tokens, and decoding.

A merge-type SentencePiece model joins neighbouring pieces, the best-scored
pair first. What comes out for a prefix of a text always ends in the same
token, whatever follows. So the encoder fills a table with each prefix's last
token: an automaton over the vocabulary reports the pieces that end at each
position, and the one that stays apart from the last token of the prefix
before it is stored. The ids are read from the end of the table backwards.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rillet.llm.batches import documents, map_slices, tokenizer_file
from rillet.llm.words import Remembered

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: No piece holds a line feed, or a space after another character, so these runs are encoded one by one.
_RUN = re.compile(r" *[^ \n]+| +|\n")
#: Bytes that a worker may use for the ids of runs it has met, and as many for tested pairs.
_MEMORY = 64 << 20


class PieceCodec:
    """Encoder and decoder for a merge-type model with byte fallback and no normalisation."""

    def __init__(self, path: str):
        self.processor = model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.spelled = {i: model.id_to_piece(i).replace(SPACE, " ") for i in ids}
        if any(" " in text.lstrip(" ") or ("\n" in text and len(text) > 1) for text in self.spelled.values()):
            raise ValueError("the model has pieces that reach over a space or a line feed")
        self.ids = {text: i for i, text in self.spelled.items()}
        self.cost = {text: -model.get_score(i) for i, text in self.spelled.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.made, self.automaton = {}, ahocorasick.Automaton()
        for i, text in self.spelled.items():
            try:
                self.made[i] = self.last_merge(i)
            except ValueError:
                continue
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        # Characters without a piece never merge; they become bytes.
        known = "".join(re.escape(text) for text in self.spelled.values() if len(text) == 1)
        self.known_or_not = re.compile(f"([{known}]+)|[^{known}]+")
        self.fits = Remembered(lambda pair: self.apart(pair >> 32, pair & 0xFFFFFFFF), _MEMORY)
        self.remembered = Remembered(lambda run: struct.pack(f"<{len(ids := self.encode_run(run))}i", *ids), _MEMORY)

    def last_merge(self, token: int) -> tuple[float, int, int] | None:
        """Cost and parts of the merge that makes a token out of its own text; None for a single character.

        The best pair is merged first, of equal ones the leftmost. A piece
        that does not come out of its own text this way raises ``ValueError``.
        """
        parts = list(self.spelled[token])
        if len(parts) == 1:
            return None
        while True:
            cost, at = min((self.cost.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if cost == np.inf:
                raise ValueError(f"piece {token} is never made")
            if len(parts) == 2:
                return cost, self.ids[parts[0]], self.ids[parts[1]]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens come out again when their joint text is merged.

        Undo the merges of both sides from the latest to the first. At every
        moment the tokens that touch at the border must not have been a pair
        that merges before the next event on either side. A row of tokens comes
        out of its whole text if each two neighbours do.
        """
        until, spelled, cost, made = np.inf, self.spelled, self.cost, self.made
        left_made, right_made = made[left], made[right]
        while True:
            joint = cost.get(spelled[left] + spelled[right])
            if joint is not None and joint < until:
                return False
            if left_made is None and right_made is None:
                return True
            # Of equal pairs the left one merges first, so a tie goes to the left side's past.
            if right_made is None or (left_made is not None and left_made[0] > right_made[0]):
                until, left = left_made[0], left_made[2]
                left_made = made[left]
            else:
                until, right = np.nextafter(right_made[0], np.inf), right_made[1]
                right_made = made[right]

    def encode_run(self, run: str) -> list[int]:
        ids: list[int] = []
        for part in self.known_or_not.finditer(run):
            ids += self._backwards(part[0]) if part[1] else map(self.byte_ids.__getitem__, part[0].encode())
        return ids

    def _backwards(self, text: str) -> list[int]:
        if (whole := self.ids.get(text)) in self.made:
            return [whole]
        # last[n] is the last token of the text up to character n, length[n] how many characters it spells.
        last, length, fits, found = [0] * len(text), [0] * len(text), self.fits, -1
        for end, (token, size) in self.automaton.iter(text):
            if end != found and (end < size or fits[last[end - size] << 32 | token]):
                last[end], length[end], found = token, size, end
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= length[at]
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, without an end id."""
        return self.encode_spelled(" " + text) if text else np.empty(0, "<i4")

    def encode_spelled(self, text: str) -> np.ndarray:
        """The ids of a text as it is, without a space put before it."""
        return np.frombuffer(b"".join(map(self.remembered.__getitem__, _RUN.findall(text.replace(SPACE, " ")))), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The codec of a file, loaded once per Python worker."""
    return PieceCodec(path)


def model_file(path: str | None) -> str:
    return tokenizer_file(path, "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (with an end id) and ``decoded`` text of every row.

    A null text counts as empty; an empty text has the end id only and decodes
    to an empty text. Every row gives one row, also repeated ones and those with
    a null ``doc_id``. Other columns are not read.
    """
    path = model_file(model_path)

    def make():
        pieces = codec(path)
        end = np.array([pieces.processor.eos_id()], "<i4")

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [np.concatenate([pieces.encode(text), end]) for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            return pa.record_batch([batch.column("doc_id"), listed, pa.array(map(pieces.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

        return step

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_slices(source, "text", make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document the number of ids, and digests of the ids in decimal and of the decoded text."""
    return encode_and_decode(docs, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check sums of every document's SentencePiece ids and of the text they decode to."""
    return piece_digests(documents(spark, tables_dir))
