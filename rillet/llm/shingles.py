"""Hashed word shingles of a text, and how common they are in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import slices
from rillet.session import ship_package

#: Words of a shingle. A text with fewer words, but not none, is one shingle.
SHINGLE = 5
#: Document frequencies are kept for this many groups of shingles. A group holds a fixed share of all
#: shingles, so shingles stand out once they occur in more than about one percent of the documents,
#: at any size of the corpus.
GROUP_BITS = 16
#: Evens out the weights, so that a large group of near copies, whose common shingles are frequent
#: for that very reason, still counts as similar.
SMOOTHING = 1.0

_random = np.random.default_rng(5)
_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_WORD = np.zeros(256, np.uint8)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_BY_PLACE, _BY_WORD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Bytes of a text that are hashed at a time.
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(x: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)]))


_INVERSE = pow(int(_BY_PLACE), -1, 1 << 64)
_UP, _DOWN = _powers(int(_BY_PLACE), _BLOCK), _powers(_INVERSE, _BLOCK)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word: runs of ASCII letters, digits and other characters, without regard to ASCII case."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _WORD[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    # The power of a place is that of its block times that within the block.
    blocks = -(-len(codes) // _BLOCK)
    up, down = (_powers(pow(int(x), _BLOCK, 1 << 64), blocks) for x in (_BY_PLACE, _INVERSE))
    sums = np.zeros(len(codes) + 1, np.uint64)
    for k in range(blocks):
        part = _LETTER[codes[k * _BLOCK:(k + 1) * _BLOCK]]
        part *= _UP[:len(part)]
        part *= up[k]
        part[:1] += sums[k * _BLOCK]
        np.cumsum(part, out=sums[k * _BLOCK + 1:k * _BLOCK + 1 + len(part)])
    starts = edges[::2]
    return mix((sums[edges[1::2]] - sums[starts]) * _DOWN[starts % _BLOCK] * down[starts // _BLOCK])


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """The hashes of all shingles, in the order of the text."""
    size = min(SHINGLE, len(words))
    if not size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BY_WORD + words[k:len(words) - size + 1 + k]
    return mix(total)


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order, and how often each occurs."""
    return np.unique(shingle_hashes(words), return_counts=True)


def group(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - GROUP_BITS)).astype(np.int64)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each group of shingles, counted over all rows of ``docs``.

    It is ``log(1 + 1 / (share + SMOOTHING))`` for the share of documents with the group.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << GROUP_BITS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                rows += part.num_rows
                for text in part.column("text").cast(pa.binary()):
                    # A group that the text has more than once still counts once here.
                    seen[group(shingle_hashes(word_hashes(text.as_py() or b"")))] += 1
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(np.append(used, -1), pa.int64()), pa.array(np.append(seen[used], rows), pa.int64())], ["part", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "part long, n long")
    table = counted.groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    part, n = (table.column(c).to_numpy() for c in ("part", "n"))
    share = np.zeros(1 << GROUP_BITS)
    share[part[part >= 0]] = n[part >= 0] / max(1, int(n[part < 0].sum()))
    return np.log1p(1 / (share + SMOOTHING)).astype(np.float32)
