"""Hashed character n-grams of a text, in blocks of bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_CHARS = 1 << 20
_STEP, _MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def characters(text: str, longest: int) -> Iterator[np.ndarray]:
    """Code points of the text in blocks that overlap so that no n-gram is lost or met twice."""
    for start in range(0, max(1, len(text)), BLOCK_CHARS):
        yield np.frombuffer(text[start:start + BLOCK_CHARS + longest - 1].encode("utf-32-le", "surrogatepass"), "<u4")


def hashed(codes: np.ndarray, sizes: range, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each size n, the ``bits``-wide hashes of all runs of n characters."""
    state = codes * _STEP + np.uint32(sizes.stop)
    for n in range(1, sizes.stop):
        if n > 1:
            if len(codes) < n:
                return
            state = (state[:-1] ^ codes[n - 1:]) * _STEP + (state[:-1] >> np.uint32(15))
        if n in sizes:
            yield n, ((state ^ (state >> np.uint32(13))) * _MIX) >> np.uint32(32 - bits)


def blocks(text: str, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """All hashes of a text, one array per block and size."""
    for k, codes in enumerate(characters(text, sizes.stop - 1)):
        for n, hashes in hashed(codes, sizes, bits):
            # The overlap is as long as the longest n-gram asks for; shorter ones in it belong to the next block.
            yield hashes[:BLOCK_CHARS]
