"""Text to the words that a word-end BPE vocabulary encodes one by one.

A tokenizer file with word ends lower-cases a text, drops its white space and
cuts it into runs of letters, single digits, runs of other characters and
English contractions. No token crosses a word, so both encoders here work on
words and remember the ids of the words that a task has seen.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache
from sys import getsizeof

import regex
from tokenizers import Tokenizer

#: The word pattern of the vocabulary file.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

#: The same for lower-case ASCII text, where the standard module is faster.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)

#: Characters whose class and lower case have not changed between Unicode versions;
#: texts with others go through the tokenizer's own normaliser.
STABLE = regex.compile(r"[\x00-\u0557\u2010-\u205E\u20A0-\u20BE\u3041-\u3096\u4E00-\u9FD5]*")

#: Bytes that a dictionary takes for an entry, beside key and value.
_ENTRY = 100


@lru_cache(maxsize=1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others get the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in set(own) else chr(next(others)) for b in range(256)]


class Remembered(dict):
    """Results by key, computed when first asked for, in about ``limit`` bytes.

    When half of that is used, the results that were not asked for since the
    last such moment go. ``size`` tells the bytes of a result.
    """

    def __init__(self, compute, limit: int = 32 << 20, size=getsizeof):
        super().__init__()
        self.compute, self.size, self.half, self.used, self.older = compute, size, limit // 2, 0, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.used += getsizeof(key) + self.size(value) + _ENTRY
        if self.used > self.half:
            self.older, self.used = dict(self), 0
            self.clear()
        self[key] = value
        return value


class WordSplitter:
    """Cut texts into normalised words, as the tokenizer file at ``path`` does."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.to_byte = {s: b for b, s in enumerate(byte_symbols())}

    def words(self, text: str) -> list[str]:
        """Words in order; a special token of the file found in the text is one word, as written."""
        found, start = [], 0
        if self.special and "<|" in text:
            for m in self.special_pattern.finditer(text):
                found += self._plain(text[start:m.start()])
                found.append(m[0])
                start = m.end()
        return found + self._plain(text[start:]) if start else self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORD.findall(text.lower())
        if STABLE.fullmatch(text):
            # One character at a time a capital sigma becomes a plain one, also at a word's end.
            return WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(self.to_byte.__getitem__, piece)).decode() for piece, _ in pieces]


def byte_level(word: str) -> str:
    if word.isascii() and word.isalnum():
        return word
    return "".join(map(byte_symbols().__getitem__, word.encode()))
