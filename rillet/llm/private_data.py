"""Find personal data, also where it is disguised, at exact places of the source text.

Plain e-mail and IP addresses, card and phone numbers are matched in the text
itself. A second look goes to a normalised copy, in which look-alike letters,
spelled digits and written-out "at" and "dot" are rewritten. The copy remembers
where each of its characters comes from, so what is found in it maps back.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, map_slices

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> list[tuple[int, int]]:
    """Each ``@`` with a domain after it, together with all address characters before it."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))
    return found


def _luhn(digits: str) -> bool:
    doubled = (d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Undisguised matches by kind and start; a match that fails its check is passed over as a whole."""
    spans = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


#: Cyrillic and Greek letters that look like the Latin letters below them.
LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТХУаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXYaeopcyxijsABEZHIKMNOPTYXo",
)
#: The full-width forms of ASCII characters.
LOOK_ALIKES |= {c: c - 0xFEE0 for c in range(0xFF01, 0xFF5F)}
_LOOK_ALIKE = re.compile("[" + "".join(map(chr, LOOK_ALIKES)) + "]")

SPOKEN = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
_DIGIT = "zero|one|two|three|four|five|six|seven|eight|nine"
# The space between two spelled digits belongs to the first, so that the digits stand side by side.
_SPOKEN = re.compile(rf"\b(?:({_DIGIT})\b(?:[ ,-]+(?=(?:{_DIGIT})\b))?|(plus)[ ,-]+(?=[0-9]|(?:{_DIGIT})\b))", re.I)
_SPOKEN_DOT = re.compile(rf"(?:(?<=[0-9])|{'|'.join(f'(?<={word})' for word in _DIGIT.split('|'))})[ ,-]+(?:dot|point)[ ,-]+(?=[0-9]|(?:{_DIGIT})\b)", re.I)
_SPACE = re.compile(r"\s+")
_BRACKETED = re.compile(r"[ ]?[\[({<][ ]?(?:(at)|dot)[ ]?[\])}>][ ]?", re.I)
_DOT = re.compile(r"(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9])", re.I)
# "at" is a frequent word, so it only counts before a domain that has a written-out dot.
_AT = re.compile(r"(?<=[A-Za-z0-9]) at (?=[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?: dot | ?[\[({<] ?dot ?[\])}>] ?)[A-Za-z0-9])", re.I)


def _spoken(text: str) -> list[tuple[int, int, str]]:
    """The rewrites of all spelled digits, of "plus" before a number and of "dot" or "point" within one."""
    lower = text.lower()
    found = [(m.start(), m.end(), ".") for m in _SPOKEN_DOT.finditer(text)] if "dot" in lower or "point" in lower else []
    seen, in_address = 0, False
    for m in _SPOKEN.finditer(text):
        start = m.start()
        # Whether the unbroken characters before the word hold an "@", carried on from match to match.
        *broken, tail = _SPACE.split(text[seen:start])
        seen, in_address = start, "@" in tail or (in_address and not broken)
        # A word of a plain address is no digit.
        if in_address and text[start - 1] in ".-@":
            continue
        if start > 1 and text[start - 1] == " " and text[start - 2] in ".!?":
            # No number goes on in the next sentence.
            found.append((start - 1, start, "\n"))
        found.append((start, m.end(), SPOKEN[(m[1] or m[2]).lower()]))
    return found


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Source spans and the single character that each stands for, without spelled digits."""
    found = [] if text.isascii() else [(m.start(), m.end(), m[0].translate(LOOK_ALIKES)) for m in _LOOK_ALIKE.finditer(text)]
    found += [(m.start(), m.end(), "@" if m[1] else ".") for m in _BRACKETED.finditer(text)]
    if "dot" not in text.lower():
        return found
    found += [(m.start(), m.end(), "@") for m in _AT.finditer(text)]
    return found + [(m.start(), m.end(), ".") for m in _DOT.finditer(text)]


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the normalised text, as spans of the source text.

    Spelled digits are read as digits in a second copy only, since a word such
    as "one" after a number may be no part of it. Of two matches of a kind, one
    inside the other, the longer counts.
    """
    rewrites, spoken = _rewrites(text), _spoken(text)
    found = _rewritten_spans(text, sorted(rewrites)) if rewrites else []
    if spoken:
        found += _rewritten_spans(text, sorted(rewrites + spoken))
    found = sorted(set(found), key=lambda s: (s[0], s[1], -s[2]))
    kept: list[tuple[str, int, int]] = []
    for span in found:
        if not (kept and kept[-1][0] == span[0] and span[2] <= kept[-1][2]):
            kept.append(span)
    return kept


def _rewritten_spans(text: str, rewrites: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """Matches in a copy of the text with the ``rewrites`` made, as spans of the source text."""
    pieces, places, sources, length, at = [], [0], [(0, False)], 0, 0
    for start, end, new in rewrites:
        if start < at:
            continue
        pieces += [text[at:start], new]
        length += start - at
        places += [length, length + 1]
        sources += [(start, True), (end, False)]
        length, at = length + 1, end
    pieces.append(text[at:])

    def source(place: int, last: bool) -> int:
        k = bisect_right(places, place) - 1
        origin, rewritten = sources[k]
        if rewritten:
            return _trimmed(text, origin, sources[k + 1][0])[last]
        return origin + place - places[k] + last

    return [(kind, source(start, False), source(end - 1, True)) for kind, start, end in plain_spans("".join(pieces))]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while end - start > 1 and text[end - 1] in " ,-":
        end -= 1
    return start, end


def all_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and those that only show, or only show in full, once disguises are undone."""
    plain = plain_spans(text)
    ends = {kind: ([s for k, s, _ in plain if k == kind], [e for k, _, e in plain if k == kind]) for kind in KINDS}
    added = []
    for kind, start, end in disguised_spans(text):
        # Plain spans of a kind don't overlap, so only the last one that starts by then can hold this one.
        starts, stops = ends[kind]
        at = bisect_right(starts, start) - 1
        if at < 0 or stops[at] < end:
            added.append((kind, start, end))
    return plain, added


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def private_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how much personal data it has and where.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the plain matches,
    ``base_sha256`` is the digest of their list, ``spans`` lists them and the
    disguised ones as ``kind:start:end`` in characters, and ``n_disguised``
    counts the latter. A null text counts as empty.
    """

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in batch.column("text").to_pylist():
                plain, added = all_spans(text or "")
                kinds = [kind for kind, _, _ in plain]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(plain + added), len(added)))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_disguised"]
            return pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))], ["doc_id", *names])

        return step

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"
    return map_slices(source, "text", make, schema)


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return private_data(documents(spark, tables_dir))
