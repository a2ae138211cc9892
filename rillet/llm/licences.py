"""Name the licence that a passage of a document states, by conditional compression.

A block of text that repeats a template compresses to almost nothing when the
compressor has the template as its dictionary. Each candidate block is
compressed with every template, and those that save enough bytes go on, the
best first. They are confirmed by the exact differences in wording, since
licences often differ in one word or number only.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, map_slices

#: A to Z in lower case, so that no letter changes its length.
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _version(name: str, number: str) -> str:
    """A licence's name and one of the versions named after it, as a pattern over words."""
    return rf"{name}(?: licen[cs]e)?(?: l?a?gpl)?(?: as published by the free software foundation)?(?: either)?(?: (?:version|v))?(?: v?[0-9](?: 0)?(?: only)? (?:or|and)(?: version| v)?)? ?v?{number}(?! 1\b)(?: 0)?"


#: Licence, a pattern for its name in lower-case words, and usual wordings of a notice. Each also has wordings with its identifier.
NOTICES: list[tuple[str, str, list[str]]] = [
    ("MIT", "mit", ["Released under the MIT License.", "Licensed under the MIT license.", "MIT License"]),
    ("ISC", "isc", ["Licensed under the ISC license.", "ISC License"]),
    ("Apache-2.0", _version("apache(?: software)?", "2"), ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.", "Apache License Version 2.0"]),
    *((f"{short}-{number}.0", _version(rf"(?:{name}|{short.lower()})", number), [
        f"This work is licensed under the GNU {title}, version {number}.",
        f"Released under the GNU {title} version {number}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
        f"GNU {title} Version {number}",
        f"Licensed under the {short}v{number}.",
    ]) for short, name, title, numbers in [
        ("GPL", "(?<!lesser )(?<!library )(?<!affero )general public", "General Public License", "23"),
        ("LGPL", "(?:lesser|library) general public", "Lesser General Public License", "23"),
        ("AGPL", "affero general public", "Affero General Public License", "3"),
    ] for number in numbers),
    ("LGPL-2.1", _version("(?:lesser general public|lgpl)", "2 1"), ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "Licensed under the GNU Lesser General Public License, version 2.1.", "GNU Lesser General Public License Version 2.1"]),
    ("BSD-3-Clause", "bsd 3|(?:3|three) clause bsd", ["Licensed under the BSD 3-Clause License.", "Released under the 3-clause BSD license.", "BSD 3-Clause License"]),
    ("BSD-2-Clause", "bsd 2|(?:2|two) clause bsd", ["Licensed under the BSD 2-Clause License.", "Released under the 2-clause BSD license.", "BSD 2-Clause License"]),
    ("MPL-2.0", _version("(?:mozilla public|mpl)", "2"), ["Licensed under the Mozilla Public License, version 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"]),
    *((f"CC-{short.upper()}-{number}.0", rf"(?:{short.replace('-', ' ')}|{name.lower().replace('-', ' ')}(?: {short.replace('-', ' ')})?) {number} 0", [
        f"Licensed under CC {short.upper()} {number}.0.",
        f"This work is licensed under a Creative Commons {name} ({short.upper()}) {number}.0 {reach} License.",
        f"Creative Commons {name} {number}.0 {reach}",
    ]) for number, reach in [(3, "Unported"), (4, "International")] for short, name in [
        ("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial"), ("by-nd", "Attribution-NoDerivatives"),
        ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"), ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    ]),
    ("BSL-1.0", _version("boost software", "1"), ["Distributed under the Boost Software License, Version 1.0.", "Boost Software License Version 1.0"]),
    *((f"EPL-{number}.0", _version("(?:eclipse public|epl)", number), [
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{number}.0.",
        f"Licensed under the Eclipse Public License, version {number}.0.",
        f"Eclipse Public License Version {number}.0",
    ]) for number in "12"),
    ("CC0-1.0", "cc0 1 0", ["Released into the public domain under CC0 1.0."]),
    ("Unlicense", "free and unencumbered software|unlicense", ["This is free and unencumbered software released into the public domain."]),
]

_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"
_MIT_RIGHTS = ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = " All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
_BSD_NAMES = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
#: The same for the texts of licences, which go over several sentences and paragraphs. The pattern tells apart those that begin alike.
FULL_TEXTS: list[tuple[str, str, list[str]]] = [
    ("MIT", "any person obtaining(?!.* furnished to do so(?! subject))", [_MIT + ".", _MIT + _MIT_RIGHTS + ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."]),
    ("MIT-0", "any person obtaining.* furnished to do so(?! subject)", [_MIT + _MIT_RIGHTS + "."]),
    ("ISC", "hereby granted provided that", [_ISC + ", provided that the above copyright notice and this permission notice appear in all copies."]),
    ("0BSD", "hereby granted(?! provided)", [_ISC + "."]),
    ("BSD-2-Clause", "^(?!.* endorse or promote)(?!.* advertising materials)", [_BSD]),
    ("BSD-3-Clause", "^(?!.* advertising materials).* endorse or promote", [_BSD + _BSD_NAMES]),
    ("BSD-4-Clause", "advertising materials.* endorse or promote", [_BSD + _BSD_ADVERTISING + _BSD_NAMES]),
]

_HINT = re.compile(r"(?P<tag>spdx-licen[sc]e-identifier)|unlicen[sc]e|licen[sc]e(?:[ \t:=#*-]*\n\s*)?|public domain|creative commons|\bCC[ -](?:BY|0)", re.I)
_FULL_TEXT = re.compile(r"permission\W+is\W+hereby\W+granted|permission\W+to\W+use\W+copy\W+modify|redistribution\W+and\W+use\W+in\W+source", re.I)
_WORD = re.compile(r"[a-z]+[0-9]*|[0-9]+")
# A sentence ends at its mark or at a blank line, which in a comment may hold the comment's marks. Lines are wrapped anywhere.
_STOP = re.compile(r"(?<!\bv)[.!?](?=\s)|\n[ \t\r*#/;%-]*\n", re.I)
_LINE_END = re.compile(r"\n")
#: What a title may have besides the names of licences.
_TITLE_WORD = re.compile(r"the|gnu|licen[cs]es?|cc|creative|commons|international|unported|public|version|clause|or|and|later|either|january|february|june|november|[0-9]+")
#: Characters that a block reaches to either side of the words that hint at a licence, when no sentence ends before.
REACH = 1000
#: Characters that the text of a licence may take up to the end of its conditions.
FULL_REACH = 6000
#: Share of a template's words that a block must have, in order.
SAME_WORDS = 0.75

#: Share of the bytes that a template saves on its own words, which it must save on a block.
#: Low, as unrelated words in the same block compress a little worse with a dictionary.
SAVED = 0.1

Template = tuple[str, re.Pattern, list[str], bool, zstandard.ZstdCompressor, float]


def _size_alone(data: bytes) -> int:
    return len(zstandard.ZstdCompressor(level=3, write_content_size=False).compress(data))


@lru_cache(maxsize=2)
def _templates(full: bool) -> list[Template]:
    """Licence, pattern of its name, words, whether they are a bare title, a compressor that knows them, and the bytes that it must save."""
    made = []
    for licence, name, wordings in FULL_TEXTS if full else NOTICES:
        for wording in wordings if full else [*wordings, f"Licensed under {licence}.", f"License: {licence}", f"SPDX-License-Identifier: {licence}"]:
            words = _WORD.findall(wording.lower())
            data = " ".join(words).encode()
            dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            title = not full and not re.search(r"under|subject|software|SPDX", wording)
            made.append((licence, re.compile(rf"(?:{name})" if full else rf"\b(?:{name})\b"), words, title, compressor, SAVED * (_size_alone(data) - len(compressor.compress(data)))))
    return made


def blocks(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of the sentences that mention a licence, and of passages that begin like the text of one (True)."""
    found: list[tuple[int, int, bool]] = []
    last = 0
    for hint in _HINT.finditer(text):
        if hint.start() < last:
            continue
        low = max(last, hint.start() - REACH)
        before = [m.end() for m in _STOP.finditer(text, low, hint.start())]
        after = (_LINE_END if hint["tag"] else _STOP).search(text, hint.end(), hint.end() + REACH)
        last = after.end() if after else min(len(text), hint.end() + REACH)
        found.append((before[-1] if before else low, last, False))
    openings = [m.start() for m in _FULL_TEXT.finditer(text)]
    for start, following in zip(openings, [*openings, len(text)][1:], strict=True):
        found.append((start, min(following, start + FULL_REACH), True))
    return found


def _is_title(block: str, start: int, end: int) -> bool:
    """Whether the lines from ``start`` to ``end`` hold nothing but names of licences."""
    stop = block.find("\n", end)
    line = " ".join(_WORD.findall(block[block.rfind("\n", 0, start) + 1:stop if stop >= 0 else len(block)]))
    for _, name, *_ in _templates(False):
        line = name.sub(" ", line)
    return all(_TITLE_WORD.fullmatch(word) for word in line.split())


def matches(block: str, full: bool = False) -> list[tuple[int, int, str, float, list[str], list[str]]]:
    """Every licence that ``block`` states, by its template that saves most.

    Start and end in the block, licence, share of bytes saved, template words that are missing and words that were added.
    """
    block = block.translate(_LOWER)
    places = [m.span() for m in _WORD.finditer(block)]
    said = [block[a:b] for a, b in places]
    # Only the words are compressed, so that neither wrapping nor comment marks count.
    line = " ".join(said)
    data = line.encode()
    alone = _size_alone(data)
    found: dict[str, tuple[int, int, str, float, list[str], list[str]]] = {}
    saving = ((alone - len(t[4].compress(data)), k) for k, t in enumerate(_templates(full)))
    for saved, k in sorted(((saved, k) for saved, k in saving if saved > 0), key=lambda s: (-s[0], s[1])):
        licence, name, wording, title, _, needed = _templates(full)[k]
        if saved < needed or licence in found or not name.search(line):
            continue
        same = [b for b in SequenceMatcher(None, wording, said, autojunk=False).get_matching_blocks() if b.size]
        if sum(b.size for b in same) < SAME_WORDS * len(wording):
            continue
        first, last = same[0].b, same[-1].b + same[-1].size
        if not full:
            # The name may end in words that the template lacks.
            stated = " ".join(said[first:last + 2])
            if not (at := name.search(stated)):
                continue
            last = max(last, first + 1 + stated.count(" ", 0, at.end()))
        start, end = places[first][0], places[last - 1][1]
        if title and not _is_title(block, start, end):
            continue
        kept = {b.a + i for b in same for i in range(b.size)}
        used = {b.b + i for b in same for i in range(b.size)}
        end += block[end:end + 1] in (".", "!", "?")
        found[licence] = start, end, licence, saved / alone, [w for i, w in enumerate(wording) if i not in kept], [said[i] for i in range(first, last) if i not in used]
    return sorted(found.values())


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row per confirmed notice in the whole texts of ``docs``.

    ``doc_id``, ``start`` and ``end`` (characters), ``licence``, ``saved`` (the
    share of the compressed size that the template saves), and the wording's
    differences, ``missing`` and ``added``. A sentence that offers several
    licences has a row for each, and so have the title and the text of one
    licence. Texts that are null, empty or mention no licence give no rows;
    repeated rows repeat theirs.
    """

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for start, end, full in blocks(text or ""):
                    for first, last, *found in matches(text[start:end], full):
                        rows.append((doc_id, start + first, start + last, *found))
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "start", "end", "licence", "saved", "missing", "added"])

        return step

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, end long, licence string, saved double, missing array<string>, added array<string>"
    return map_slices(docs.select("doc_id", F.col("text").cast("string").alias("text")), "text", make, schema)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licence_notices(documents(spark, tables_dir))
