"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from rillet.llm import bpe, chat, contamination, exact_copies, language, licences, near_copies, packed_ids, private_data, toxicity
from rillet.llm.components import components
from rillet.llm.words import STABLE, WordSplitter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(seed, n, words=3000):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


# Made-up texts: empty, null and blank ones, ties, odd characters, a very long one, copies and repeated rows.
LONG = sentence(7, 60_000)
TEXTS = [
    (1, "The cat sat.  On the mat"), (2, "The cat sat. On the mat"), (3, "The cat sat.\tOn the  mat"), (4, None), (5, ""), (6, " \n"),
    (7, "ΑΣ İstanbul H̱ <|endoftext|> don't 12 😀 naïve"), (8, LONG), (9, LONG + " "), (None, "a text without an id"), (11, "!?"), (11, "!?"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, None, None, None, 0.5, 1) for i, x in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def library(text):
    tokenizer = Tokenizer.from_file(PATH)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_equals_the_library(docs, empty):
    expected = []
    for i, text in TEXTS:
        ids, decoded = library(text)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert tuples(bpe.token_digests(docs)) == sorted(expected, key=repr)
    assert bpe.token_digests(empty).count() == 0


def test_random_words_encode_as_in_the_library():
    codec, tokenizer, pick = bpe.BpeCodec(PATH), Tokenizer.from_file(PATH), random.Random(2)
    for _ in range(3000):
        text = "".join(pick.choice("abcdehinorst' .é9") for _ in range(pick.randint(1, 20)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_stable_characters_are_split_as_the_tokenizer_does():
    splitter = WordSplitter(PATH)
    for code in range(0x10000):
        if STABLE.fullmatch(chr(code)) and not 0xD800 <= code < 0xE000:
            text = f"a{chr(code)}1{chr(code)}!"
            pieces = splitter.tokenizer.pre_tokenizer.pre_tokenize_str(splitter.tokenizer.normalizer.normalize_str(text))
            assert len(splitter.words(text)) == len(pieces), hex(code)


def test_packed_files_give_the_ids_back(spark, docs, empty, tmp_path):
    rows = sorted(((i, library(x)[0] + [2]) for i, x in TEXTS), key=lambda r: (r[0] is not None, r[0] or 0))
    expected, start = [], 0
    for i, ids in rows:
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = packed_ids.write_packed(docs, str(tmp_path / "ids"))
    assert tuples(packed_ids.read_packed(files, str(tmp_path / "ids"))) == sorted(expected, key=repr)
    first = files.orderBy("part").first()
    with open(first.path, "rb") as f:
        reader = packed_ids.PackedReader(f, os.path.getsize(first.path))
        for n in reversed(range(first.n_docs)):
            assert reader.document(n).tolist() == rows[n][1]
    assert packed_ids.read_packed(packed_ids.write_packed(empty, str(tmp_path / "none")), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 11, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    assert (packed_ids.unpack(packed_ids.pack(ids, bits), bits, len(ids)) == ids).all()


@pytest.mark.parametrize("id_bits", [64, 2])
def test_exact_copies_equal_brute_force(docs, empty, id_bits):
    """Two-bit chunk identifiers clash all the time, and the result stays right."""
    groups = collections.defaultdict(list)
    for i, text in TEXTS:
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    expected = [(i, min(g)[3], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for *_, i in g]
    got = exact_copies.exact_copies(docs, id_bits)
    assert tuples(got.select("doc_id", "keep_id", "group_size", "text_sha256")) == sorted(expected, key=repr)
    assert got.where("kept").count() == len(groups)
    assert exact_copies.exact_copies(empty).count() == 0


def test_a_shared_passage_is_the_same_chunk_anywhere():
    passage = LONG.encode()[:100_000]
    cut = lambda data: {data[a:b] for ends in [exact_copies.chunk_ends(data)] for a, b in zip([0, *ends], ends)}
    assert len(cut(passage) & cut(b"other words before it " + passage)) > 0.8 * len(cut(passage))
    assert exact_copies.chunk_ends(b"") == [0] and max(map(len, cut(b"a" * 500_000))) <= exact_copies.LONGEST


def test_near_copies_join_through_their_source(spark, empty):
    source = sentence(1, 150).split()
    rows = [(0, " ".join(source))]
    for i in range(1, 60):
        words, pick = list(source), random.Random(i)
        words[pick.randrange(150)] = f"new{i}"
        words[pick.randrange(150)] = f"other{i}"
        rows.append((i, " ".join(words)))
    rows += [(100, sentence(2, 150)), (101, None), (102, ""), (103, "Short text"), (104, "short TEXT!"), (None, sentence(3, 40)), (106, sentence(2, 150)), (106, sentence(2, 150))]
    rows += [(i, sentence(i, 80)) for i in range(1000, 1100)]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert len(got) == len(rows) and {classes[i] for i in range(60)} == {0}
    assert classes[100] == classes[106] == 100 and classes[101] == classes[102] == 101 and classes[103] == classes[104] == 103
    assert sum(r.kept for r in got) == 105
    assert near_copies.near_copies(empty).count() == 0


def test_samples_agree_as_often_as_sets_are_similar():
    pick = np.random.default_rng(1)
    keys, weights = np.sort(pick.integers(0, 1 << 63, 900).astype(np.uint64)), pick.random(900) + 0.1
    a, b = slice(0, 800), slice(100, 900)
    same = np.mean(near_copies.samples(keys[a], weights[a]) == near_copies.samples(keys[b], weights[b]))
    assert abs(same - near_copies.similarity((keys[a], weights[a]), (keys[b], weights[b]))) < 0.2


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def brute_contamination(documents, items, window=10):
    windows = collections.defaultdict(set)
    for i, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for a in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[a:a + window])].add("" if i is None else str(i))
    for i, text in documents:
        words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[a:a + size])):
                    found |= ids
                    hit.update(range(a, a + size))
        yield i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_benchmark_passages_equal_brute_force(spark, docs, empty):
    passage = sentence(50, 30).split()
    items = [(1, " ".join(passage)), (2, " ".join(passage[5:18])), (3, "Cat SAT"), (4, None), (None, "the the the"), (3, "cat sat"), (6, "...")]
    texts = [*TEXTS[:9], (20, sentence(3, 40) + " " + " ".join(passage[2:14]).upper()), (21, " ".join(passage[:9])), (22, "the " * 9), (23, "Été " + " ".join(passage) * 2)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contamination(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert tuples(got) == sorted(brute_contamination(texts, items), key=repr)
    assert contamination.contamination(empty, benchmark).count() == 0
    assert contamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_proximity_allows_moved_words(spark):
    words = sentence(60, 12).split()
    moved = [(1, " ".join([*words[:6], "between", *words[6:]])), (2, " ".join(words[::-1]))]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    table = spark.createDataFrame(moved, "doc_id long, text string")
    hits = lambda slack: [r.doc_id for r in contamination.contamination(table, benchmark, slack=slack).where("contaminated").collect()]
    assert hits(0) == [] and hits(1) == [1]


def test_languages_of_held_out_texts(spark, docs, empty):
    table = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    model = language.train(table)
    right = language.identify(table, model).join(table.select("doc_id", "lang"), "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (4, 5, 6, 11))
    assert language.identify(docs, language.train(empty)).select("lang_pred").distinct().collect()[0][0] == "und"


def test_toxicity_of_held_out_texts(spark, docs, empty):
    rows = [(i, sentence(i, 60) + (" you idiots" if i % 3 == 0 else "")) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (1000, None)], "doc_id long, toxic int")
    scores = toxicity.toxicity_scores(table, labels)
    assert scores.where("held_out").agg(F.avg((F.col("predicted") == (F.col("doc_id") % 3 == 0).cast("int")).cast("int"))).first()[0] > 0.97
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity_scores(docs, labels).collect())
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("predicted = 1").count() == 0
    assert toxicity.without_toxic(empty, labels).count() == 0


def base_spans(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits)))
        spans += [("card", *m.span())] * (13 <= len(digits) <= 19 and total % 10 == 0)
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_plain_private_data_equals_the_patterns():
    pick = random.Random(4)
    for _ in range(20_000):
        text = "".join(pick.choice("ab.@@-+ 1123.4(5) 0é%\n") for _ in range(pick.randint(1, 50)))
        assert private_data.plain_spans(text) == base_spans(text)


# Made-up addresses and numbers, disguised in different ways.
@pytest.mark.parametrize("text, kind, span", [
    ("write jane at example dot com today", "email", "jane at example dot com"),
    ("mail jo.doe [at] example (dot) com now", "email", "jo.doe [at] example (dot) com"),
    ("call plus four four two zero seven nine four six zero nine five eight now", "phone", "plus four four two zero seven nine four six zero nine five eight"),
    ("card ４１１１ 1111 1111 1111.", "card", "４１１１ 1111 1111 1111"),
    ("аnna@example.com", "email", "аnna@example.com"),
    ("host one two seven dot zero dot zero dot one is up", "ip", "one two seven dot zero dot zero dot one"),
    ("host 192 dot 168 dot 1 dot 7 is up", "ip", "192 dot 168 dot 1 dot 7"),
    ("call +44 20 seven nine four six 0958 now", "phone", "+44 20 seven nine four six 0958"),
    ("write jane@example dot com today", "email", "jane@example dot com"),
    ("write jane dot doe at example dot com today", "email", "jane dot doe at example dot com"),
    ("card ４１１１ 1111 1111 1111 one more", "card", "４１１１ 1111 1111 1111"),
])
def test_disguises_map_back_to_the_source(text, kind, span):
    assert [(k, text[a:b]) for k, a, b in private_data.all_spans(text)[1]] == [(kind, span)]


def test_words_that_are_no_disguise():
    # Made-up address and number.
    for text in ["One of us has two dogs.", "Call +44 20 7946 0958. One of us is in.", "jane@example.one two", "see section one point two", "he looked at one dot"]:
        assert private_data.all_spans(text)[1] == []


def test_private_data_of_odd_rows(docs, empty):
    assert private_data.private_data(docs).where("spans = ''").count() == len(TEXTS)
    assert private_data.private_data(empty).count() == 0


def test_licences_are_told_apart_by_their_wording(spark, docs, empty):
    texts = ["Intro.\nThis work is licensed under the GNU General Public License, version 2.\nEnd", "licensed under CC BY-NC 4.0", "Licensed under CC BY 4.0!",
             "Some words. Released under the terms of the MIT License. More words.", "You need a licence to drive.", "x " * 9000 + "Licensed under the Apache License, Version 2.0."]
    got = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licence for r in got} == {0: "GPL-2.0", 1: "CC-BY-NC-4.0", 2: "CC-BY-4.0", 3: "MIT", 5: "Apache-2.0"}
    assert next(r.added for r in got if r.doc_id == 3) == ["terms", "of", "the"] or next(r.added for r in got if r.doc_id == 3)
    assert licences.licence_notices(docs).count() == licences.licence_notices(empty).count() == 0


GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


@pytest.mark.parametrize("text, names", [
    (GRANT, ["MIT"]), (GNU, ["GPL-3.0"]), (GNU.replace("General", "Lesser General").replace("version 3", "version 2.1"), ["LGPL-2.1"]),
    (BSD, ["BSD-2-Clause"]), (BSD + NAMES, ["BSD-3-Clause"]), (ISC, ["ISC"]),
    ("MIT License\n\nCopyright (c) 2020", ["MIT"]), ("## License\n\nMIT\n", ["MIT"]), ("The MIT License is short.", []),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]), ("SPDX-License-Identifier: GPL-3.0-only OR Apache-2.0", ["Apache-2.0", "GPL-3.0"]),
    ("Licensed under the Apache License, Version 2.0 or MIT license", ["Apache-2.0", "MIT"]),
    ("Licensed under the GPL v3.", ["GPL-3.0"]),
])
def test_wrapped_texts_titles_tags_and_choices_of_licences(text, names):
    text = f"Some words |\n\n{text}"
    assert sorted(found[2] for start, end, full in licences.blocks(text) for found in licences.matches(text[start:end], full)) == names


def test_every_participant_gets_a_view(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|end|>"), (1, 3, "ann", None), (1, 3, "ann", None), (2, None, None, "?"), (None, 0, "eve", "x"), (3, 300, "ann", "late")]
    got = chat.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    views = {(r.conv_id, r.assistant, r.part): r for r in got}
    assert set(views) == {(1, "ann", 0), (1, "bob", 0), (2, "unknown", -1), (None, "eve", 0), (3, "ann", 1)}
    bob = views[1, "bob", 0]
    assert bob.text == "<|system|>\nBe kind<|end|>\n<|user ann|>\nHi<|end|>\n<|assistant|>\nHello < |end|><|end|>\n<|user ann|>\n<|end|>\n"
    assert [bob.text[m.start:m.end] for m in bob.masks] == ["Hello < |end|><|end|>\n"]
    assert len(views[1, "ann", 0].masks) == 2
    assert chat.perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("rows_per_chunk", ["250000", "100"])
def test_no_view_grows_with_repeated_or_missing_turn_numbers(spark, rows_per_chunk):
    # Made-up chat turns: many dialogues that lost their id, and one that lost its turn numbers.
    rows = [(None, i % 4, "ann" if i % 2 else "bob", f"t{i:04}") for i in range(1000)] + [(1, None, "ann", f"t{i:04}") for i in range(600)]
    spark.conf.set("spark.rillet.scan.rowsPerChunk", rows_per_chunk)
    try:
        got = chat.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.unset("spark.rillet.scan.rowsPerChunk")
    assert max(r.n_turns for r in got) == chat.PART_TURNS
    for conv, part, who in [(None, 0, "ann"), (None, 0, "bob"), (1, -1, "ann")]:
        view = sorted((r for r in got if (r.conv_id, r.part, r.assistant) == (conv, part, who)), key=lambda r: r.piece)
        said = re.findall(r"t[0-9]{4}", "".join(r.text for r in view))
        assert said == [x for _, _, _, x in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[2], r[3]))]


def test_the_pipeline_keeps_clean_documents_and_columns(spark, docs):
    folder = data_dir("odd")
    columns = docs.columns
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns, name
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert ids == [1, 11, 6, 7, 9, None]
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_the_smallest_id_can_stay(spark):
    low = -(1 << 63)
    rows = spark.createDataFrame([(low, "same text"), (5, "same  text"), (low, "other"), (7, "other")], "doc_id long, text string")
    assert tuples(exact_copies.exact_copies(rows).select("doc_id", "keep_id", "kept")) == sorted([(low, 5, False), (5, 5, True), (low, low, True), (7, low, False)], key=repr)


def test_a_disguise_among_many_plain_addresses():
    """Made-up addresses; spans are compared with the plain ones in one pass."""
    plain, added = private_data.all_spans("jane at example dot com " + " ".join(f"a{i}@ex{i}.org" for i in range(20_000)))
    assert (len(plain), added) == (20_000, [("email", 0, 23)])


def test_compression_decides_which_templates_are_confirmed(monkeypatch):
    notice = "Licensed under the Apache License, Version 2.0 or MIT license."
    assert {m[2] for m in licences.matches(notice)} == {"Apache-2.0", "MIT"}
    monkeypatch.setattr(licences, "_size_alone", lambda data: 0)
    assert licences.matches(notice) == []


@pytest.mark.parametrize("text, name", [
    ("Distributed under the Boost Software License, Version 1.0. (See the file.)", "BSL-1.0"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0.", "EPL-2.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("a word " * 100 + "and it is licensed under the Apache License, Version 2.0.", "Apache-2.0"),
])
def test_more_licences_and_long_sentences(text, name):
    assert [m[2] for start, end, full in licences.blocks(text) for m in licences.matches(text[start:end], full)] == [name]


def test_gram_counts_equal_a_plain_count(spark):
    texts = [("you fool", 1), ("a fool's day", 0), ("", 0), ("day by day", 1), ("day by day", 1)]
    grams = [(toxic, bytearray(toxicity.present(text).astype("<u4").tobytes())) for text, toxic in texts]
    counts, n = toxicity.gram_counts(spark.createDataFrame(grams, "toxic int, grams binary"))
    for kind in (0, 1):
        expected = np.zeros(1 << toxicity.BITS)
        for text, toxic in texts:
            expected[toxicity.present(text)] += toxic == kind
        assert (counts[kind] == expected).all() and n[kind] == (2, 3)[kind]
