"""SentencePiece codec, token alignment and importance sampling against the libraries and brute force, on small made-up rows."""

import bisect
import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillet.llm import alignment, pieces, sampling

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, row long, pairs string, score double"
# Made-up texts: null, empty and blank ones, odd characters, special strings, long runs, repeated rows.
TEXTS = [
    (1, "The cat sat on the mat. It sat there all day, and the next day it sat there again; nobody minded the cat."), (2, None), (3, ""), (4, " \n\t "),
    (5, "naïve Straße\tİstanbul 😀 <|endoftext|> <s> 12345 don't\r\n\r\n  x"), (6, "a▁b"), (7, "\x00 <0x41> 　 \xa0\x1c y"), (8, "ab" * 5000 + " " * 3000 + "."),
    (9, " ".join(f"word{i % 700} Then, the" for i in range(3000))), (None, "a text without an id"), (11, "again and again"), (11, "again and again"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, None, 7, "clash", 0.5) for i, x in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_equal_the_library(docs, empty):
    library = SentencePieceProcessor(model_file=MODEL)
    expected = []
    for i, text in TEXTS:
        ids = library.encode(text or "", add_eos=True)
        expected.append((i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert tuples(pieces.piece_digests(docs)) == sorted(expected, key=repr)
    assert pieces.piece_digests(empty).count() == 0


def test_random_texts_encode_as_in_the_library():
    codec, library, pick = pieces.PieceCodec(MODEL), SentencePieceProcessor(model_file=MODEL), random.Random(3)
    for _ in range(20_000):
        text = "".join(pick.choice("aabcdehiilnorsstt   ▁\n\t.,''é9Ａ한😀\r\x00<0x>") for _ in range(pick.randint(0, 30)))
        assert codec.encode(text).tolist() == library.encode(text), repr(text)


def token_bytes():
    """Encoders of the two vocabularies straight from their libraries, as lists of (id, bytes)."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    to_byte = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}
    b = SentencePieceProcessor(model_file=MODEL)

    def spell(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    return (lambda text: [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(i, spell(i)) for i in b.encode(text)])


def spans(tokens):
    at = 0
    for i, spelled in tokens:
        yield i, at, at + len(spelled)
        at += len(spelled)


def by_cut(tokens, cuts):
    """Ids of each group, by the cut that ends it."""
    found = collections.defaultdict(list)
    for i, _, end in tokens:
        found[cuts[bisect.bisect_left(cuts, end)]].append(str(i))
    return found


def align_by_hand(texts):
    encode_a, encode_b = token_bytes()
    found, counts = [], collections.Counter()
    for doc_id, text in texts:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        if any(b"".join(x for _, x in tokens) != (" " + (text or "")).encode() for tokens in (a, b)):
            a, b = [], []
        a, b = list(spans(a)), list(spans(b))
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        sides = by_cut(a, cuts), by_cut(b, cuts)
        groups = ";".join("|".join(",".join(side[cut]) for side in sides) for cut in cuts)
        # Tokens that overlap lie in one group, so a window of neighbours is enough to look at.
        links, low = [], 0
        for i, start, end in a:
            while b[low][2] <= start:
                low += 1
            at = low
            while at < len(b) and b[at][1] < end:
                links.append((i, b[at][0]))
                at += 1
        counts.update(links)
        found.append((doc_id, len(a), len(b), len(cuts), links, sha(groups) if a else ""))
    highest = collections.Counter()
    for (_, i), n in counts.items():
        highest[i] = max(highest[i], n)
    return sorted(((d, a, b, g, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), h) for d, a, b, g, links, h in found), key=repr)


@pytest.mark.parametrize("common", [1 << 18, 50, 0])
def test_alignment_equals_brute_force(docs, common):
    assert tuples(alignment.align_tokens(docs, common_pairs=common)) == align_by_hand(TEXTS)


def test_words_are_aligned_together_as_alone(monkeypatch):
    paths = os.path.join(FOLDER, "byte_bpe_50k.json"), MODEL
    texts = [text for _, text in TEXTS]
    together, alone = alignment.Aligner(*paths), alignment.Aligner(*paths)
    monkeypatch.setattr(alignment, "_MEMORY", 0)
    for text, expected in zip(texts, together.align_texts(texts)):
        (got,) = alone.align_texts([text])
        assert got[:4] == expected[:4] and got[4].tolist() == expected[4].tolist()


def test_random_texts_align_as_by_hand(spark):
    pick = random.Random(5)
    texts = [(i, "".join(pick.choice("aabcdehinorst     \n\n\t.,'é9한😀\r\x85 \x1c-s") for _ in range(60))) for i in range(1500)]
    assert tuples(alignment.align_tokens(spark.createDataFrame(texts, "doc_id long, text string"))) == align_by_hand(texts)


def test_alignment_of_no_documents(empty):
    assert alignment.align_tokens(empty).count() == 0


def sample_by_hand(texts, target, percent=25, min_words=20):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + [" ".join(pair) for pair in zip(words, words[1:])]]

    corpus, wanted = (collections.Counter(b for text in rows for b in runs(text)[1]) for rows in ([t for _, t in texts], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in texts:
        n_words, found = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_sample_equals_brute_force(spark, monkeypatch, block):
    pick = random.Random(8)
    texts = [t for t in TEXTS if t[0] != 9] + [(100 + i, " ".join(pick.choice(["Cat", "dog", "é", "x-1", "Mat"]) for _ in range(pick.randint(15, 40)))) for i in range(200)]
    target = ["the cat sat on the mat", None, "", "dog mat"]
    monkeypatch.setattr(sampling, "BLOCK_BYTES", block)
    assert sampling.count_runs("a b c a b", 3, 1 << 32)[1] == collections.Counter(zlib.crc32(x) for x in [b"a", b"b", b"c", b"a", b"b", b"a b", b"b c", b"c a", b"a b", b"a b c", b"b c a", b"c a b"])
    got = sampling.importance_sample(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string"))
    assert tuples(got) == sample_by_hand(texts, target)


def test_sample_of_odd_tables(docs, empty):
    assert sampling.importance_sample(empty, docs).count() == 0
    assert tuples(sampling.importance_sample(docs, empty, percent=100)) == sample_by_hand(TEXTS, [], percent=100)
