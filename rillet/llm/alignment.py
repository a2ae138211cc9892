"""Align the tokens of two tokenizers by the places where tokens of both end.

Both tokenizers cut the same bytes, so the running lengths of their tokens are
two rising lists of ends. Ends found in both lists cut the tokens into groups
that spell the same bytes. Within a group, tokens whose byte ranges overlap are
linked. The links of the whole corpus then show which ids belong together.

No token of either tokenizer reaches from another character over a following
space or line feed, so texts are cut there. The words that a task has not met
before are aligned together, as one text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rillet.llm.batches import documents, map_slices, tokenizer_file
from rillet.llm.pieces import SPACE, model_file
from rillet.llm.words import byte_symbols
from rillet.session import materialize

#: White space and what follows, up to the next space or line feed after another character.
_WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Bytes that a worker may use for words it has met, and about how many one takes beside its text and links.
_MEMORY = 128 << 20
_ENTRY = 350
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
#: How byte-level vocabularies cut a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Id pairs whose corpus counts every task gets; rarer ones are looked up by a join.
COMMON_PAIRS = 1 << 18


class Aligner:
    """Aligns a byte-level vocabulary (A) with a SentencePiece model (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as f:
            file = json.load(f)
        to_byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        special = {token["content"] for token in file["added_tokens"]}
        # In these files ids rise in the order of the merges. Special tokens are left out: their strings are plain text.
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in file["model"]["vocab"].items() if token not in special}
        self.words_bpe = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole_bpe = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.pieces = model = SentencePieceProcessor(model_file=piece_path)
        sizes_a = {i: len(token) for token, i in ranks.items()}
        self.sizes_a = np.array([sizes_a.get(i, 0) for i in range(max(sizes_a) + 1)])
        # A byte piece spells one byte, any other its characters, with a space for the one that stands for it.
        self.sizes_b = np.array([1 if model.is_byte(i) else len(model.id_to_piece(i).replace(SPACE, " ").encode()) for i in range(len(model))])
        # An id as text: of A within and at the end of its part of a group, then the same of B.
        n_a, n_b = len(self.sizes_a), len(self.sizes_b)
        self.names = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]
        self.known, self.used = {}, 0

    def encode_a(self, text: str) -> list[int]:
        ids, start = [], 0
        # The split pattern overflows its stack on very long white space. That is one word, less a last character before other text.
        for run in _LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            ids += self.words_bpe.encode_ordinary(text[start:run.start()]) + self.whole_bpe.encode_ordinary(text[run.start():stop])
            start = stop
        return ids + self.words_bpe.encode_ordinary(text[start:])

    def align(self, words: list[str]) -> Iterator[tuple[int, str, bytes]]:
        """Per word the number of A tokens, the groups as text, and the links.

        Groups look like ``a1,a2|b1;``. A link is the id of A times 2^32 plus that
        of B. Every word starts with white space, and only the last may end with it.
        """
        # B puts a space before a text, so a full stop comes before the first word.
        text = "." + "".join(words)
        ids_a, ids_b = np.array(self.encode_a(" " + text)), np.array(self.pieces.encode(text))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        after_a, after_b = ({end: i for i, end in enumerate(ends.tolist(), 1)} for ends in (ends_a, ends_b))
        common = sorted(after_a.keys() & after_b.keys())
        cuts_a, cuts_b = (np.array(list(map(after.__getitem__, common))) for after in (after_a, after_b))

        # Each group's ids of A, then those of B; the last id of each part has another mark behind it.
        codes_a, codes_b = ids_a.copy(), ids_b + 2 * len(self.sizes_a)
        codes_a[cuts_a - 1] += len(self.sizes_a)
        codes_b[cuts_b - 1] += len(self.sizes_b)
        sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        codes[np.arange(len(ids_a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = codes_a
        codes[np.arange(len(ids_b)) + np.repeat(cuts_a, sizes_b)] = codes_b

        # Between two neighbouring ends of any token lie bytes of just one token of A and one of B: these are linked.
        ends = np.union1d(ends_a, ends_b)
        links = (ids_a[np.searchsorted(ends_a, ends)] << 32) + ids_b[np.searchsorted(ends_b, ends)]
        names, links = list(map(self.names.__getitem__, codes.tolist())), links.tobytes()

        borders = np.cumsum([len(" ."), *(len(word.encode()) for word in words)])
        at_a, at_b, at_link = (np.searchsorted(e, borders, "right").tolist() for e in (ends_a, ends_b, ends))
        for k in range(len(words)):
            yield at_a[k + 1] - at_a[k], "".join(names[at_a[k] + at_b[k]:at_a[k + 1] + at_b[k + 1]]), links[8 * at_link[k]:8 * at_link[k + 1]]

    def learn(self, words: set[str]) -> None:
        """Align the words and remember them."""
        inner = [word for word in words if not word[-1].isspace()]
        for group in [inner, *([word] for word in words if word[-1].isspace())]:
            for word, found in zip(group, self.align(group) if group else ()):
                self.known[word] = found
                self.used += _ENTRY + len(found[1]) + len(found[2])

    def align_texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Numbers of A tokens, B tokens and groups of a space and each text, a digest of the groups, and the links.

        All are zero or empty for an empty text and for one that B spells differently.
        """
        if self.used > _MEMORY:
            self.known, self.used = {}, 0
        # B writes a space for the character that stands for one inside its pieces.
        cut = [_WORD.findall(" " + text) if text and SPACE not in text else [] for text in texts]
        self.learn(set().union(*cut).difference(self.known))
        for words in cut:
            if not words:
                yield 0, 0, 0, "", np.empty(0, np.int64)
                continue
            n_a, groups, links = zip(*map(self.known.__getitem__, words))
            groups, links, n_a = "".join(groups), np.frombuffer(b"".join(links), np.int64), sum(n_a)
            # A group has one link less than tokens.
            n_groups = groups.count(";")
            yield n_a, len(links) + n_groups - n_a, n_groups, hashlib.sha256(groups[:-1].encode()).hexdigest(), links


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two files, loaded once per Python worker."""
    return Aligner(byte_path, piece_path)


def lists(sizes: list[int] | np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per row the numbers of tokens, groups and links, a digest of the groups, and how often each id pair is linked."""

    def make():
        both = aligner(byte_path, piece_path)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            n_a, n_b, n_groups, groups, links = zip(*both.align_texts(batch.column("text").to_pylist()))
            pairs, times = zip(*(np.unique(each, return_counts=True) for each in links))
            sizes = list(map(len, pairs))
            columns = [pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups, list(map(len, links)))]
            return pa.record_batch([batch.column("row"), batch.column("doc_id"), *columns, pa.array(groups, pa.string()),
                                    lists(sizes, np.concatenate(pairs)), lists(sizes, np.concatenate(times).astype(np.int64))],
                                   ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

        return step

    source = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(source, "text", make, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                            "groups_sha256 string, pairs array<long>, times array<long>")


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """Each linked id pair of the corpus with its number of links, and whether no other pair of its B id has more."""
    counts = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("count"))
    counts = materialize(counts.select(F.col("pairs").alias("pair"), F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b"), "count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def look_up(aligned: DataFrame, common: pa.Table) -> DataFrame:
    """Sums over each row's links that are among the ``common`` pairs, and the pairs that are not."""
    known, counts, best = (common.column(c).to_numpy() for c in ("pair", "count", "best"))

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            ends = np.cumsum([0, *batch.column("pairs").value_lengths().to_numpy()])
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])

            hits = np.where(found, times, 0)
            sums = [per_row(hits * best[at]), per_row(hits * counts[at])] if len(known) else [np.zeros(batch.num_rows, np.int64)] * 2
            rest = per_row(~found)
            kept = [batch.column(c) for c in KEPT]
            return pa.record_batch([*kept, *map(pa.array, sums), lists(rest, pairs[~found]), lists(rest, times[~found])],
                                   [*KEPT, "n_best", "count_sum", "pairs", "times"])

        return step

    kept = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in KEPT)
    return map_slices(aligned, "groups_sha256", make, f"{kept}, n_best long, count_sum long, pairs array<long>, times array<long>")


KEPT = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Per document, how its tokens align, and how well its links agree with those of the whole corpus.

    ``n_best`` counts the links whose id pair is linked at least as often in the
    corpus as any other pair of its B id; ``count_sum`` adds up the corpus counts
    over the links. A null or empty text, and one that the models spell
    differently, has no tokens: zeros and an empty digest. Every row gives one
    row, also repeated ones and those with a null ``doc_id``; an empty table
    gives an empty result. Other columns are not read.
    """
    aligned = materialize(align_documents(docs, tokenizer_file(byte_path, "byte_bpe_50k.json"), model_file(piece_path)))
    counted = materialize(linked_pairs(aligned))
    common = counted.orderBy(F.desc("count"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    scored = materialize(look_up(aligned, common))
    rest = (scored.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counted, F.col("pairs") == F.col("pair"))
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_count")))
    return scored.drop("pairs", "times").join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    return align_tokens(documents(spark, tables_dir))
