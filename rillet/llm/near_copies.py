"""Near duplicates by consistent weighted sampling of TF-IDF word shingles.

A text is a weighted set: its five-word shingles, each weighing its count times
its inverse document frequency, so passages that half the corpus repeats weigh
little. Improved consistent weighted sampling draws one shingle per seed such
that two texts draw the same with the probability of their weighted Jaccard
similarity. Texts that agree on all samples of a band are candidates, and
candidates are compared exactly.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, map_slices
from rillet.llm.components import components
from rillet.llm.shingles import group, inverse_frequencies, mix, shingles, word_hashes
from rillet.session import materialize

#: A pair at the similarity of 0.8 agrees in a band with probability 0.8**4, so all 14 bands miss one pair in 1600.
BANDS, PER_BAND = 14, 4

#: Samples are drawn by the weights' logarithms to the nearest of these steps. Only the later comparison needs exact weights.
STEPS_PER_UNIT = 8

_random = np.random.default_rng(10)
_SEEDS = _random.integers(1, 1 << 63, BANDS * PER_BAND, dtype=np.uint64) | np.uint64(1)
# The three random variables of the sampling, indexed by 16 bits of a shingle's hash under a seed.
_STEPS = _random.standard_gamma(2, 1 << 16).astype(np.float32)
_LOG_COSTS = np.log(_random.standard_gamma(2, 1 << 16)).astype(np.float32)
_SHIFTS = _random.random(1 << 16, dtype=np.float32)


@lru_cache(maxsize=256)
def _draws(log_weight: float) -> tuple[np.ndarray, np.ndarray]:
    """For shingles of one weight: what each value of the random variables costs, and the level it reaches."""
    level = np.floor(np.float32(log_weight) / _STEPS + _SHIFTS)
    return _LOG_COSTS - _STEPS * (level - _SHIFTS + 1), level.astype(np.int64).astype(np.uint64)


def samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One sample per seed: a hash of the drawn shingle and of the level that its weight reaches."""
    best, drawn = np.full(len(_SEEDS), np.inf, np.float32), np.zeros(len(_SEEDS), np.uint64)
    steps, every = np.rint(np.log(weights) * STEPS_PER_UNIT), np.arange(len(_SEEDS))
    for step in np.unique(steps):
        costs, levels = _draws(float(step) / STEPS_PER_UNIT)
        alike = hashes[steps == step]
        for start in range(0, len(alike), 1024):
            part = alike[start:start + 1024]
            entry = ((_SEEDS[:, None] * part) >> np.uint64(48)).view(np.int64)
            cost = costs[entry]
            least = cost.argmin(axis=1)
            better = cost[every, least] < best
            best = np.where(better, cost[every, least], best)
            drawn = np.where(better, mix(part[least] + levels[entry[every, least]]), drawn)
    return drawn


def bands(drawn: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for column in drawn.reshape(BANDS, PER_BAND).T:
        keys = mix(keys * _SEEDS[0] + column)
    return keys.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets, each given as ascending hashes and their weights."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1e-30))


def _text_key(data: bytes, words: np.ndarray) -> bytes:
    """Texts with the same words in the same order share a key, as do equal texts without words."""
    return hashlib.blake2b(words.tobytes() if len(words) else b"text" + data, digest_size=16).digest()


def _signed(docs: DataFrame, idf) -> DataFrame:
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, signatures, totals = [], [], []
            for value in batch.column("text").cast(pa.binary()):
                data = value.as_py() or b""
                words = word_hashes(data)
                hashes, counts = shingles(words)
                weights = counts * idf.value[group(hashes)]
                keys.append(_text_key(data, words))
                totals.append(float(weights.sum()))
                signatures.append(bands(samples(hashes, weights)) if len(hashes) else [])
            columns = [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(totals, pa.float64()), pa.array(signatures, pa.list_(pa.int64()))]
            return pa.record_batch(columns, ["doc_id", "text_key", "total", "bands"])

        return step

    return map_slices(docs, "text", make, "doc_id long, text_key binary, total double, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """Each text's shingles, as bytes."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for value in batch.column("text").cast(pa.binary()):
                data = value.as_py() or b""
                words = word_hashes(data)
                hashes, counts = shingles(words)
                rows.append((_text_key(data, words), hashes.tobytes(), np.minimum(counts, 0xFFFFFFFF).astype("<u4").tobytes()))
            return pa.record_batch([pa.array(c, pa.binary()) for c in zip(*rows, strict=True)], ["text_key", "hashes", "counts"])

        return step

    return map_slices(docs, "text", make, "text_key binary, hashes binary, counts binary")


def _paired(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with the shingles of both."""
    for n in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(n), F.col("hashes").alias(f"{n}_hashes"), F.col("counts").alias(f"{n}_counts")), n)
    return pairs.select("a", "b", "a_hashes", "a_counts", "b_hashes", "b_counts")


def _linked(pairs: DataFrame, sets: DataFrame, idf, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""

    def make():
        def weighed(hashes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
            keys = np.frombuffer(hashes, np.uint64)
            return keys, np.frombuffer(counts, "<u4") * idf.value[group(keys)]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            near = [
                similarity(weighed(r["a_hashes"], r["a_counts"]), weighed(r["b_hashes"], r["b_counts"])) >= threshold
                for r in batch.to_pylist()
            ]
            return batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

        return step

    return map_slices(_paired(pairs, sets), "a_hashes", make, "a long, b long")


def _beyond(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each pair, the shingles that ``a`` has and ``b`` lacks: ``node``, ``centre``, ``shingle``."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            own = [np.setdiff1d(np.frombuffer(a.as_py(), np.int64), np.frombuffer(b.as_py(), np.int64), assume_unique=True) for a, b in zip(batch.column("a_hashes"), batch.column("b_hashes"), strict=True)]
            lengths = [len(x) for x in own]
            nodes, centres = (np.repeat(batch.column(c).to_numpy(), lengths) for c in "ab")
            return pa.record_batch([pa.array(nodes), pa.array(centres), pa.array(np.concatenate(own))], ["node", "centre", "shingle"])

        return step

    return map_slices(_paired(pairs, sets), "a_hashes", make, "node long, centre long, shingle long")


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    A class holds the texts that a chain of pairs with a weighted Jaccard
    similarity of ``threshold`` or more connects; ``class_id`` is its smallest
    ``doc_id`` and that row is ``kept``. Texts with the same words are always
    in one class; texts without words only if they are identical (null counts
    as empty). Of rows that repeat an id exactly one is kept. A row with a null
    id takes part, and is kept only if no other row of its class has an id.

    No group of copies is expanded into its pairs. Equal texts are one node.
    In each bucket of candidates all nodes are compared with the one that has
    most company, usually the text that the others are copies of, and with one
    other. If that leaves the bucket in several classes, two of its texts can
    still be similar, but then they share words that the centre lacks. So they
    are grouped by the shingles that they have beyond it and compared once more.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    idf = spark.sparkContext.broadcast(inverse_frequencies(docs))  # one megabyte
    rows = materialize(_signed(docs, idf).withColumn("row", F.monotonically_increasing_id()))

    nodes = materialize(rows.groupBy("text_key").agg(F.min("row").alias("node")))
    chosen = rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    placed = chosen.select(F.col("row").alias("node"), "total", F.explode("bands").alias("key"))
    sizes = materialize(placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    crowded = placed.join(sizes, "key")
    # The text that others are copies of shares the most buckets with them, so it is tried first.
    crowded = crowded.join(crowded.groupBy("node").agg(F.sum("n").alias("company")), "node")
    first, other = F.max(F.struct("company", "node"))["node"].alias("first"), F.min(F.struct(F.xxhash64("node", "key"), "node"))["node"].alias("other")
    crowded = materialize(crowded.join(crowded.groupBy("key").agg(first, other), "key").select("key", "node", "total", "company", "first", "other"))

    wanted = crowded.select(F.col("node").alias("row")).distinct()
    known = rows.join(wanted, "row", "left_semi").select("doc_id", "text_key", F.col("row").alias("node"))
    texts = docs.join(known.select(F.col("doc_id").alias("id")).distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = materialize(_sets(texts).join(known.select("text_key", "node"), "text_key").dropDuplicates(["node"]).drop("text_key"))

    totals = crowded.select("node", "total").distinct()
    stars = crowded.select("node", F.explode(F.array("first", "other")).alias("b"), "total").where("node <> b")
    stars = stars.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    links = materialize(_linked(_of_like_weight(stars, totals, threshold), sets, idf, threshold))

    pairs = materialize(_through_details(crowded, components(links), sets).join(stars, ["a", "b"], "left_anti"))
    joined = components(links.union(_linked(_of_like_weight(pairs, totals, threshold), sets, idf, threshold)))

    of_row = (
        rows.select("doc_id", "row", "text_key").join(nodes, "text_key").join(joined, "node", "left")
        .select("doc_id", "row", F.coalesce("component", "node").alias("component"))
    )
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    classes = of_row.groupBy("component").agg(F.count("*").alias("class_size"), best)
    return of_row.join(classes, "component").select(
        "doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept")
    )


def _of_like_weight(pairs: DataFrame, totals: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose total weights allow the similarity: it is at most the smaller total over the larger."""
    a, b = (totals.select(F.col("node").alias(n), F.col("total").alias(f"{n}_total")) for n in "ab")
    like = F.least("a_total", "b_total") >= F.greatest("a_total", "b_total") * (threshold - 1e-6)
    return pairs.join(a, "a").join(b, "b").where(like).select("a", "b")


def _through_details(crowded: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs from different components that share a bucket and a shingle which the bucket's centre lacks.

    Each group of texts with such a shingle is again held against the one with most company only.
    """
    member = crowded.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = member.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = materialize(mixed.where("n > 2 and least <> most").select("key"))
    beside = member.join(mixed, "key", "left_semi").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    known = member.select("node", "company", "component").distinct()
    details = materialize(_beyond(beside, sets)).join(known, "node")
    centre = F.max(F.struct("company", "node", "component")).alias("to")
    centres = details.groupBy("centre", "shingle").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"), centre)
    centres = centres.where("n > 1 and least <> most").select("centre", "shingle", "to")
    pairs = details.join(centres, ["centre", "shingle"]).where("component <> to.component")
    return pairs.select(F.least("node", "to.node").alias("a"), F.greatest("node", "to.node").alias("b")).distinct()


def without_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, columns unchanged, with one document of each class of near copies.

    Rows with a null ``doc_id`` stay, and rows that share an id stay or go together.
    """
    gone = near_copies(docs, threshold).groupBy("doc_id").agg(F.max("kept").alias("stays")).where("not stays").select("doc_id")
    return docs.join(materialize(gone), "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its class of near copies and whether it is the one that stays."""
    return near_copies(documents(spark, tables_dir))
