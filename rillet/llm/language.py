"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character n-grams, weighted by TF-IDF and scaled
to length one. The training texts of each language are clustered, so a language
with several spellings or registers gets several centroids. The language of the
centroid with the largest cosine wins; a text further from it than the
cluster's own training texts are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, held_out, map_slices, slices
from rillet.llm.ngrams import characters, hashed
from rillet.session import ship_package

SIZES = range(1, 4)
BITS = 13
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram of letters and word borders occurs; None for a text without letters."""
    total, seen = np.zeros(1 << BITS), False
    for codes in characters((text or "").lower(), 1):
        letter = _letters()[codes]
        seen |= bool(letter.any())
        border = np.concatenate([[True], ~letter, [True]])
        codes = np.where(border, np.uint32(32), np.concatenate([[0], codes, [0]]).astype("<u4"))
        codes = codes[~(border & np.concatenate([[False], border[:-1]]))]
        for _, hashes in hashed(codes, SIZES, BITS):
            total += np.bincount(hashes, minlength=len(total))
    return total if seen else None


def vector(text: str | None, idf: np.ndarray) -> np.ndarray | None:
    found = counts(text)
    if found is None:
        return None
    weights = np.log1p(found) * idf
    return (weights / np.linalg.norm(weights)).astype(np.float32)


def cluster(vectors: np.ndarray, wanted: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids of length one, and the smallest cosine of a member to each."""
    chosen = [0]
    while len(chosen) < min(wanted, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centres = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    least = [cosines[nearest == k, k].min() if (nearest == k).any() else 1.0 for k in range(len(centres))]
    return centres, np.array(least)


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text is too far from everything learned."""
        vectors = [vector(x, self.idf) for x in texts]
        known = [k for k, v in enumerate(vectors) if v is not None]
        found = [(UNKNOWN, 0.0, True)] * len(texts)
        if known and self.languages:
            cosines = np.stack([vectors[k] for k in known]) @ self.centroids.T
            for k, row, best in zip(known, cosines, cosines.argmax(axis=1).tolist(), strict=True):
                found[k] = self.languages[best], float(np.clip(row[best], 0, 1)), bool(row[best] < self.reach[best])
        return found


def train(docs: DataFrame, per_language: int = 300, clusters: int = 4, margin: float = 0.8) -> LanguageModel:
    """Learn from the rows with a ``lang`` that are not held out.

    Document frequencies count all of them. The centroids come from about
    ``per_language`` texts of each language, chosen by the hash of the id.
    A text is rejected below ``margin`` times the smallest cosine that a
    cluster's own texts have.
    """
    ship_package(docs.sparkSession)
    usable = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    found = counts(text)
                    if found is not None:
                        seen += found > 0
                        rows += 1
        yield pa.record_batch([pa.array(np.arange(-1, len(seen))), pa.array(np.append(rows, seen))], ["part", "n"])

    sums = usable.select("text").mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").toArrow()
    numbers = sums.column("n").to_numpy() if sums.num_rows else np.zeros(1 + (1 << BITS))
    idf = np.log1p(numbers[0] / (numbers[1:] + 1)) + 1e-3

    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(idf, [], np.empty((0, 1 << BITS)), np.empty(0))
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003)
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def centroids(table: pa.Table) -> pa.Table:
        vectors = [v for v in (vector(x, shared.value) for x in table.column("text").to_pylist()) if v is not None]
        if not vectors:
            return pa.table({"lang": pa.array([], pa.string()), "centre": pa.array([], pa.binary()), "reach": pa.array([], pa.float64())})
        centres, least = cluster(np.stack(vectors), clusters)
        lang = table.column("lang")[0].as_py()
        return pa.table({"lang": [lang] * len(centres), "centre": [c.astype("<f4").tobytes() for c in centres], "reach": (least * margin).astype(float)})

    rows = chosen.select("lang", "text").groupBy("lang").applyInArrow(centroids, "lang string, centre binary, reach double").orderBy("lang", "centre").collect()
    matrix = np.array([np.frombuffer(r.centre, "<f4") for r in rows]).reshape(len(rows), 1 << BITS)
    return LanguageModel(idf, [r.lang for r in rows], matrix, np.array([r.reach for r in rows]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Texts that are null, empty or without letters get ``und`` with a score of
    0, and so does every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = shared.value.predict(batch.column("text").to_pylist())
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            return pa.record_batch([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", "lang_pred", "score", "rejected"])

        return step

    source = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string").alias("text"))
    return map_slices(source, "text", make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = documents(spark, tables_dir)
    return identify(docs, train(docs))
