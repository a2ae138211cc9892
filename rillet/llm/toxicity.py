"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the character n-grams that it contains. Each is
scaled by its naive Bayes log-count ratio, the logarithm of how much more often
toxic training texts contain it than clean ones, and a logistic regression
weighs the scaled features. Character n-grams also catch toxic stems inside
longer, inflected or unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, held_out, map_slices
from rillet.llm.ngrams import blocks
from rillet.session import materialize, ship_package

SIZES = range(3, 6)
BITS = 18
#: Standard errors by which an n-gram's shares in toxic and clean texts differ to make it a feature.
DEVIATIONS = 4


def present(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a text, without regard to case."""
    seen = np.zeros(1 << BITS, bool)
    for hashes in blocks((text or "").lower(), SIZES, BITS):
        seen[hashes] = True
    return np.flatnonzero(seen)


@dataclass
class ToxicityModel:
    """``weights`` holds, per hashed n-gram, its regression weight times its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        telling = self.weights != 0
        found = [hashes[telling[hashes]] for hashes in blocks((text or "").lower(), SIZES, BITS)]
        total = self.bias + float(self.weights[np.unique(np.concatenate(found))].sum()) if found else self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def telling(counts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams whose shares differ by more than chance explains, and their log-count ratios.

    ``counts`` has the number of clean and of toxic examples with each n-gram, ``n`` that of all examples.
    """
    clean, bad = counts[0] / n[0], counts[1] / n[1]
    ratio = np.log((counts[1] + 1) / (n[1] + 2)) - np.log((counts[0] + 1) / (n[0] + 2))
    pooled = counts.sum(axis=0) / n.sum()
    error = np.sqrt(pooled * (1 - pooled) * (1 / n[0] + 1 / n[1])) + 1e-9
    kept = np.flatnonzero(np.abs(bad - clean) > DEVIATIONS * error)
    return kept, ratio[kept]


def fit(features: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a regression on the places in ``scale`` of the n-grams that each example has."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate(features)
    value, target = scale[column], toxic.astype(float)
    # Both classes weigh the same, however many examples each has.
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    # Adam, over the weights and, last, the bias.
    w, mean, spread = np.zeros((3, len(scale) + 1))
    for t in range(1, rounds + 1):
        z = np.bincount(row, w[column] * value, len(features)) + w[-1]
        slip = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) * importance
        gradient = np.append(np.bincount(column, slip[row] * value, len(scale)) + penalty * w[:-1], slip.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        w -= 0.02 * mean / (1 - 0.9**t) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-9)
    return w[:-1] * scale, float(w[-1])


def gram_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many clean and toxic examples have each n-gram, and how many there are; counted in the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the examples themselves.
        found = np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            for toxic, grams in zip(batch.column("toxic").to_pylist(), batch.column("grams"), strict=True):
                found[toxic, np.frombuffer(grams.as_buffer(), "<u4")] += 1
                found[toxic, -1] += 1
        used = np.flatnonzero(found.any(axis=0))
        yield pa.record_batch([pa.array(used), pa.array(found[0, used]), pa.array(found[1, used])], ["gram", "clean", "bad"])

    # At most one row for each of the 2**18 hashes.
    sums = rows.mapInArrow(count, "gram long, clean long, bad long").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad")).toArrow()
    counts = np.zeros((2, (1 << BITS) + 1))
    counts[:, sums.column("gram").to_numpy()] = sums.column("clean").to_numpy(), sums.column("bad").to_numpy()
    return counts[:, :-1], counts[:, -1]


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many clean documents.

    They are the ones with the smallest hashes among all documents with a label
    that are not held out. Rows with a null id or label, or a label other than
    0 and 1, are left out. Without examples of both classes every text gets the
    share of toxic labels as its score. The n-grams are counted in the tasks;
    of the texts only the telling ones come to the driver.
    """
    ship_package(docs.sparkSession)
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    share = usable.agg(F.avg("toxic")).first()[0]
    # Each task keeps its first per_class rows, so no class is sorted in one task.
    clean, bad = (usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (0, 1))
    # Two classes of per_class rows each: small enough to broadcast whatever the input.
    chosen = clean.union(bad)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            grams = [present(x).astype("<u4").tobytes() for x in batch.column("text").to_pylist()]
            return pa.record_batch([batch.column("toxic"), pa.array(grams, pa.binary())], ["toxic", "grams"])

        return step

    rows = materialize(map_slices(texts.select("toxic", "text"), "text", make, "toxic int, grams binary"))
    share = share or 0.0
    model = ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    counts, n = gram_counts(rows)
    kept, scale = telling(counts, n) if n.min() else ([], None)
    if not len(kept):
        return model

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1, np.int32)
        place[kept] = np.arange(len(kept))
        for batch in batches:
            found = (place[np.frombuffer(grams.as_buffer(), "<u4")] for grams in batch.column("grams"))
            yield pa.record_batch([batch.column("toxic"), pa.array([f[f >= 0].tobytes() for f in found], pa.binary())], ["toxic", "grams"])

    examples = rows.mapInArrow(select, "toxic int, grams binary").toArrow()
    features = [np.frombuffer(x.as_buffer(), np.int32) for x in examples.column("grams")]
    model.weights[kept], model.bias = fit(features, examples.column("toxic").to_numpy().astype(bool), scale)
    return model


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function from text to score; the model is broadcast (one megabyte)."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(x.as_py()) for x in texts], pa.float64())

    def of(text: Column) -> Column:
        return score(text.cast("string"))

    return of


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """Score every row of ``docs`` from 0 to 1; a null or empty text scores as a text without n-grams."""
    score = scorer(docs.sparkSession, train(docs, labels, per_class))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that score below 0.5."""
    score = scorer(docs.sparkSession, train(docs, labels, per_class))
    return docs.where(score(F.col("text")) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
