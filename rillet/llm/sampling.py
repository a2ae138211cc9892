"""Choose documents that look like a target, by hashed n-gram importance weights.

A table of 256 bytes lower-cases A-Z and blanks all other ASCII characters but
digits and letters, so ``bytes.split`` gives the words of a text in UTF-8. The
CRC of a word seeds that of the run that is one word longer. Counters of the
checksums' buckets, one for the corpus and one for the target, give each bucket
a gain; a document's weight is the mean gain of its runs. Adding fixed noise
from the Gumbel distribution and taking the highest scores draws documents
without replacement in proportion to their weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, map_slices, slices
from rillet.operators.scan import Agg, running
from rillet.session import materialize, ship_package

#: Lower-cases A-Z, keeps 0-9, a-z and all bytes of characters beyond ASCII, and blanks the rest.
BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK_BYTES = 1 << 20


def word_blocks(text: str) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time."""
    data, start = text.encode().translate(BYTES), 0
    while start < len(data):
        stop = data.find(b" ", start + BLOCK_BYTES)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def count_runs(text: str | None, longest: int, buckets: int) -> tuple[int, Counter]:
    """Number of words of a text, and how many of its runs of up to ``longest`` words fall in each bucket."""
    total, found, before = 0, Counter(), []
    for new in word_blocks(text or ""):
        total += len(new)
        words = before + new
        spaced = [b" " + word for word in words]
        sums = list(map(crc32, words))
        for n in range(1, longest + 1):
            if n > 1:
                sums = list(map(crc32, spaced[n - 1:], sums))
            # Runs that end among the words of the block before are counted already.
            found.update(map(buckets.__rmod__, sums[max(0, len(before) - n + 1):]))
        before = words[len(words) - longest + 1:] if len(words) >= longest else words
    return total, found


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> Counter:
    """Runs per bucket over all texts: one counter per task, summed by Spark; at most ``buckets`` rows come back."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text"):
                    total.update(count_runs(text.as_py(), longest, buckets)[1])
        yield pa.record_batch([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket int, n long")
    return Counter({row.bucket: row.n for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()})


def bucket_gains(corpus: Counter, target: Counter, buckets: int) -> list[int]:
    """Per bucket, a thousand times the logarithm of how much likelier the target is to use it, rounded down."""
    all_corpus, all_target = corpus.total() + buckets, target.total() + buckets
    return [math.floor(1000 * math.log((target[b] + 1) * float(all_corpus) / ((corpus[b] + 1) * float(all_target)))) for b in range(buckets)]


def weigh(docs: DataFrame, gains: list[int], longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean gain of the runs, 0 without any) of every row."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in batch.column("text"):
                n_words, found = count_runs(text.as_py(), longest, len(gains))
                n = found.total()
                rows.append((n_words, n, sum(gains[b] * times for b, times in found.items()) // n if n else 0))
            return pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))], ["doc_id", "n_words", "n_features", "weight"])

        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_slices(source, "text", make, f"doc_id {kind}, n_words long, n_features long, weight long")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2,
                      buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) with the highest scores are drawn, ties going to the smaller
    ``doc_id``; others have a null ``rank``. The same seed and ids draw the same
    documents. A null or empty text has no words and weight 0. Repeated rows
    count each and get ranks of their own; a null ``doc_id`` draws its noise as
    an empty id. An empty table gives an empty result, an empty target makes
    rare runs weigh more. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)
    # The first 32 bits of a digest, as a number in (0, 1).
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    weighed = materialize(weighed.withColumns({"_short": F.col("n_words") < min_words, "_falling": -F.col("score")}))
    drawn = weighed.where("NOT _short").count() * percent // 100
    ranked = running(weighed, [], ["_short", "_falling", "doc_id"], [Agg("_place", "sum", F.lit(1).cast("long"))], checkpoint=False)
    # Documents that are too short come after all others, so no place up to the number drawn is theirs.
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank"), "n_words")


def document_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the texts of the benchmark table."""
    return importance_sample(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
