"""Exact duplicates by content-defined chunk recipes.

Each text, without its ASCII white space, is cut where the bytes just before
the cut hash to a chosen value. So equal passages give equal chunks wherever
they stand. A chunk gets a short identifier, which is checked against the
chunk's SHA-256: an identifier that two different chunks share is replaced by
the digests. A document is then the ordered list of its identifiers, and equal
lists are equal texts. Only identifiers are shuffled, never a text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import documents, map_slices
from rillet.session import materialize

#: Deleted before texts are compared: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of a chunk: at least, on average beyond that, and at most.
SHORTEST, USUAL_BITS, LONGEST = 512, 11, 1 << 16
_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; each cut depends on the 32 bytes before it."""
    ends, last = [], 0
    if len(data) > 2 * SHORTEST:
        rolled = _GEAR[np.frombuffer(data, np.uint8)]
        for shift in (1, 2, 4, 8, 16):
            rolled[shift:] += rolled[:-shift] << np.uint32(shift)
        for end in (np.flatnonzero(rolled >> np.uint32(32 - USUAL_BITS) == 0) + 1).tolist():
            if end - last >= SHORTEST:
                ends.extend(range(last + LONGEST, end, LONGEST))
                ends.append(end)
                last = end
    ends.extend(range(last + LONGEST, len(data), LONGEST))
    return ends + [len(data)] if not ends or ends[-1] < len(data) else ends


def recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Per row: ``doc_id``, characters of the text, SHA-256 of the text without white space, and its chunks."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            points, digests, lists = [], [], []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)
                points.append(len(text or ""))
                digests.append(hashlib.sha256(data).hexdigest())
                chunks, start = [], 0
                for end in chunk_ends(data):
                    chunk = data[start:end]
                    short = (xxhash.xxh3_64_intdigest(chunk) >> (64 - id_bits)) - (1 << (id_bits - 1))
                    chunks.append({"id": short, "digest": hashlib.sha256(chunk).digest()})
                    start = end
                lists.append(chunks)
            kind = pa.list_(pa.struct([("id", pa.int64()), ("digest", pa.binary())]))
            return pa.record_batch([batch.column("doc_id"), pa.array(points, pa.int64()), pa.array(digests), pa.array(lists, kind)], ["doc_id", "points", "text_sha256", "chunks"])

        return step

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(source, "text", make, "doc_id long, points long, text_sha256 string, chunks array<struct<id: long, digest: binary>>")


def exact_copies(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without their ASCII white space;
    a null text counts as empty. Of equal texts the one with the most
    characters stays, then the one with the smallest ``doc_id`` (null last).
    Of rows that are equal in all of that, exactly one stays. ``id_bits``
    shortens the chunk identifiers, which is of use to test their check.
    """
    # Written once: numbers the rows for good, and the later steps do not read the texts again.
    rows = materialize(recipes(docs, id_bits).withColumn("row", F.monotonically_increasing_id()))
    chunks = rows.select("row", F.explode("chunks").alias("chunk")).select("row", "chunk.id", "chunk.digest")
    # Almost always empty; written, so that its size is known and the join need not deal out the chunks.
    shared = materialize(chunks.select("id", "digest").distinct().groupBy("id").count().where("count > 1").select("id"))
    unsure = chunks.join(shared, "id", "left_semi").select("row").distinct().withColumn("unsure", F.lit(True))
    listed = rows.join(unsure, "row", "left").select(
        "row", "doc_id", "points", "text_sha256",
        F.transform("chunks", lambda c: c["id"]).alias("ids"),
        F.when(F.col("unsure"), F.transform("chunks", lambda c: c["digest"])).alias("digests"),
    )
    # The inverted bits of an id are in descending order, also for the smallest 64-bit one.
    best = F.max(F.struct("points", F.col("doc_id").isNotNull(), F.bitwise_not("doc_id").alias("before"), F.col("row"))).alias("best")
    groups = listed.groupBy("ids", "digests").agg(F.count("*").alias("group_size"), best)
    same = F.col("r.ids").eqNullSafe(F.col("g.ids")) & F.col("r.digests").eqNullSafe(F.col("g.digests"))
    return listed.alias("r").join(groups.alias("g"), same).select(
        "r.doc_id", F.bitwise_not("g.best.before").alias("keep_id"), "g.group_size", (F.col("r.row") == F.col("g.best.row")).alias("kept"), "r.text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that stay when exact copies go.

    Rows with a null ``doc_id`` stay, since nothing names them. Rows that
    repeat both an id and a text are reduced to one of them.
    """
    decided = materialize(exact_copies(docs).where("doc_id is not null").select("doc_id", "kept", "text_sha256"))
    gone = decided.groupBy("doc_id").agg(F.max("kept").alias("stays")).where("not stays").select("doc_id")
    rest = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = decided.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rest
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE.decode(), "")
    once = rest.join(repeated, "doc_id", "left_semi").withColumn("_text of copies", text).dropDuplicates(["doc_id", "_text of copies"])
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of equal texts it belongs to and the one that stays."""
    return exact_copies(documents(spark, tables_dir))
