"""Find benchmark texts inside training documents with a positional inverted index.

The index stores where each benchmark word occurs in each document. A passage
occurs where its words' position lists, each shifted by the word's place in
the passage, have a position in common. The lists are intersected from the
rarest word on, so that the long lists of frequent words are only read at the
few places that the rare ones leave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.batches import documents
from rillet.session import materialize

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
END = -1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, as written. Null has no words."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _BETWEEN_WORDS), "")


def lower(word: Column) -> Column:
    """A to Z in lower case, other letters as they are; few words have any, so the others are passed on."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, _UPPER, _LOWER)).otherwise(word)


def vocabulary(texts: DataFrame) -> DataFrame:
    """``word`` and its number ``term``, for the distinct words of ``texts``.

    The empty word, with number ``END``, stands for the end of a document.
    """
    distinct = texts.select(F.explode(words(F.col("text"))).alias("word")).select(lower(F.col("word")).alias("word")).distinct()
    ended = distinct.union(distinct.sparkSession.createDataFrame([("",)], "word string"))
    return materialize(ended.select("word", F.when(F.col("word") == "", END).otherwise(F.monotonically_increasing_id()).alias("term")))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: ``doc`` (a number of the row), ``doc_id``, ``pos`` and ``term`` for every occurrence of one of the ``terms``.

    Every row also has a posting of ``END``, whose position is its number of words.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", F.array_append(words(F.col("text")), F.lit("")).alias("words"))
    placed = numbered.select("doc", "doc_id", F.posexplode("words").alias("pos", "word")).withColumn("word", lower(F.col("word")))
    return materialize(placed.join(terms, "word").drop("word"))


def passage_terms(passages: DataFrame, terms: DataFrame) -> DataFrame:
    """``item`` (a number of the row), ``item_id``, ``size``, ``offset`` and ``term`` for every word of the passages."""
    numbered = passages.select(F.monotonically_increasing_id().alias("item"), "item_id", words(F.col("text")).alias("words"))
    placed = numbered.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
    return materialize(placed.withColumn("word", lower(F.col("word"))).join(terms, "word").drop("word"))


def passage_matches(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """``doc``, ``item`` and ``pos`` of every document word inside an occurrence of a window of a passage.

    ``index`` comes from ``postings`` and ``items`` from ``passage_terms``. A
    window is ``window`` consecutive words of an item; a shorter item is one
    window. With a ``slack`` of 0 the window occurs as an exact phrase. With
    more it occurs in proximity: every word may stand up to ``slack`` words
    before or after its place.
    """
    counts = index.select("term").groupBy("term").agg(F.count("*").alias("uses"))
    counted = items.join(counts, "term", "left").groupBy("item", "size").agg(
        F.sort_array(F.collect_list(F.struct("offset", F.coalesce("uses", F.lit(0)).alias("uses"), "term"))).alias("found")
    )
    # The two rarest words of each window; windows that overlap often have the same ones.
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - window, F.lit(0)))
    rarest = F.transform(starts, lambda s: F.slice(
        F.sort_array(F.transform(F.slice("found", s + 1, window), lambda f: F.struct(f["uses"], f["offset"], f["term"]))), 1, 2
    ))
    pairs = counted.select("item", F.explode(rarest).alias("rare")).distinct()
    pairs = materialize(pairs.select("item", F.col("rare")[0].alias("first"), F.element_at("rare", -1).alias("second")).where("first.uses > 0"))

    moves = F.sequence(F.lit(-slack), F.lit(slack))
    near = index.join(pairs.select("item", "second", F.col("first.offset").alias("offset"), F.col("first.term").alias("term")), "term")
    near = near.select("doc", "item", F.explode(F.transform(moves, lambda m: F.col("pos") - F.col("offset") + m)).alias("start"), "second").distinct()
    near = near.select("doc", "item", "start", F.col("second.term").alias("term"), F.explode(F.transform(moves, lambda m: F.col("start") + F.col("second.offset") + m)).alias("pos"))
    seconds = index.join(pairs.select(F.col("second.term").alias("term")).distinct(), "term", "left_semi")
    places = materialize(near.join(seconds, ["doc", "pos", "term"], "left_semi").select("doc", "item", "start").distinct())

    # All words at the places that are left.
    expected = places.join(items, "item").select(
        "doc", "item", "start", "offset", "size", "term", F.explode(F.transform(moves, lambda m: F.col("start") + F.col("offset") + m)).alias("pos")
    )
    there = index.join(materialize(places.select("doc").distinct()), "doc", "left_semi")
    found = expected.join(there, ["doc", "pos", "term"])
    # Consecutive words of an item form a run; a run as long as a window holds one.
    place = Window.partitionBy("doc", "item", "start")
    found = found.withColumn("run", F.col("offset") - F.dense_rank().over(place.orderBy("offset")))
    run = Window.partitionBy("doc", "item", "start", "run")
    length = F.max("offset").over(run) - F.min("offset").over(run) + 1
    return found.withColumn("length", length).where(F.col("length") >= F.least("size", F.lit(window))).select("doc", "item", "pos").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """One row per row of ``docs`` with the benchmark passages found in it.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage),
    ``n_items`` (distinct benchmark ids found), ``items_sha256`` (of those ids,
    sorted as text and joined by commas) and ``contaminated``. Null and empty
    texts have no words and match nothing. A null benchmark id counts as an
    empty one. Repeated rows get equal results.
    """
    terms = vocabulary(benchmark)
    index, items = postings(docs, terms), passage_terms(benchmark, terms)
    hits = materialize(passage_matches(index, items, window, slack))
    hit_words = hits.select("doc", "pos").distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    names = items.select("item", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name")).distinct()
    hit_items = hits.select("doc", "item").distinct().join(names, "item").groupBy("doc").agg(F.sort_array(F.collect_set("name")).alias("items"))
    found = materialize(hit_words.join(hit_items, "doc"))
    return index.where(F.col("term") == END).join(found, "doc", "left").select(
        "doc_id",
        F.col("pos").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that hold no benchmark passage.

    Rows with a null ``doc_id`` stay, and rows that share an id go if one of them holds a passage.
    """
    gone = contamination(docs, benchmark, window).where("contaminated").select("doc_id").distinct()
    return docs.join(materialize(gone), "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it repeats benchmark texts."""
    return contamination(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
