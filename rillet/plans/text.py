"""Batch jobs over the text inbox, each a function of ``(spark, tables_dir)``.

Lines arrive in order ``(arrived_at, line_id)``; tokens follow in position
order within a line. Files dropped again under a copy name count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import words as W
from rillet.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def tokens(spark: SparkSession, tables_dir: str, sep: str = " ") -> DataFrame:
    return W.tokenize(lines(spark, tables_dir), "line", sep, keep=("line_id", "arrived_at"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its position and the count 1."""
    return tokens(spark, tables_dir).select("line_id", "pos", "word", "one")


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all inbox lines."""
    return W.word_count(tokens(spark, tables_dir))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word occurrence in arrival order with its word's count so far."""
    return W.running_word_count(tokens(spark, tables_dir)).select("line_id", "pos", "word", "count")


def word_count_to_db(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert each word's current count into the word-count table (prior rows kept)."""
    from rillet.sinks.stores import KeyedTable
    from rillet.session import fresh_dir
    from rillet.sources.tables import WORD_TOTALS

    table = KeyedTable(spark, out_dir or fresh_dir(spark, "word_totals"), ["word"], WORD_TOTALS,
                       seed=read_table(spark, tables_dir, "word_totals"))
    counts = W.word_count(tokens(spark, tables_dir)).select("word", F.col("count").alias("ct"))
    return table.upsert(counts)


def word_count_to_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Documents keyed by (word, running count) for comma-separated words."""
    from pyspark.sql import types as T

    from rillet.sinks.stores import KeyedTable
    from rillet.session import fresh_dir

    schema = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType())])
    index = KeyedTable(spark, out_dir or fresh_dir(spark, "word_index"), ["doc_id"], schema)
    docs = W.count_pairs(tokens(spark, tables_dir, sep=",")).withColumn(
        "doc_id", F.concat_ws("_", F.col("word"), F.col("count").cast("string")))
    return index.upsert(docs).select("word", "count")


def sliding_word_count(spark: SparkSession, tables_dir: str, size: str = "30 seconds",
                       slide: str = "5 seconds") -> DataFrame:
    """Word counts per sliding window of arrival time."""
    return W.window_word_count(tokens(spark, tables_dir), "arrived_at", size, slide)


def first_seen_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word at its first occurrence."""
    return W.first_seen(tokens(spark, tables_dir))


def first_seen_words_across_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First occurrences of words never passed on before, and the updated shared set.

    The set's earlier members come from ``seen_words``; the new members are
    added by writing the next version of the set.
    """
    from rillet.sinks.stores import KeyedTable, write_snapshot
    from rillet.session import fresh_dir
    from rillet.sources.tables import SEEN_WORDS

    seen = KeyedTable(spark, out_dir or fresh_dir(spark, "seen_words"), ["word"], SEEN_WORDS,
                      seed=read_table(spark, tables_dir, "seen_words"))
    new = W.first_seen_not_in(tokens(spark, tables_dir), seen.read())
    out = write_snapshot(new, f"{seen.folder}_output")
    seen.upsert(out.select("word"))
    return out


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: new distinct words and vocabulary size so far."""
    return W.vocabulary_growth(lines(spark, tables_dir), tokens(spark, tables_dir))


def file_lines_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every inbox line as one unkeyed message; the topic read back."""
    from rillet.sinks.stores import Topic
    from rillet.session import fresh_dir

    topic = Topic(spark, out_dir or fresh_dir(spark, "lines_topic"))
    topic.write(lines(spark, tables_dir).select(F.col("line").alias("value"), "line_id"), batch_id=0)
    return topic.read().select("line_id", "value")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct words per arrival hour, with exact token counts."""
    from rillet.operators.profiles import approx_distinct_per_bucket

    return approx_distinct_per_bucket(tokens(spark, tables_dir), "arrived_at", 3600)


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent words with their counts."""
    from rillet.operators.profiles import heavy_hitters

    return heavy_hitters(tokens(spark, tables_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

# Tokens: split on single spaces, trailing empty tokens dropped.
TOKENS_SQL = r"""
WITH pieces AS (
  SELECT line_id, arrived_at,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM text_lines
)
SELECT line_id, arrived_at, pos::INTEGER AS pos, toks[pos] AS word, 1 AS one
FROM (SELECT line_id, arrived_at, toks, generate_subscripts(toks, 1) AS pos FROM pieces)
"""

# Occurrences of every distinct word.
BATCH_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"

# Each word at its first occurrence in arrival order.
FIRST_SEEN_WORDS_SQL = f"""
SELECT word, line_id, pos FROM ({TOKENS_SQL})
QUALIFY row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) = 1
"""

# Every token with its position.
TOKENIZE_LINES_SQL = f"SELECT line_id, pos, word, one FROM ({TOKENS_SQL})"

# Each occurrence with its word's count so far.
RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
  count(*) OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({TOKENS_SQL})
"""

# Word counts per 30 s arrival window sliding every 5 s.
SLIDING_WORD_COUNT_SQL = f"""
SELECT word, make_timestamptz(s) AS window_start, make_timestamptz(s + 30000000) AS window_end, count(*) AS count
FROM (SELECT word, unnest([b - 25000000, b - 20000000, b - 15000000, b - 10000000, b - 5000000, b]) AS s
      FROM (SELECT word, epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000 AS b FROM ({TOKENS_SQL})))
GROUP BY word, s
"""

# First occurrences of words not yet in the shared set.
FIRST_SEEN_WORDS_ACROSS_RUNS_SQL = f"""
SELECT word, line_id, pos FROM ({FIRST_SEEN_WORDS_SQL}) WHERE word NOT IN (SELECT word FROM seen_words)
"""

# New words per line and vocabulary size so far.
VOCABULARY_GROWTH_SQL = f"""
SELECT l.line_id, coalesce(n.new_words, 0) AS new_words,
  sum(coalesce(n.new_words, 0)) OVER (ORDER BY l.arrived_at, l.line_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS vocabulary
FROM text_lines l LEFT JOIN (SELECT line_id, count(*) AS new_words FROM ({FIRST_SEEN_WORDS_SQL}) GROUP BY line_id) n
  USING (line_id)
"""

# The word-count table after upserting every word's count.
WORD_COUNT_TO_DB_SQL = f"""
SELECT word, count AS ct FROM ({BATCH_WORD_COUNT_SQL})
UNION ALL
SELECT word, ct FROM word_totals WHERE word NOT IN (SELECT word FROM ({BATCH_WORD_COUNT_SQL}))
"""

# Messages of every inbox line.
FILE_LINES_TO_TOPIC_SQL = "SELECT line_id, line AS value FROM text_lines"

# Every (word, count so far) pair of comma-separated words.
WORD_COUNT_TO_INDEX_SQL = r"""
WITH pieces AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM text_lines
), words AS (SELECT unnest(toks) AS word FROM pieces)
SELECT word, unnest(generate_series(1, count(*))) AS count FROM words GROUP BY word
"""
