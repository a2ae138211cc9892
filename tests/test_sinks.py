"""Sinks: replayed batches change nothing, and fixture routing cases."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.routing import explode_fields, route_bands
from rillet.plans import outputs, text
from rillet.sinks.stores import KeyedTable, Topic

from conftest import data_dir, spark_rows


def test_keyed_upsert_is_replay_safe(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ct", T.LongType())])
    seed = spark.createDataFrame([("a", 1), ("old", 7)], schema)
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), ["id"], schema, seed=seed)
    batch = spark.createDataFrame([("a", 5), ("b", 2)], schema)
    first = spark_rows(table.upsert(batch))
    again = spark_rows(table.upsert(batch))
    assert first == again == [("a", 5), ("b", 2), ("old", 7)]


def test_topic_batch_written_twice_is_delivered_once(spark):
    topic = Topic(spark, tempfile.mkdtemp(prefix="topic-"))
    msgs = spark.createDataFrame([("x",), ("y",)], "value string")
    topic.write(msgs, 3)
    topic.write(msgs, 3)
    assert sorted(r.value for r in topic.read().collect()) == ["x", "y"]


def test_latest_temp_merge_keeps_unseen_rows_and_reruns_cleanly(spark):
    tables = data_dir("odd")
    out = tempfile.mkdtemp(prefix="merge-")
    first = spark_rows(outputs.latest_temp_db_merge(spark, tables, out_dir=out))
    second = spark_rows(outputs.latest_temp_db_merge(spark, tables, out_dir=out))
    assert first == second
    prior = spark.read.parquet(f"{tables}/sensor_latest.parquet")
    merged = outputs.latest_temp_db_merge(spark, tables, out_dir=tempfile.mkdtemp(prefix="merge-"))
    assert merged.join(prior, "id", "left_anti").count() + prior.count() == merged.count()


def test_word_count_to_db_replaces_counts(spark):
    tables = data_dir("sf0.001")
    merged = {r.word: r.ct for r in text.word_count_to_db(spark, tables).collect()}
    counts = {r.word: r["count"] for r in text.batch_word_count(spark, tables).collect()}
    prior = {r.word: r.ct for r in spark.read.parquet(f"{tables}/word_totals.parquet").collect()}
    for w, c in counts.items():
        assert merged[w] == c
    for w, c in prior.items():
        if w not in counts:
            assert merged[w] == c


def test_sensor_topic_round_trip(spark):
    back = outputs.sensor_filter_to_topic(spark, data_dir("odd"), out_dir=tempfile.mkdtemp(prefix="t-"))
    bad = back.where(F.concat(F.col("id"), F.lit(","), F.col("temp").cast("string")) != F.col("value"))
    assert bad.count() == 0


def test_fixture_splits_and_bands(spark):
    # Made-up lines for the split rule: trailing empty fields dropped, others kept.
    lines = spark.createDataFrame([(1, "a,,b,"), (2, ",a"), (3, ",,"), (4, ""), (5, None)], "k int, line string")
    got = sorted((r.k, r.pos, r.field) for r in explode_fields(lines, "line").collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (2, 2, "a"), (4, 1, "")]
    temps = spark.createDataFrame([(1, "s", 1, 30.1), (2, "s", 2, 30.0), (3, "s", 3, 20.1), (4, "s", 4, 20.0),
                                   (5, "s", 5, float("nan"))], "k int, id string, ts bigint, temp double")
    bands = [r.band for r in route_bands(temps, "temp").orderBy("k").collect()]
    assert bands == ["main", "medium", "medium", "low", "low"]


def test_first_seen_across_runs_outputs_nothing_the_second_time(spark):
    tables = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="seen-")
    first = text.first_seen_words_across_runs(spark, tables, out_dir=out).count()
    second = text.first_seen_words_across_runs(spark, tables, out_dir=out).count()
    assert first > 0 and second == 0


def test_sql_forms_equal_api_forms(spark):
    from rillet.plans import readings, user_functions

    tables = data_dir("odd")
    assert spark_rows(readings.count_avg_per_sensor(spark, tables, use_sql=True)) == \
        spark_rows(readings.count_avg_per_sensor(spark, tables))
    assert spark_rows(user_functions.scalar_udf_id_length(spark, tables, use_sql=True)) == \
        spark_rows(user_functions.scalar_udf_id_length(spark, tables))


def test_quarantine_is_written_and_earlier_results_stay_readable(spark, tmp_path):
    from rillet.plans import json_feed, readings

    tables = data_dir("odd")
    for job in (readings.reading_parse_errors, readings.dedupe_redelivered, json_feed.json_reading_errors):
        out = str(tmp_path / job.__name__)
        first = job(spark, tables, out)
        job(spark, tables, out)
        assert first.count() > 0
        assert spark.read.parquet(f"{out}/v={2:012d}").count() == first.count()
    readings.parse_readings(spark, tables, str(tmp_path / "beside"))
    assert spark.read.parquet(str(tmp_path / "beside")).count() == readings.reading_parse_errors(spark, tables).count()


def test_index_holds_json_documents(spark, tmp_path):
    outputs.readings_index_append(spark, data_dir("odd"), out_dir=str(tmp_path))
    document = spark.read.parquet(str(tmp_path)).selectExpr("from_json(document, 'id string, temp double') AS d").first().d
    assert document.id == "sensor_1"
