"""The full-text index of log events: complete, and searched without reading all of it."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lakeline.plans import term_index
from lakeline.plans.logs import dedup_events, read_events
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(term_index.log_term_index(spark, root, "test_logs.term_index"), root, term_index.LOG_TERM_INDEX_SQL)


def test_a_word_search_reads_one_folder(spark, data_dir, scratch_dir):
    events = dedup_events(read_events(spark, f"{data_dir}/odd"))
    index = term_index.publish_term_index(events, "test_logs.searched", f"{scratch_dir}/index")
    rows = events.select("event_id", "message", F.date_format("ts", "yyyy.MM").alias("month")).collect()
    for word in ("error", "ERROR", "no such word", "exception"):
        expected = {r.event_id for r in rows if word.lower() in re.findall(r"[^\W_]+", (r.message or "").lower())}
        assert {r.event_id for r in term_index.find_word(index, word).collect()} == expected
        assert {r.event_id for r in term_index.find_word(index, word, "logs-2026.02.*").collect()} == {
            r.event_id for r in rows if r.event_id in expected and r.month == "2026.02"}
    plan = term_index.find_word(index, "error")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*folder#\d+ = \d+", plan) and "EqualTo(term,error)" in plan


def test_hits_are_counted_and_large_ids_kept(spark, scratch_dir):
    text = "Go go GO_go, naïve 42.42 go"  # made up for the test
    rows = [(1, text), (65_536, "go"), (1 << 40, "Go"), (7, None), (8, "..."), (9, "")]
    events = spark.createDataFrame(rows, "event_id long, message string").withColumn("ts", F.lit("2026-02-03 23:59:59").cast("timestamp_ntz"))
    index = term_index.publish_term_index(events, "test_logs.small", f"{scratch_dir}/index")
    assert {(r.event_id, r.hits) for r in term_index.find_word(index, "GO").collect()} == {(1, 5), (65_536, 1), (1 << 40, 1)}
    assert {(r.term, r.hits) for r in term_index.mentions(index).filter("event_id = 1").collect()} == {("go", 5), ("naïve", 1), ("42", 2)}


def test_tasks_stay_small_as_events_grow(spark, monkeypatch):
    monkeypatch.setattr(term_index, "_TASK_TEXT_BYTES", 20_000)
    largest = {}
    for n in (2_000, 20_000):
        # Made up for the test: seven words, of which all events share five.
        events = spark.range(n).select(F.expr("id * 64").alias("event_id"), F.expr("concat('node n', id % 7, ' ends its request no ', id)").alias("message"),
                                       F.expr("timestamp_ntz '2026-02-03 00:00:00' + make_dt_interval(0, 0, 0, id)").alias("ts"))
        tasks = term_index.posting_lists(events).groupBy(F.spark_partition_id()).agg(F.sum(F.size("postings")).alias("n")).collect()
        assert sum(t.n for t in tasks) == 7 * n
        largest[n] = max(t.n for t in tasks)
    assert largest[20_000] < 2 * largest[2_000] < 20_000
