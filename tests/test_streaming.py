"""Streaming jobs: final contents equal the batch definitions, and restarts
neither lose nor repeat rows."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeline.plans import logs as batch_logs
from lakeline.plans import runs
from lakeline.sources.logs import EVENT_COLUMNS
from lakeline.sources.runs import SHARD_SCHEMA
from lakeline.sources.tables import read_table
from lakeline.streaming import logs as stream_logs
from lakeline.streaming import state
from lakeline.streaming.sinks import current_state, run_to_end
from tests.compare import assert_matches_sql, assert_same_rows, spark_result


@pytest.mark.parametrize("name,sql", [
    ("log_aggregation_stream", stream_logs.LOG_AGGREGATION_STREAM_SQL),
    ("log_daily_index", stream_logs.LOG_DAILY_INDEX_SQL),
    ("log_fan_out", stream_logs.LOG_FAN_OUT_SQL),
    ("log_index_counts_stream", stream_logs.LOG_INDEX_COUNTS_STREAM_SQL),
    ("log_level_counts_hourly", stream_logs.LOG_LEVEL_COUNTS_HOURLY_SQL),
    ("log_dedup_stream", stream_logs.LOG_DEDUP_STREAM_SQL),
    ("log_pod_sessions_stream", stream_logs.LOG_POD_SESSIONS_STREAM_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_stream_matches_sql(spark, data_dir, scratch_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    df = getattr(stream_logs, name)(spark, root, workdir=f"{scratch_dir}/{name}")
    assert_matches_sql(df, root, sql)


@pytest.mark.parametrize("table,jobs", [
    ("pod_logs", [(stream_logs.log_daily_index, stream_logs.LOG_DAILY_INDEX_SQL),
                  (stream_logs.log_level_counts_hourly, stream_logs.LOG_LEVEL_COUNTS_HOURLY_SQL)]),
    ("task_attempts", [(state.run_shards_upsert_stream, state.RUN_SHARDS_UPSERT_STREAM_SQL)]),
    ("ingestion_status", [(state.ingestion_status_stream, state.INGESTION_STATUS_STREAM_SQL)]),
])
def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir, table, jobs):
    read_table(spark, sf0001, table).repartition(3).write.parquet(f"{scratch_dir}/tables/{table}.parquet")
    for job, sql in jobs:
        df = job(spark, f"{scratch_dir}/tables", workdir=f"{scratch_dir}/{job.__name__}")
        assert_matches_sql(df, sf0001, sql)


@pytest.mark.parametrize("name,sql", [
    ("run_shards_upsert_stream", state.RUN_SHARDS_UPSERT_STREAM_SQL),
    ("ingestion_status_stream", state.INGESTION_STATUS_STREAM_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_stream_matches_sql(spark, data_dir, scratch_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    df = getattr(state, name)(spark, root, workdir=f"{scratch_dir}/{name}")
    assert_matches_sql(df, root, sql)


def _land(df, folder, parts, column):
    """Write ``df`` as several files (split on ``column``) into ``folder``."""
    for i in range(parts):
        df.filter(F.abs(F.hash(column)) % parts == i).coalesce(1).write.mode("append").parquet(folder)


def test_log_streams_resume_without_loss_or_duplicates(spark, sf001, scratch_dir):
    events = read_table(spark, sf001, "pod_logs").select(*EVENT_COLUMNS)
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"
    late = F.col("received_at") > F.lit("2026-02-15").cast("timestamp_ntz")
    # first the early arrivals, then the rest (late events included) after a stop
    _land(events.filter(~late), landing, 3, "event_id")
    run_to_end(stream_logs.aggregate_logs(spark, landing, work, max_files_per_trigger=1))
    run_to_end([stream_logs.index_counts_stream(spark, landing, work, max_files_per_trigger=1)])
    _land(events.filter(late), landing, 2, "event_id")
    run_to_end(stream_logs.aggregate_logs(spark, landing, work, max_files_per_trigger=1))
    run_to_end([stream_logs.index_counts_stream(spark, landing, work, max_files_per_trigger=1)])
    run_to_end(stream_logs.aggregate_logs(spark, landing, work))
    store = stream_logs.read_index_store(spark, f"{work}/index")
    assert_same_rows(spark_result(store), spark_result(batch_logs.with_log_index(events)))
    console = stream_logs.read_console_lines(spark, f"{work}/console")
    assert_same_rows(spark_result(console.select(*EVENT_COLUMNS)), spark_result(events))
    counts = current_state(spark, f"{work}/counts", ["log_index"])
    assert_same_rows(spark_result(counts), spark_result(batch_logs.index_counts(batch_logs.with_log_index(events))))


def test_shard_upserts_ignore_older_attempts_arriving_late(spark, sf001, scratch_dir):
    attempts = read_table(spark, sf001, "task_attempts")
    landing, work = f"{scratch_dir}/attempts", f"{scratch_dir}/work"
    high = F.col("attempt") >= 2
    attempts.filter(high).coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema(SHARD_SCHEMA).parquet(landing)
    run_to_end([state.shards_upsert_stream(stream, f"{work}/shards", f"{work}/_cp")])
    attempts.filter(~high).coalesce(1).write.mode("append").parquet(landing)
    attempts.filter(~high).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(SHARD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    run_to_end([state.shards_upsert_stream(stream, f"{work}/shards", f"{work}/_cp")])
    got = state.upserted_shards(spark, f"{work}/shards")
    assert_same_rows(spark_result(got), spark_result(runs.latest_shards(attempts)))
    assert os.path.isdir(f"{work}/shards")


def test_copies_merge_across_batches_however_late(spark, sf001, scratch_dir):
    events = read_table(spark, sf001, "pod_logs").select(*EVENT_COLUMNS)
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"
    # Made-up resends of some events, 30 days after they first arrived.
    resent = events.filter("event_id % 50 = 0").withColumn("received_at", F.expr("received_at + INTERVAL 30 DAYS"))
    events = events.unionByName(resent)
    week = F.floor(F.unix_micros(F.col("received_at").cast("timestamp")) / F.lit(7 * 86400 * 1_000_000))
    for w in sorted(r[0] for r in events.select(week.alias("w")).distinct().collect()):
        events.filter(week == w).coalesce(1).write.mode("append").parquet(landing)
    run_to_end([stream_logs.dedup_stream(spark, landing, work, max_files_per_trigger=1),
                stream_logs.level_counts_stream(spark, landing, work, max_files_per_trigger=1, block_bits=8)])
    got = stream_logs.unique_events(spark, work)
    want = batch_logs.dedup_events(events)
    assert_same_rows(spark_result(got), spark_result(want))
    assert_same_rows(spark_result(batch_logs.pod_sessions(got)), spark_result(batch_logs.pod_sessions(want)))
    assert_same_rows(spark_result(stream_logs.current_level_counts(spark, work)), spark_result(batch_logs.level_counts_hourly(want)))


def test_late_copies_correct_only_their_own_hours(spark, scratch_dir):
    at = lambda day, hour: datetime(2026, 2, day, hour, 30)
    event = lambda i, ts, received, message: (i, ts, received, "k", "stdout", message, ("pod", "c", "ns", "node"))
    # Made-up events: 1 comes again with an earlier receipt, another hour and level; 2 again with a later receipt.
    batches = [[event(1, at(1, 5), at(3, 0), "INFO a"), event(2, at(1, 5), at(1, 6), "info b"), event(3, at(1, 7), at(1, 8), "warning")],
               [event(1, at(1, 9), at(2, 0), "error a"), event(2, at(1, 8), at(9, 0), "debug")],
               [event(300, at(1, 9), at(1, 9), "error"), event(300, at(1, 9), at(1, 9), "error")], []]
    seen = []
    for batch_id in (0, 1, 1, 2, 3):
        rows = spark.createDataFrame(batches[batch_id], stream_logs.LOG_EVENT_SCHEMA)
        stream_logs.correct_level_counts(rows, batch_id, f"{scratch_dir}/levels", block_bits=4)
        seen += [r for r in batches[batch_id] if r not in seen]
        got = stream_logs.current_level_counts(spark, scratch_dir)
        want = batch_logs.level_counts_hourly(batch_logs.dedup_events(spark.createDataFrame(seen, stream_logs.LOG_EVENT_SCHEMA)))
        assert_same_rows(spark_result(got), spark_result(want))
    changed = spark.read.parquet(f"{scratch_dir}/levels/corrections/batch_id=1").collect()
    assert {(r.window_start.hour, r.level, r.events) for r in changed} == {(5, "info", -1), (9, "error", 1)}


def test_replayed_batches_change_no_state(spark, scratch_dir):
    # Made-up status rows for the test: the second batch brings an older row late, and is written twice.
    batches = [[(1, "p", 10, "running"), (2, "q", 5, None)], [(3, "p", 9, "failed"), (4, "q", 6, "success")]]
    for batch_id in (0, 1, 1):
        state.update_pipelines(spark.createDataFrame(batches[batch_id], state.STATUS_SCHEMA), batch_id, f"{scratch_dir}/s")
        got = sorted(tuple(r) for r in state.current_pipelines(spark, f"{scratch_dir}/s").collect())
        assert got[0] == ("p", 1, 10, "running", "pending")
    assert got[1] == ("q", 4, 6, "success", "succeeded")


def test_shards_survive_a_crash_within_a_batch(spark, sf0001, scratch_dir, monkeypatch):
    attempts = read_table(spark, sf0001, "task_attempts")
    landing, work = f"{scratch_dir}/attempts", f"{scratch_dir}/work"
    _land(attempts, landing, 2, "task_id")
    stream = lambda: spark.readStream.schema(SHARD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    calls = []

    def crashing(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made-up crash for the test")
        return runs.latest_shards(batch)

    with monkeypatch.context() as patch:
        patch.setattr(state, "latest_shards", crashing)
        with pytest.raises(Exception, match="made-up crash"):
            run_to_end([state.shards_upsert_stream(stream(), f"{work}/shards", f"{work}/_cp")])
    run_to_end([state.shards_upsert_stream(stream(), f"{work}/shards", f"{work}/_cp")])
    assert_same_rows(spark_result(state.upserted_shards(spark, f"{work}/shards")), spark_result(runs.latest_shards(attempts)))


def test_many_agents_are_one_source(spark, sf0001, scratch_dir):
    events = read_table(spark, sf0001, "pod_logs").select(*EVENT_COLUMNS)
    # Agents are named like hosts with ports; one of them ships events without a stream.
    named = events.withColumn("agent", F.format_string("node:%d", F.col("event_id") % 40))
    named.filter("agent != 'node:7'").write.partitionBy("agent").parquet(f"{scratch_dir}/landing")
    named.filter("agent = 'node:7'").drop("stream").write.mode("append").partitionBy("agent").parquet(f"{scratch_dir}/landing")
    merged = stream_logs.fan_in(spark, f"{scratch_dir}/landing")
    query = (merged.writeStream.format("parquet").option("path", f"{scratch_dir}/merged")
             .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start())
    run_to_end([query])
    assert len(query.lastProgress["sources"]) == 1
    got = spark.read.schema(merged.schema).parquet(f"{scratch_dir}/merged")
    expected = named.withColumn("stream", F.when(F.col("agent") != "node:7", F.col("stream"))).select(merged.columns)
    assert_same_rows(spark_result(got), spark_result(expected))
