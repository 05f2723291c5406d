"""Run-result shards, merges and run analytics against SQL definitions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakeline.plans import runs
from lakeline.sources.runs import SHARD_SCHEMA
from tests.compare import assert_matches_sql, duck_result

SQL_CHECKED = [
    ("run_shards_write", runs.RUN_SHARDS_WRITE_SQL),
    ("run_results_flatten", runs.RUN_RESULTS_FLATTEN_SQL),
    ("run_results_merge", runs.RUN_RESULTS_MERGE_SQL),
    ("run_artifacts_finalize", runs.RUN_ARTIFACTS_FINALIZE_SQL),
    ("run_coverage", runs.RUN_COVERAGE_SQL),
    ("run_status_summary", runs.RUN_STATUS_SUMMARY_SQL),
    ("model_run_stats", runs.MODEL_RUN_STATS_SQL),
    ("task_retry_report", runs.TASK_RETRY_REPORT_SQL),
    ("model_failure_streaks", runs.MODEL_FAILURE_STREAKS_SQL),
    ("model_runtime_outliers", runs.MODEL_RUNTIME_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_job_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(runs, name)(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_observed_values_near_exact_rank(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r["unique_id"]: r for r in runs.model_exec_time_quantiles(spark, root).collect()}
    _, rows = duck_result(root, f"SELECT unique_id, list(execution_time ORDER BY execution_time) FROM "
                                f"({runs.RUN_RESULTS_FLATTEN_SQL}) WHERE execution_time IS NOT NULL GROUP BY 1")
    assert set(got) == {u for u, _ in rows}
    for unique_id, values in rows:
        n = len(values)
        assert got[unique_id]["samples"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[unique_id][col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_store_round_trip_keeps_escaped_run_ids(spark, scratch_dir):
    # made-up attempts for the test: run ids carry ':' and '+', a retry and an empty document
    t = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    res = [("model.p.a", "success", 1.5, None), ("test.p.b", None, None, "line1\nline2")]
    rows = [
        ("dbt_p", "scheduled__2026-03-01T00:00:00+00:00", "t1", 1, t, {"k": "v"}, {"which": "run"}, None),
        ("dbt_p", "scheduled__2026-03-01T00:00:00+00:00", "t1", 2, t, {"k": "v2"}, {"which": "run"}, res),
        ("dbt_p", "manual__2026-03-01T00:00:00.123456+00:00", "t2", 1, t, {}, {}, []),
    ]
    attempts = spark.createDataFrame(rows, SHARD_SCHEMA)
    store = f"{scratch_dir}/shards"
    first = sorted(runs.run_shards_store(attempts, store).collect(), key=lambda r: r["run_id"])
    assert [r["run_id"] for r in first] == ["manual__2026-03-01T00:00:00.123456+00:00",
                                            "scheduled__2026-03-01T00:00:00+00:00"]
    assert first[1]["attempt"] == 2 and first[1]["uploaded_at"] == t and first[0]["results"] == []
    assert [tuple(r) for r in first[1]["results"]] == res
    again = sorted(runs.run_shards_store(attempts, store).collect(), key=lambda r: r["run_id"])
    assert again == first
    flat = runs.read_run_results(spark, store, "dbt_p", "scheduled__2026-03-01T00:00:00+00:00")
    assert flat.count() == 2
    with pytest.raises(LookupError):
        runs.read_run_results(spark, store, "dbt_p", "no-such-run")


def test_longest_runs_across_many_chunks(spark):
    # one hot key spread over many chunks, next to small keys
    pattern = [1, 1, 0, 1, 1, 1, 0, 0, 1, 1, 1, 1, 1, 0, 1, 1]
    rows = [("hot", i, bool(pattern[i % len(pattern)])) for i in range(400)] + [("cold", 0, True), ("cold", 1, True)]
    df = spark.createDataFrame(rows, "k string, i int, f boolean")
    from lakeline.operators.ordered import longest_runs
    got = {r["k"]: r for r in longest_runs(df, ["k"], ["i"], F.col("f"), num_chunks=13).collect()}
    flags = [f for _, _, f in sorted(r for r in rows if r[0] == "hot")]
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    assert (got["hot"]["rows"], got["hot"]["longest_run"], got["hot"]["current_run"]) == (400, best, cur)
    assert (got["cold"]["longest_run"], got["cold"]["current_run"]) == (2, 2)


def test_kth_smallest_matches_sorting(spark):
    from lakeline.operators.ordered import kth_smallest
    rows = [("a", float((i * 37) % 101)) for i in range(300)] + [("b", 5.0), ("b", None), ("b", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    ks = spark.createDataFrame([("a", 150), ("b", 1)], "k string, k2 long")
    got = {r["k"]: r["v"] for r in kth_smallest(df, ["k"], "v", ks, "k2", num_chunks=7).collect()}
    assert got == {"a": sorted(v for k, v in rows if k == "a")[149], "b": 1.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_freshness_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(runs.model_freshness(spark, root), root, runs.MODEL_FRESHNESS_SQL)


def test_a_run_without_shards_is_an_error(spark, scratch_dir, caplog):
    when = dt.datetime(2026, 1, 5)
    ok = [("model.a", "success", 1.0, None)]
    # Made up for the test: the only task of the second run left no document.
    rows = [("dag", "good", "t", 1, when, {}, {}, ok), ("dag", "lost", "t", 1, when, {}, {}, None)]
    report = runs.finalize_runs(spark.createDataFrame(rows, SHARD_SCHEMA), f"{scratch_dir}/store")
    assert {(r.run_id, r.published, r.shard_count) for r in report.collect()} == {("good", True, 1), ("lost", False, 0)}
    assert [r.levelname for r in caplog.records if "dag/lost" in r.getMessage()] == ["ERROR"]
