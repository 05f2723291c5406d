"""Ingestion status jobs against SQL definitions, plus edge cases of the ordered operators."""

from __future__ import annotations

import pytest

from lakeline.plans import ingestion
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("ingestion_latest_status", ingestion.INGESTION_LATEST_STATUS_SQL),
    ("ingestion_wait_outcome", ingestion.INGESTION_WAIT_OUTCOME_SQL),
    ("ingestion_run_durations", ingestion.INGESTION_RUN_DURATIONS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_ingestion_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(ingestion, name)(spark, root), root, sql)


def test_wait_outcome_ties_and_limits(spark):
    # made-up status rows: a terminal row at the trigger's own ts does not count,
    # ties on ts go to the smallest status_id, the limit is inclusive
    rows = [
        (1, "p", 1000, "queued"), (2, "p", 1000, "success"), (4, "p", 601000, "failed"),
        (3, "p", 601000, "success"), (5, "q", 0, "queued"), (6, "q", 600001, "success"),
        (7, None, 10, "queued"), (8, None, 20, "error"),
    ]
    df = spark.createDataFrame(rows, "status_id long, pipeline string, ts long, state string")
    got = {r["status_id"]: (r["outcome"], r["wait_ms"]) for r in ingestion.wait_outcomes(df).collect()}
    assert got == {1: ("succeeded", 600000), 5: ("timeout", None), 7: ("failed", 10)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_health_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    health = {r["pipeline"]: r for r in ingestion.ingestion_pipeline_health(spark, root).collect()}
    durations = ingestion.ingestion_run_durations(spark, root).collect()
    for pipeline, row in health.items():
        mine = [d for d in durations if d["pipeline"] == pipeline]
        ok = sum(1 for d in mine if d["end_state"] in ("success", "partialSuccess"))
        done = sum(1 for d in mine if d["end_state"] is not None)
        assert (row["executions"], row["succeeded"], row["failed"], row["open"]) == (len(mine), ok, done - ok,
                                                                                     len(mine) - done)
        assert row["success_rate"] == (ok / done if done else None)
        finished = sorted(d["duration_ms"] for d in mine if d["end_state"] is not None)
        if finished:
            assert row["p50_duration_ms"] in finished and row["p95_duration_ms"] in finished
