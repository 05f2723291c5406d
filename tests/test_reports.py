"""Reports that combine several tables, against their SQL definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeline.plans import ingestion_logs, retention, search_index, staleness
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (retention.customer_cohort_retention, retention.CUSTOMER_COHORT_RETENTION_SQL),
    (staleness.run_stale_tables, staleness.RUN_STALE_TABLES_SQL),
    (search_index.catalog_search_index, search_index.CATALOG_SEARCH_INDEX_SQL),
    (ingestion_logs.ingestion_log_errors, ingestion_logs.INGESTION_LOG_ERRORS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_events_at_both_ends_of_an_execution_count(spark):
    # Made-up executions and log lines for the test; times are milliseconds after 1970-01-01.
    runs = spark.createDataFrame(
        [("p", 1, 1000, 3000, "success", 2000), ("q", 2, 2000, 2000, "failed", 0), ("q", 3, 9000, None, None, None)],
        "pipeline string, start_status_id long, started_ts long, ended_ts long, end_state string, duration_ms long")
    at = lambda micros: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    events = spark.createDataFrame(
        [(at(999_999), "ERROR early"), (at(1_000_000), "INFO first"), (at(2_000_000), "error x"),
         (at(2_000_000), None), (at(3_000_000), "Error last"), (at(3_000_001), "ERROR late")],
        "ts timestamp_ntz, message string")
    got = {r.start_status_id: (r.events, r.error_events, r.first_error_ts)
           for r in ingestion_logs.log_errors_during(runs, events).collect()}
    assert got == {1: (4, 2, at(2_000_000)), 2: (2, 1, at(2_000_000))}
    none = ingestion_logs.log_errors_during(runs, events.limit(0)).collect()
    assert sorted((r.start_status_id, r.events, r.error_events, r.first_error_ts) for r in none) == [
        (1, 0, 0, None), (2, 0, 0, None)]
