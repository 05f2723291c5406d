"""Batch log jobs against SQL definitions, plus approximate ones against exact values."""

from __future__ import annotations

import json
import math

import pytest

from lakeline.plans import logs
from tests.compare import assert_matches_sql, duck_result


@pytest.mark.parametrize("name,sql", [
    ("log_dedup", logs.LOG_DEDUP_SQL),
    ("log_index_counts", logs.LOG_INDEX_COUNTS_SQL),
    ("log_search", logs.LOG_SEARCH_SQL),
    ("log_late_events", logs.LOG_LATE_EVENTS_SQL),
    ("log_pod_daily_volume", logs.LOG_POD_DAILY_VOLUME_SQL),
    ("log_top_pods_daily", logs.LOG_TOP_PODS_DAILY_SQL),
    ("log_pod_sessions", logs.LOG_POD_SESSIONS_SQL),
    ("log_exception_counts", logs.LOG_EXCEPTION_COUNTS_SQL),
    ("log_json_message_fields", logs.LOG_JSON_MESSAGE_FIELDS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_job_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(logs, name)(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_level_counts_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    df = logs.level_counts_hourly(logs.dedup_events(logs.read_events(spark, root)))
    assert_matches_sql(df, root, logs.LOG_LEVEL_COUNTS_HOURLY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_lines_round_trip(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    encoded = logs.log_json_encode(spark, root).collect()
    assert all("\n" not in r["line"] for r in encoded)
    parsed = []
    for r in encoded:
        doc = json.loads(r["line"])
        assert doc["event_id"] == r["event_id"]
        parsed.append((doc["event_id"], doc["ts"], doc["received_at"], doc.get("message"),
                       (doc.get("kubernetes") or {}).get("pod_name")))
    _, rows = duck_result(root, "SELECT event_id, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), "
                                "strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), message, kubernetes.pod_name "
                                "FROM pod_logs")
    assert sorted(parsed, key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_pods_within_ten_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r[0]: r[1] for r in logs.log_distinct_pods_approx(spark, root).collect()}
    _, rows = duck_result(root, f"SELECT {logs._INDEX_SQL}, count(DISTINCT {{'a': kubernetes.pod_namespace, "
                                f"'b': kubernetes.pod_name}}) FROM pod_logs GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for index, exact in rows:
        assert abs(got[index] - exact) <= 0.1 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_near_exact_rank(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r["log_index"]: r for r in logs.log_delay_quantiles(spark, root).collect()}
    _, rows = duck_result(root, f"SELECT {logs._INDEX_SQL}, list((epoch_us(received_at) - epoch_us(ts)) / 1000000.0 "
                                f"ORDER BY epoch_us(received_at) - epoch_us(ts)) FROM ({logs.LOG_DEDUP_SQL}) GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for index, delays in rows:
        n = len(delays)
        assert got[index]["events"] == n
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(delays) if math.isclose(v, got[index][col], abs_tol=1e-9)]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_index_patterns_become_time_ranges():
    assert logs.index_time_range("logs-2026.02.*") == ("2026-02-01", "2026-03-01")
    assert logs.index_time_range("logs-2026.12.*") == ("2026-12-01", "2027-01-01")
    assert logs.index_time_range("logs-2026.02.03") == ("2026-02-03", "2026-02-04")
    assert logs.index_time_range("logs-*") is None and logs.index_time_range("logs-2026.0*") is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_rate_daily_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(logs.log_error_rate_daily(spark, root), root, logs.LOG_ERROR_RATE_DAILY_SQL)
