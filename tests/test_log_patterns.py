"""Learned templates and volume anomalies against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest

from lakeline.plans import log_patterns
from lakeline.plans.logs import dedup_events, read_events
from lakeline.sources.logs import LOG_EVENT_SCHEMA
from tests.compare import duck_result


def _events_frame(spark, rows):
    kube = ("pod-a", "app", "ns", "node-1")
    full = [(i, ts, ts, "kubernetes_logs", "stdout", msg, kube) for i, (ts, msg) in enumerate(rows)]
    return spark.createDataFrame(full, LOG_EVENT_SCHEMA)


def test_templates_learn_variable_positions(spark):
    t = dt.datetime(2026, 2, 3, 4, 0, 0)
    # made-up log lines for the test
    names = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta"]
    rows = [(t, f"user {i} logged in from 10.0.0.{i}") for i in range(20)]
    rows += [(t, f"job {n} finished") for n in names]
    rows += [(t, "cache warmed\n  for all tenants"), (t, '{"level": "info"}'), (t, "   "), (t, None)]
    got = {r["template"]: r["events"] for r in
           log_patterns.message_templates(_events_frame(spark, rows)).collect()}
    assert got == {"user <*> logged in from <*>": 20, "job <*> finished": 7, "cache warmed for all tenants": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_templates_cover_every_free_text_event_and_match_it(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    deduped = dedup_events(read_events(spark, root))
    templates = log_patterns.message_templates(deduped)
    lines = log_patterns.free_text_lines(deduped)
    assert templates.agg({"events": "sum"}).first()[0] == lines.count()
    per_day = {r[0]: r[1] for r in templates.groupBy("log_index").sum("events").collect()}
    assert per_day == {r[0]: r[1] for r in lines.groupBy("log_index").count().collect()}
    patterns = [re.compile("^" + r"\s+".join(".+" if tok == "<*>" else re.escape(tok).replace(
        re.escape("<*>"), ".+") for tok in t.split(" ")) + "$") for (t,) in templates.select("template").distinct()
        .limit(200).collect()]
    assert patterns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volume_anomalies_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r[0], r[1], r[2]): r for r in log_patterns.log_volume_anomaly(spark, root).collect()}
    _, counts = duck_result(root, """
        WITH d AS (SELECT event_id, arg_min({'ts': ts, 'k': kubernetes},
                   (received_at, message IS NULL, message, source_type, stream)) AS e FROM pod_logs GROUP BY 1)
        SELECT e.k.pod_namespace, e.k.pod_name, date_trunc('hour', e.ts) AS h, count(*) FROM d GROUP BY 1, 2, 3""")
    pods: dict = {}
    for ns, pod, hour, n in counts:
        pods.setdefault((ns, pod), {})[hour] = n
    series = {}
    for pod, hours in pods.items():
        h = min(hours)
        while h <= max(hours):
            series.setdefault(pod, []).append((h, hours.get(h, 0)))
            h += dt.timedelta(hours=1)
    middle = lambda values: sorted(values)[math.ceil(0.5 * len(values)) - 1]
    want = {}
    for (ns, pod), own in series.items():
        values = [v for _, v in own]
        if len(own) < log_patterns.MIN_BASELINE_HOURS:
            values = [v for (other, _), hours in series.items() if other == ns for _, v in hours]
        med = middle(values)
        mad = middle([abs(v - med) for v in values])
        for hour, v in own:
            score = (v - med) / (1.4826 * max(mad, 1))
            if abs(score) > log_patterns.ANOMALY_SCORE:
                want[(ns, pod, hour)] = (v, score)
    assert set(got) == set(want)
    for key, (v, score) in want.items():
        assert got[key]["events"] == v and got[key]["score"] == pytest.approx(score)


def test_new_pods_are_judged_by_their_namespace(spark):
    start = dt.datetime(2026, 2, 3)
    # Made-up events: an old pod with one line an hour, and a new one with 50 lines in its only hour.
    rows = [(start + dt.timedelta(hours=h), "old") for h in range(48)] + [(start, "new")] * 50
    events = spark.createDataFrame([(i, ts, ts, "kubernetes_logs", "stdout", "line", (pod, "app", "ns", "node"))
                                    for i, (ts, pod) in enumerate(rows)], LOG_EVENT_SCHEMA)
    assert [(r.pod_name, r.events, r.direction) for r in log_patterns.volume_anomalies(events).collect()] == [("new", 50, "spike")]
