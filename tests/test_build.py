"""Warehouse build, publishing and the typed example table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from lakeline.plans import build, publish
from tests.compare import assert_matches_sql


def test_build_reports_row_counts(spark, sf001):
    report = build.tpch_marts_build(spark, sf001, namespace="test_build")
    assert_matches_sql(report, sf001, build.TPCH_MARTS_BUILD_SQL)
    statuses = {r["model"]: r["status"] for r in spark.table("test_build.build_run_results").collect()}
    assert set(statuses.values()) == {"success"}


def test_build_rerun_keeps_same_contents(spark, sf0001):
    first = sorted(build.tpch_marts_build(spark, sf0001, namespace="test_build_rerun").collect())
    second = sorted(build.tpch_marts_build(spark, sf0001, namespace="test_build_rerun").collect())
    assert first == second
    assert spark.table("test_build_rerun.order_summary").count() == dict(
        (r["model"], r["row_count"]) for r in second)["order_summary"]


def test_build_checks_sources(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        build.tpch_marts_build(spark, scratch_dir, namespace="test_build_missing")


def test_failed_model_skips_downstream_only(spark, sf0001, monkeypatch):
    real = build.source_scan

    def broken(spark_, root, source, tables=None):
        if source == "partsupp":
            raise RuntimeError("made-up failure for the test")
        return real(spark_, root, source, tables)

    monkeypatch.setattr(build, "source_scan", broken)
    results = {r.model: r.status for r in build.run_build(spark, sf0001, "test_build_fail")}
    assert results["stg_part_suppliers"] == "error"
    assert results["supplier_performance"] == "skipped"
    assert results["part_pricing_analysis"] == "skipped"
    assert results["order_summary"] == "success"


def test_example_table_append_keeps_rows_and_types(spark, scratch_dir):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("created_at", T.TimestampNTZType())])
    rows = [(1, "pod-a", dt.datetime(2026, 2, 3, 4, 5, 6, 789012)), (1, "pod-a", dt.datetime(2026, 2, 3, 4, 5, 6, 789012)),
            (2, None, None)]
    df = spark.createDataFrame(rows, schema)
    table = "test_demo.example"
    first = publish.example_table_append(df, table, f"{scratch_dir}/example")
    assert sorted(first.collect(), key=str) == sorted([tuple(r) for r in rows], key=str)
    assert first.schema == schema
    second = publish.example_table_append(df, table, f"{scratch_dir}/example")
    assert second.count() == 6


def test_build_checks_catalog_sources(spark):
    with pytest.raises(FileNotFoundError):
        build.tpch_marts_build(spark, "catalog:no_such_namespace_here", namespace="test_build_catalog")
