"""The stored relation catalog and the whole build cycle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeline.plans import build, build_cycle, catalog, catalog_store
from lakeline.plans.runs import read_run_results
from lakeline.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_sql_and_catalog_matches_full_sync(spark, data_dir, scratch_dir, folder):
    root = f"{data_dir}/{folder}"
    log = catalog_store.catalog_sync_incremental(spark, root, scratch_dir)
    assert_matches_sql(log, root, catalog_store.CATALOG_CHANGES_SQL)
    synced = catalog.sync_catalog(catalog.harvest_documents(read_table(spark, root, "catalog_harvest")))
    assert_same_rows(spark_result(catalog_store.stored_catalog(spark, scratch_dir)), spark_result(synced))


def test_harvests_one_by_one_or_again_give_the_same(spark, scratch_dir):
    one, two = [("a", 1, "int")], [("a", 1, "long")]
    rows = [(1, "x", "table", one, 5), (1, "y", "view", one, None), (2, "x", "table", one, 6), (3, "x", "table", two, 6),
            (3, "y", "view", two, None), (5, "y", "view", two, None), (5, "y", "view", two, None), (7, "x", "table", two, 1)]
    docs = spark.createDataFrame(rows, "harvest_id long, relation string, kind string, "
                                       "columns array<struct<name:string,position:int,type:string>>, row_count long")
    for harvest in (1, 2, 3, 3, 5):
        catalog_store.apply_harvests(docs.filter(F.col("harvest_id") == harvest), f"{scratch_dir}/steps")
        os.makedirs(f"{scratch_dir}/steps/{harvest + 1:019d}-unfinished", exist_ok=True)
    for _ in range(2):
        catalog_store.apply_harvests(docs, f"{scratch_dir}/steps")
        catalog_store.apply_harvests(docs, f"{scratch_dir}/once")
    expected = {(1, "x", "added"), (1, "y", "added"), (2, "y", "deleted"), (3, "x", "updated"), (3, "y", "restored"),
                (5, "x", "deleted"), (7, "x", "restored"), (7, "y", "deleted")}
    for store in ("steps", "once"):
        log = [tuple(r) for r in catalog_store.catalog_changes(spark, f"{scratch_dir}/{store}").collect()]
        assert len(log) == len(expected) and set(log) == expected
    assert_same_rows(spark_result(catalog_store.stored_catalog(spark, f"{scratch_dir}/steps")),
                     spark_result(catalog_store.stored_catalog(spark, f"{scratch_dir}/once")))


def test_cycle_stores_results_catalog_and_descriptions(spark, sf0001, scratch_dir):
    first = build_cycle.warehouse_build_cycle(spark, sf0001, "test_cycle", scratch_dir)
    again = build_cycle.warehouse_build_cycle(spark, sf0001, "test_cycle", scratch_dir)
    assert_same_rows(spark_result(first), spark_result(again))
    rows = {r.relation: r for r in first.collect()}
    assert len(rows) == 14 and {r.status for r in rows.values()} == {"success"}
    assert rows["lake.demo.stg_nations"].upstream == ["nation"]
    assert rows["lake.demo.stg_nations"].columns[0] == ("nation_id", 1, "bigint")
    assert rows["lake.demo.order_summary"].row_count == spark.table("test_cycle.order_summary").count()
    assert len(os.listdir(f"{scratch_dir}/merged/dag_id={build_cycle.DAG_ID}")) == 2
    assert catalog_store.catalog_changes(spark, f"{scratch_dir}/catalog").filter("harvest_id > 1").count() == 0
    later = spark.newSession()
    for model in ("stg_orders", "order_summary"):
        assert later.table(f"test_cycle.{model}").count() > 0
        assert later.catalog.getTable(f"test_cycle.{model}").description
        assert all(c.description for c in later.catalog.listColumns(f"test_cycle.{model}"))


def test_cycle_with_a_failed_model(spark, sf0001, scratch_dir, monkeypatch):
    real = build.source_scan

    def broken(spark_, root, source, tables=None):
        if source == "partsupp":
            raise RuntimeError("made-up failure for the test")
        return real(spark_, root, source, tables)

    monkeypatch.setattr(build, "source_scan", broken)
    report = build_cycle.warehouse_build_cycle(spark, sf0001, "test_cycle_fail", scratch_dir)
    status = {r.relation.split(".")[-1]: r.status for r in report.collect()}
    assert status["stg_part_suppliers"] == "error" and status["order_summary"] == "success"
    assert status["supplier_performance"] == status["part_pricing_analysis"] == "not_run"
    stored = {r.status for r in read_run_results(spark, f"{scratch_dir}/shards").collect()}
    assert stored == {"success", "error"} and not os.path.exists(f"{scratch_dir}/merged")
