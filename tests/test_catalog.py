"""Catalog jobs against SQL definitions, and the incremental sync against the batch one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeline.plans import catalog
from lakeline.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_result


@pytest.mark.parametrize("name,sql", [
    ("catalog_columns", catalog.CATALOG_COLUMNS_SQL),
    ("catalog_sync", catalog.CATALOG_SYNC_SQL),
    ("catalog_apply_docs", catalog.CATALOG_APPLY_DOCS_SQL),
    ("catalog_ingestion_refresh", catalog.CATALOG_INGESTION_REFRESH_SQL),
    ("catalog_doc_coverage", catalog.CATALOG_DOC_COVERAGE_SQL),
    ("catalog_schema_drift", catalog.CATALOG_SCHEMA_DRIFT_SQL),
    ("catalog_manifest_reconcile", catalog.CATALOG_MANIFEST_RECONCILE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(catalog, name)(spark, root), root, sql)


def test_incremental_sync_equals_batch(spark, sf0001):
    docs = catalog.harvest_documents(read_table(spark, sf0001, "catalog_harvest"))
    ids = sorted(r[0] for r in docs.select("harvest_id").distinct().collect())[:12]
    state = None
    for hid in ids:
        state = catalog.sync_step(state, docs.filter(F.col("harvest_id") == hid), hid).checkpoint()
    again = catalog.sync_step(state, docs.filter(F.col("harvest_id") == ids[-1]), ids[-1])
    batch = catalog.sync_catalog(docs.filter(F.col("harvest_id").isin(ids)), latest=ids[-1])
    assert_same_rows(spark_result(state), spark_result(batch))
    assert_same_rows(spark_result(again), spark_result(batch))


def test_descriptions_replace_or_fill_stored_ones(spark, sf0001):
    docs = catalog.harvest_documents(read_table(spark, sf0001, "catalog_harvest"))
    nodes = read_table(spark, sf0001, "manifest_nodes")
    synced = catalog.sync_catalog(docs)
    fresh = catalog.apply_docs(synced, nodes)
    stored = fresh.withColumn("description", F.lit("stored text"))
    replaced = catalog.apply_docs(synced, nodes, update_descriptions=True, current=stored)
    filled = catalog.apply_docs(synced, nodes, update_descriptions=False, current=stored)
    expect_replaced = fresh.withColumn("description", F.coalesce("description", F.lit("stored text")))
    assert_same_rows(spark_result(replaced), spark_result(expect_replaced))
    assert_same_rows(spark_result(filled), spark_result(stored))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_count_trend_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(catalog.relation_row_count_trend(spark, root), root, catalog.RELATION_ROW_COUNT_TREND_SQL)


def test_refresh_only_warns_when_docs_fail(spark, sf0001, monkeypatch):
    real = catalog.apply_docs
    calls = {"n": 0}

    def failing(synced, nodes, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up documentation failure for the test")
        return real(synced, nodes, *args, **kwargs)

    monkeypatch.setattr(catalog, "apply_docs", failing)
    with pytest.warns(RuntimeWarning, match="documentation import failed"):
        report = catalog.catalog_ingestion_refresh(spark, sf0001, namespace="test_refresh_warn")
    rows = report.collect()
    assert rows and all(r["description"] is None for r in rows)
    synced = catalog.sync_catalog(catalog.harvest_documents(read_table(spark, sf0001, "catalog_harvest")))
    assert len(rows) == synced.count()


def test_stored_descriptions_follow_the_column_name(spark):
    synced = "relation string, columns array<struct<name:string,position:int,type:string>>, deleted boolean"
    nodes = spark.createDataFrame([], "relation string, unique_id string, description string, tags array<string>, "
                                      "columns array<struct<name:string,description:string>>")
    before = spark.createDataFrame([("r", [("a", 1, "int")], False)], synced)
    stored = catalog.apply_docs(before, nodes).withColumn("description", F.when(F.col("column_name") == "a", "about a"))
    stored = stored.withColumn("tags", F.when(F.col("position") == 0, F.array(F.lit("core"))).otherwise(F.col("tags")))
    after = spark.createDataFrame([("r", [("new", 1, "int"), ("a", 2, "int")], False)], synced)
    got = {r.column_name: (r.description, r.tags) for r in catalog.apply_docs(after, nodes, current=stored).collect()}
    assert got == {None: (None, ["core"]), "new": (None, []), "a": ("about a", [])}


def test_documents_of_other_kinds_are_kept(spark):
    docs = spark.createDataFrame([(1, "r", k, [("a", 1, "int")]) for k in ("table", "view", "external")],
                                 "harvest_id long, relation string, kind string, columns array<struct<name:string,position:int,type:string>>")
    kinds = lambda **flags: {r.kind for r in catalog.catalog_columns_of(docs, **flags).collect()}
    assert kinds() == {"table", "view", "external"} and kinds(include_views=False) == {"table", "external"}
