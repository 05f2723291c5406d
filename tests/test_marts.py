"""Staging views and marts against their plain SQL definitions."""

from __future__ import annotations

import pytest

from lakeline.plans import marts, staging
from tests.compare import assert_matches_sql, duck_result

MARTS = [
    ("order_summary", marts.ORDER_SUMMARY_SQL),
    ("revenue_by_region", marts.REVENUE_BY_REGION_SQL),
    ("customer_lifetime_value", marts.CUSTOMER_LIFETIME_VALUE_SQL),
    ("supplier_performance", marts.SUPPLIER_PERFORMANCE_SQL),
    ("shipping_analysis", marts.SHIPPING_ANALYSIS_SQL),
    ("part_pricing_analysis", marts.PART_PRICING_ANALYSIS_SQL),
]


@pytest.mark.parametrize("name,sql", MARTS)
def test_mart_matches_sql(spark, sf001, name, sql):
    df = getattr(marts, name)(spark, sf001, namespace="test_marts")
    assert_matches_sql(df, sf001, sql)


@pytest.mark.parametrize("name,sql", MARTS)
def test_mart_matches_sql_on_odd_rows(spark, data_dir, name, sql):
    root = f"{data_dir}/odd"
    df = getattr(marts, name)(spark, root, namespace="test_marts_odd")
    assert_matches_sql(df, root, sql)


def test_mart_rerun_replaces_rows(spark, sf0001):
    first = marts.order_summary(spark, sf0001, namespace="test_rerun").count()
    second = marts.order_summary(spark, sf0001, namespace="test_rerun").count()
    assert first == second == spark.table("test_rerun.order_summary").count()


@pytest.mark.parametrize("model", staging.STAGING_MODELS)
def test_staging_keeps_every_row(spark, sf001, model):
    view = getattr(staging, model)(spark, sf001)
    source, mapping = staging.STAGING_COLUMNS[model]
    stored = {"region": "region", "nation": "nation"}.get(source, f"tpch_{source}")
    assert view.columns == [new for new, _ in mapping]
    _, rows = duck_result(sf001, f"SELECT count(*) FROM {stored}")
    assert view.count() == rows[0][0]
    assert spark.catalog.tableExists(model)


@pytest.mark.parametrize("model", staging.STAGING_MODELS)
def test_staging_matches_sql(spark, data_dir, model):
    root = f"{data_dir}/odd"
    view = getattr(staging, model)(spark, root)
    assert_matches_sql(view, root, getattr(staging, f"{model.upper()}_SQL"))


def test_marts_read_catalog_tables(spark, sf0001, scratch_dir):
    from lakeline.plans.publish import ensure_namespace
    from lakeline.sources.tables import catalog_root, read_table
    ensure_namespace(spark, "test_sources", f"{scratch_dir}/sources")
    for name in ("region", "nation", "tpch_customer", "tpch_orders", "tpch_lineitem"):
        read_table(spark, sf0001, name).write.mode("overwrite").saveAsTable(f"test_sources.{name}")
    from_catalog = marts.build_revenue_by_region(staging.load_staging(spark, catalog_root("test_sources")))
    from_files = marts.build_revenue_by_region(staging.load_staging(spark, sf0001))
    assert sorted(from_catalog.collect()) == sorted(from_files.collect())
