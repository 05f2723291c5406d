"""Data-quality jobs against SQL definitions and the exact marts."""

from __future__ import annotations

import pytest

from lakeline.plans import marts, quality
from lakeline.plans.staging import load_staging
from tests.compare import assert_matches_sql, duck_result


@pytest.mark.parametrize("name,sql", [
    ("source_validation", quality.SOURCE_VALIDATION_SQL),
    ("source_key_integrity", quality.SOURCE_KEY_INTEGRITY_SQL),
    ("line_duplicate_report", quality.LINE_DUPLICATE_REPORT_SQL),
    ("mart_revenue_reconciliation", quality.MART_REVENUE_RECONCILIATION_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(quality, name)(spark, root), root, sql)


def test_quarantine_holds_every_breaking_row(spark, data_dir):
    root = f"{data_dir}/odd"
    report = quality.source_validation(spark, root, namespace="test_quality")
    total = sum(r["violations"] for r in report.collect())
    quarantined = spark.table("test_quality.quarantine")
    assert quarantined.count() == total
    per_rule = {(r["table_name"], r["rule"]): r["count"] for r in
                quarantined.groupBy("table_name", "rule").count().collect()}
    for r in report.collect():
        assert per_rule.get((r["table_name"], r["rule"]), 0) == r["violations"]


def test_order_side_marts_agree(spark, sf001):
    rows = {r["mart"]: r["agrees"] for r in quality.mart_revenue_reconciliation(spark, sf001).collect()}
    assert [rows[m] for m in quality.ORDER_SIDE_MARTS] == [True] * 4
    assert rows["supplier_performance"] is None and rows["part_pricing_analysis"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_approx_revenue_within_ten_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    approx = {(r[0], r[1]): r for r in quality.revenue_by_region_approx(spark, root).collect()}
    exact = {(r[0], r[1]): r for r in marts.build_revenue_by_region(load_staging(spark, root)).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        for col in ("customer_count", "order_count"):
            assert abs(a[col] - e[col]) <= 0.1 * e[col]
        assert a["net_revenue"] == pytest.approx(e["net_revenue"], rel=1e-9)
        assert a["avg_order_value"] == pytest.approx(e["avg_order_value"], rel=1e-9)


def test_duplicate_versions_count_distinct_rows(spark, sf001):
    _, rows = duck_result(sf001, "SELECT count(*) FROM (SELECT orderkey, linenumber FROM tpch_lineitem "
                                 "GROUP BY 1, 2 HAVING count(*) > 1)")
    assert quality.line_duplicate_report(spark, sf001).count() == rows[0][0]


def test_key_checks_join_one_row_per_key(spark):
    from tests.compare import spark_result
    child = spark.range(1000).selectExpr("if(id % 10 = 0, null, id % 5) as k")
    report = quality.key_check("c", child, ["k"], spark.range(3).toDF("p"), ["p"])
    assert spark_result(report)[1] == [("c", 1000, 100, 400)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    join = plan[plan.index("Join LeftOuter"):]
    assert join.index("Aggregate") < join.index("Range")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supplier_offer_coverage_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(quality.supplier_offer_coverage(spark, root), root, quality.SUPPLIER_OFFER_COVERAGE_SQL)
