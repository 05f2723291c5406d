"""A hand-worked case for the marts, and invariants that hold on every input.

The golden tables are made up for the test: one region and nation, two
customers, two suppliers, two parts in one category, three orders and three
lines. The expected values are worked out by hand from the mart definitions,
including the measures taken over joined rows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeline.plans import marts
from lakeline.plans.staging import load_staging
from lakeline.sources.schemas import TABLE_SCHEMAS

D = dt.date


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def _golden(spark, root, with_lines=True):
    _write(spark, root, "region", [(0, "EUROPE")])
    _write(spark, root, "nation", [(0, "GERMANY", 0)])
    _write(spark, root, "tpch_customer", [
        (1, "Customer#1", "addr", 0, "phone", 10.0, "BUILDING", "c"),
        (2, "Customer#2", "addr", 0, "phone", 20.0, "MACHINERY", "c")])
    _write(spark, root, "tpch_supplier", [(1, "Supplier#1", "a", 0, "p", 1.0, "c"), (2, "Supplier#2", "a", 0, "p", 2.0, "c")])
    _write(spark, root, "tpch_part", [
        (1, "part one", "Manufacturer#1", "Brand#11", "STANDARD TIN", 5, "SM CASE", 20.0, "c"),
        (2, "part two", "Manufacturer#1", "Brand#11", "STANDARD TIN", 7, "SM CASE", 30.0, "c")])
    _write(spark, root, "tpch_partsupp", [(1, 1, 5, 10.0, "c"), (2, 1, 7, 16.0, "c"), (2, 2, 9, 12.0, "c")])
    _write(spark, root, "tpch_orders", [
        (10, 1, "F", 100.0, D(2024, 1, 1), "1-URGENT", "clerk", 0, "c"),
        (11, 1, "F", 400.0, D(2024, 2, 1), "1-URGENT", "clerk", 0, "c"),
        (12, 1, "O", 50.0, D(2024, 3, 1), "2-HIGH", "clerk", 0, "c")])
    lines = [
        (10, 1, 1, 1, 1.0, 100.0, 0.10, 0.05, "R", "F", D(2024, 1, 3), D(2024, 1, 5), D(2024, 1, 6), "i", "AIR", "c"),
        (10, 1, 1, 2, 2.0, 200.0, 0.00, 0.00, "N", "F", D(2024, 1, 4), D(2024, 1, 8), D(2024, 1, 8), "i", "AIR", "c"),
        (11, 2, 1, 1, 3.0, 300.0, 0.05, 0.08, "A", "F", D(2024, 2, 5), D(2024, 2, 10), D(2024, 2, 7), "i", "AIR", "c"),
    ]
    _write(spark, root, "tpch_lineitem", lines if with_lines else [])
    return load_staging(spark, root)


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_golden_marts(spark, scratch_dir):
    stg = _golden(spark, scratch_dir)
    approx = pytest.approx
    orders = _rows(marts.build_order_summary(stg), "order_id")
    assert set(orders) == {10, 11}
    o = orders[10]
    assert (o["line_item_count"], o["total_quantity"], o["gross_revenue"]) == (2, 3, 300)
    assert (o["net_revenue"], o["total_with_tax"]) == (approx(290), approx(294.5))
    o = orders[11]
    assert (o["line_item_count"], o["total_quantity"], o["gross_revenue"]) == (1, 3, 300)
    assert (o["net_revenue"], o["total_with_tax"]) == (approx(285), approx(307.8))

    (region,) = marts.build_revenue_by_region(stg).collect()
    assert (region["customer_count"], region["order_count"]) == (1, 2)
    assert (region["net_revenue"], region["avg_order_value"]) == (approx(575), approx(200))

    clv = _rows(marts.build_customer_lifetime_value(stg), "customer_id")
    c = clv[1]
    assert (c["total_orders"], c["first_order_date"], c["last_order_date"]) == (3, D(2024, 1, 1), D(2024, 3, 1))
    assert (c["lifetime_net_revenue"], c["lifetime_quantity"]) == (approx(575), 6)
    assert (c["avg_order_value"], c["revenue_per_order"]) == (approx(162.5), approx(575 / 3))
    assert (c["total_line_items"], c["distinct_parts_ordered"], c["distinct_suppliers_used"]) == (3, 2, 1)
    c = clv[2]
    assert (c["total_orders"], c["total_line_items"], c["distinct_parts_ordered"], c["distinct_suppliers_used"]) \
        == (0, 0, 0, 0)
    assert all(c[k] is None for k in ("first_order_date", "last_order_date", "lifetime_net_revenue",
                                      "lifetime_quantity", "avg_order_value", "revenue_per_order"))

    suppliers = _rows(marts.build_supplier_performance(stg), "supplier_id")
    assert set(suppliers) == {1}
    s = suppliers[1]
    assert (s["orders_fulfilled"], s["total_quantity_supplied"], s["total_revenue"]) == (2, 6, 600)
    assert (s["net_revenue"], s["avg_item_price"], s["min_supply_cost"]) == (approx(575), approx(200), 10)
    assert (s["avg_supply_cost"], s["total_available_quantity"]) == (approx(12), 17)

    (ship,) = marts.build_shipping_analysis(stg).collect()
    assert (ship["ship_mode"], ship["shipment_count"], ship["total_quantity_shipped"]) == ("AIR", 3, 6)
    assert (ship["net_revenue"], ship["avg_delivery_days"]) == (approx(575), approx(3))
    assert (ship["avg_receipt_vs_commit_days"], ship["avg_days_to_ship"]) == (approx(-2 / 3), approx(3))
    assert (ship["late_deliveries"], ship["late_delivery_rate"]) == (1, approx(1 / 3))
    assert (ship["returned_items"], ship["return_rate"]) == (1, approx(1 / 3))

    (part,) = marts.build_part_pricing_analysis(stg).collect()
    assert (part["part_count"], part["avg_retail_price"], part["min_retail_price"], part["max_retail_price"]) \
        == (2, approx(25), 20, 30)
    assert (part["supplier_count"], part["avg_supply_cost"], part["avg_margin"]) == (2, approx(12), approx(13))
    assert (part["total_available_inventory"], part["total_quantity_sold"]) == (26, 6)
    assert (part["total_net_revenue"], part["avg_discount_applied"]) == (approx(575), approx(0.05))


def test_golden_marts_without_lines(spark, scratch_dir):
    stg = _golden(spark, scratch_dir, with_lines=False)
    for name in ("order_summary", "revenue_by_region", "supplier_performance", "shipping_analysis"):
        assert marts.build_mart(name, stg).count() == 0, name
    (part,) = marts.build_part_pricing_analysis(stg).collect()
    approx = pytest.approx
    assert (part["part_count"], part["avg_retail_price"], part["min_retail_price"], part["max_retail_price"]) \
        == (2, approx(80 / 3), 20, 30)
    assert (part["supplier_count"], part["avg_supply_cost"], part["avg_margin"]) == (2, approx(38 / 3), approx(14))
    assert (part["total_available_inventory"], part["total_quantity_sold"], part["total_net_revenue"],
            part["avg_discount_applied"]) == (21, 0, 0, 0)


GRAINS = {
    "order_summary": ["order_id"],
    "revenue_by_region": ["region_name", "nation_name"],
    "customer_lifetime_value": ["customer_id"],
    "supplier_performance": ["supplier_id"],
    "shipping_analysis": ["ship_mode", "customer_region", "customer_nation"],
    "part_pricing_analysis": ["part_type", "brand", "manufacturer", "container"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marts_are_unique_on_their_grain_and_rates_are_bounded(spark, data_dir, folder):
    stg = load_staging(spark, f"{data_dir}/{folder}")
    for name, grain in GRAINS.items():
        df = marts.build_mart(name, stg)
        assert df.count() == df.select(*grain).distinct().count(), name
    ship = marts.build_shipping_analysis(stg)
    assert ship.filter(~F.col("late_delivery_rate").between(0, 1) | ~F.col("return_rate").between(0, 1)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tests.compare import assert_same_rows, spark_result
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(spark_result(marts.build_customer_lifetime_value(load_staging(spark, sf001))))
        assert_same_rows(results[0], results[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
