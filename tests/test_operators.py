"""The relational building blocks of the marts, each against a small SQL definition.

Joins are Spark's own (inner, left, composite keys, the geography snowflake);
aggregates and expressions come from ``lakeline.functions.measures``.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeline.functions.measures import (count_when, day_diff, margin, net_price, rate, safe_divide, taxed_price,
                                         zero_if_null)
from lakeline.operators.joins import geography, join_geography
from lakeline.plans.staging import load_staging
from tests.compare import assert_matches_sql

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def stg_root(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return load_staging(spark, root), root


def test_inner_join_drops_unmatched(stg_root):
    stg, root = stg_root
    df = (stg["stg_orders"].join(stg["stg_line_items"], "order_id", "inner")
          .groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")))
    assert_matches_sql(df, root, "SELECT o.orderkey AS order_id, count(*) AS rows FROM tpch_orders o "
                                 "JOIN tpch_lineitem l ON l.orderkey = o.orderkey GROUP BY 1")


def test_geography_snowflake(stg_root):
    stg, root = stg_root
    df = join_geography(stg["stg_customers"].select("customer_id", "nation_id"),
                        geography(stg["stg_nations"], stg["stg_regions"])).drop("nation_id")
    assert_matches_sql(df, root, "SELECT c.custkey AS customer_id, n.n_name AS nation_name, r.r_name AS region_name "
                                 "FROM tpch_customer c JOIN nation n ON c.nationkey = n.n_nationkey "
                                 "JOIN region r ON n.n_regionkey = r.r_regionkey")


def test_inner_join_on_two_keys(stg_root):
    stg, root = stg_root
    df = (stg["stg_line_items"].join(stg["stg_part_suppliers"], ["supplier_id", "part_id"], "inner")
          .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("available_quantity").alias("stock")))
    assert_matches_sql(df, root, "SELECT l.suppkey AS supplier_id, count(*) AS rows, CAST(sum(ps.availqty) AS BIGINT) "
                                 "AS stock FROM tpch_lineitem l JOIN tpch_partsupp ps ON l.suppkey = ps.suppkey "
                                 "AND l.partkey = ps.partkey GROUP BY 1")


def test_left_join_chain_pads_with_nulls(stg_root):
    stg, root = stg_root
    df = (stg["stg_customers"].select("customer_id")
          .join(stg["stg_orders"].select("order_id", "customer_id"), "customer_id", "left")
          .join(stg["stg_line_items"].select("order_id", "line_number"), "order_id", "left")
          .groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"), F.count("order_id").alias("orders"),
                                      F.count("line_number").alias("lines")))
    assert_matches_sql(df, root, "SELECT c.custkey AS customer_id, count(*) AS rows, count(o.orderkey) AS orders, "
                                 "count(l.linenumber) AS lines FROM tpch_customer c "
                                 "LEFT JOIN tpch_orders o ON c.custkey = o.custkey "
                                 "LEFT JOIN tpch_lineitem l ON o.orderkey = l.orderkey GROUP BY 1")


def test_left_join_on_two_keys_keeps_unsold_offers(stg_root):
    stg, root = stg_root
    df = (stg["stg_part_suppliers"].join(stg["stg_line_items"].select("part_id", "supplier_id", "quantity"),
                                         ["part_id", "supplier_id"], "left")
          .groupBy("part_id").agg(F.count(F.lit(1)).alias("rows"),
                                  zero_if_null(F.sum("quantity")).cast("double").alias("sold")))
    assert_matches_sql(df, root, "SELECT ps.partkey AS part_id, count(*) AS rows, coalesce(sum(l.quantity), 0) AS sold "
                                 "FROM tpch_partsupp ps LEFT JOIN tpch_lineitem l ON ps.partkey = l.partkey "
                                 "AND ps.suppkey = l.suppkey GROUP BY 1")


def test_aggregates_and_expressions(stg_root):
    stg, root = stg_root
    lines = stg["stg_line_items"].join(stg["stg_orders"].select("order_id", "order_date"), "order_id")
    late = F.col("receipt_date") > F.col("commit_date")
    df = lines.groupBy("ship_mode").agg(
        F.sum(net_price("extended_price", "discount")).alias("net"),
        F.sum(taxed_price("extended_price", "discount", "tax")).alias("taxed"),
        F.count(F.lit(1)).alias("rows"),
        F.count("commit_date").alias("committed"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("extended_price").alias("avg_price"),
        F.min("ship_date").alias("first_ship"), F.max("receipt_date").alias("last_receipt"),
        count_when(late).alias("late"),
        rate(late).alias("late_rate"),
        F.avg(day_diff("order_date", "ship_date")).alias("days_to_ship"),
        safe_divide(F.sum("quantity"), F.sum(F.when(F.col("discount") > 1, 1))).alias("never"),
        F.max(margin("extended_price", "quantity")).alias("max_margin"))
    assert_matches_sql(df, root, """
        SELECT l.shipmode AS ship_mode, sum(l.extendedprice * (1 - l.discount)) AS net,
               sum(l.extendedprice * (1 - l.discount) * (1 + l.tax)) AS taxed, count(*) AS rows,
               count(l.commitdate) AS committed, count(DISTINCT l.orderkey) AS orders,
               avg(l.extendedprice) AS avg_price, min(l.shipdate) AS first_ship, max(l.receiptdate) AS last_receipt,
               sum(CASE WHEN l.receiptdate > l.commitdate THEN 1 ELSE 0 END) AS late,
               CAST(sum(CASE WHEN l.receiptdate > l.commitdate THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS late_rate,
               avg(l.shipdate - o.orderdate) AS days_to_ship,
               sum(l.quantity) / nullif(sum(CASE WHEN l.discount > 1 THEN 1 END), 0) AS never,
               max(l.extendedprice - l.quantity) AS max_margin
        FROM tpch_lineitem l JOIN tpch_orders o ON l.orderkey = o.orderkey GROUP BY 1""")
