"""Customer retention: how many customers of each first-order quarter come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.plans.publish import DEFAULT_MART_NAMESPACE, publish_table
from lakeline.plans.staging import load_staging


def _quarter_number(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per cohort (quarter of a customer's first order) and quarter with orders: customers, orders and value.

    Repeated rows of an order count once. Orders are first summed per customer and
    quarter, so the window that finds a customer's cohort holds one row per quarter
    however much the customer orders.
    """
    single = orders.select("order_id", "customer_id", "order_date", "total_price").dropDuplicates(["order_id"])
    quarterly = (single.groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter"))
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("order_value")))
    cohort = F.min("quarter").over(Window.partitionBy("customer_id"))
    per_quarter = (quarterly.withColumn("cohort_quarter", cohort)
                   .groupBy("cohort_quarter",
                            (_quarter_number(F.col("quarter")) - _quarter_number(F.col("cohort_quarter")))
                            .cast("int").alias("quarters_since"))
                   .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
                        F.sum("order_value").alias("order_value")))
    # Every customer orders in the cohort's own quarter, so that quarter's customers are the cohort.
    size = F.max(F.when(F.col("quarters_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_quarter"))
    return per_quarter.withColumn("cohort_customers", size).select(
        "cohort_quarter", "quarters_since", "cohort_customers", "active_customers", "orders", "order_value",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"))


def customer_cohort_retention(spark: SparkSession, root: str, namespace: str = DEFAULT_MART_NAMESPACE) -> DataFrame:
    """Retention mart, written as ``<namespace>.customer_cohort_retention`` and replaced in full on rerun."""
    orders = load_staging(spark, root)["stg_orders"]
    return publish_table(cohort_retention(orders), f"{namespace}.customer_cohort_retention")


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT ON (orderkey) orderkey, custkey, orderdate, totalprice FROM tpch_orders),
q AS (SELECT custkey, CAST(date_trunc('quarter', orderdate) AS DATE) AS quarter, totalprice FROM o),
c AS (SELECT custkey, min(quarter) AS cohort FROM q GROUP BY custkey),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT c.cohort AS cohort_quarter, CAST(date_diff('quarter', c.cohort, q.quarter) AS INTEGER) AS quarters_since,
       any_value(s.n) AS cohort_customers, count(DISTINCT q.custkey) AS active_customers, count(*) AS orders,
       sum(q.totalprice) AS order_value,
       CAST(count(DISTINCT q.custkey) AS DOUBLE) / any_value(s.n) AS retention_rate
FROM q JOIN c ON c.custkey = q.custkey JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2
"""
