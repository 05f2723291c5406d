"""The six business marts.

Every mart reproduces the plain "join, then aggregate" definition, including
the measures that are taken over joined rows, where a parent value repeats once
per matching line (the average order value of revenue_by_region, for example,
is weighted by line count). The plans below compute the same numbers with less
data movement:

* lines are aggregated to the grain of their parent (order or offer) before the
  join, so the largest table crosses the network once, after map-side partial
  aggregation, instead of being joined row by row;
* a measure over joined rows becomes a weighted sum: a parent with ``n``
  matching lines weighs ``n`` (or 1 under an outer join with no match);
* where a mart's grain contains the key of its last join (order, customer,
  supplier), the final aggregation reuses that join's partitioning and adds no
  shuffle; the other marts group into a few hundred rows after map-side
  partial aggregation, so their last shuffle is tiny;
* the geography is small, so Spark broadcasts it.

A final grouping re-combines measures (sums add, distinct counts take the
maximum), so duplicate dimension rows give exactly what the SQL gives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.measures import day_diff, net_price, safe_divide, taxed_price, zero_if_null
from lakeline.operators.joins import geography, join_geography
from lakeline.plans.descriptions import MODEL_DESCRIPTIONS, column_description
from lakeline.plans.publish import DEFAULT_MART_NAMESPACE, publish_table
from lakeline.plans.staging import load_staging

MART_MODELS = (
    "order_summary",
    "revenue_by_region",
    "customer_lifetime_value",
    "supplier_performance",
    "shipping_analysis",
    "part_pricing_analysis",
)


def _weighted(value: Column, weight: Column) -> tuple[Column, Column]:
    """Partial sums for a mean over joined rows: (sum of value*weight, sum of weight)."""
    return (F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def _geo(stg: dict[str, DataFrame], geo: DataFrame | None) -> DataFrame:
    return geo if geo is not None else geography(stg["stg_nations"], stg["stg_regions"])


def lines_by_order(lines: DataFrame) -> DataFrame:
    """Line measures per order_id, with the number of line rows ``n_rows``."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("line_number").alias("n_line_numbers"),
        F.sum("quantity").alias("quantity"),
        F.sum("extended_price").alias("gross"),
        F.sum(net_price("extended_price", "discount")).alias("net"),
        F.sum(taxed_price("extended_price", "discount", "tax")).alias("taxed"),
    )


def build_order_summary(stg: dict[str, DataFrame], geo: DataFrame | None = None) -> DataFrame:
    """One row per order that has lines, with customer, geography and line totals.

    Orders are inner-joined to customers, nation, region and lines; an order
    row that appears twice joins its lines twice and so doubles its measures.
    """
    orders = stg["stg_orders"].select("order_id", "customer_id", "order_date", "order_status",
                                      "order_priority", "total_price")
    customers = stg["stg_customers"].select("customer_id", "customer_name", "market_segment", "nation_id")
    located = join_geography(orders.join(customers, "customer_id", "inner"), _geo(stg, geo),
                             nation_alias="customer_nation", region_alias="customer_region")
    joined = located.join(lines_by_order(stg["stg_line_items"]), "order_id", "inner")
    return joined.groupBy(
        "order_id", "order_date", "order_status", "order_priority", "customer_name", "market_segment",
        "customer_nation", "customer_region", "total_price",
    ).agg(
        F.sum("n_line_numbers").cast("bigint").alias("line_item_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("gross").alias("gross_revenue"),
        F.sum("net").alias("net_revenue"),
        F.sum("taxed").alias("total_with_tax"),
    )


def build_revenue_by_region(stg: dict[str, DataFrame], geo: DataFrame | None = None) -> DataFrame:
    """Customers, orders, net revenue and line-weighted order value per region and nation.

    avg_order_value is the mean of the order total over joined line rows, so
    an order weighs once per line (the definition of the source SQL).
    """
    lines = stg["stg_line_items"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(net_price("extended_price", "discount")).alias("net"),
    )
    orders = stg["stg_orders"].select("order_id", "customer_id", "total_price")
    customers = stg["stg_customers"].select("customer_id", "nation_id")
    joined = (orders.join(lines, "order_id", "inner")
              .join(customers, "customer_id", "inner"))
    joined = join_geography(joined, _geo(stg, geo))
    value_sum, value_weight = _weighted(F.col("total_price"), F.col("n_rows"))
    return joined.groupBy("region_name", "nation_name").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net").alias("net_revenue"),
        safe_divide(value_sum, value_weight).alias("avg_order_value"),
    )


def build_customer_lifetime_value(stg: dict[str, DataFrame], geo: DataFrame | None = None) -> DataFrame:
    """Spend, order span and variety per customer with a known nation.

    Customers without orders keep a row with 0 in the four counts and NULL in
    every other measure. An order without lines weighs 1 in avg_order_value.
    """
    lines = stg["stg_line_items"].select("order_id", "line_number", "part_id", "supplier_id", "quantity",
                                         net_price("extended_price", "discount").alias("net"))
    orders = stg["stg_orders"].select("order_id", "customer_id", "total_price", "order_date")
    per_customer = orders.join(lines, "order_id", "left").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("net").alias("net"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("value_sum"),
        F.count("total_price").alias("value_weight"),
        F.count("line_number").alias("line_items"),
        F.count_distinct("part_id").alias("parts"),
        F.count_distinct("supplier_id").alias("suppliers"),
    )
    customers = stg["stg_customers"].select("customer_id", "customer_name", "market_segment", "nation_id",
                                            "account_balance")
    located = join_geography(customers, _geo(stg, geo), nation_alias="customer_nation",
                             region_alias="customer_region")
    joined = located.join(per_customer, "customer_id", "left")
    total_orders = zero_if_null(F.max("total_orders")).cast("bigint")
    return joined.groupBy(
        "customer_id", "customer_name", "market_segment", "customer_nation", "customer_region", "account_balance",
    ).agg(
        total_orders.alias("total_orders"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("net").alias("lifetime_net_revenue"),
        F.sum("quantity").alias("lifetime_quantity"),
        safe_divide(F.sum("value_sum"), F.sum("value_weight")).alias("avg_order_value"),
        safe_divide(F.sum("net"), total_orders).alias("revenue_per_order"),
        zero_if_null(F.sum("line_items")).cast("bigint").alias("total_line_items"),
        zero_if_null(F.max("parts")).cast("bigint").alias("distinct_parts_ordered"),
        zero_if_null(F.max("suppliers")).cast("bigint").alias("distinct_suppliers_used"),
    )


def build_supplier_performance(stg: dict[str, DataFrame], geo: DataFrame | None = None) -> DataFrame:
    """Volume, revenue and supply cost per supplier over lines that match an offer.

    avg_supply_cost and total_available_quantity are taken over joined lines,
    so an offer counts once per matching line.
    """
    lines = stg["stg_line_items"].select(
        "supplier_id", "part_id", "order_id", "quantity", "extended_price",
        net_price("extended_price", "discount").alias("net"))
    offers = stg["stg_part_suppliers"].select("supplier_id", "part_id", "supply_cost", "available_quantity")
    per_supplier = lines.join(offers, ["supplier_id", "part_id"], "inner").groupBy("supplier_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("extended_price").alias("revenue"),
        F.count("extended_price").alias("priced"),
        F.sum("net").alias("net"),
        F.min("supply_cost").alias("min_cost"),
        F.sum("supply_cost").alias("cost_sum"),
        F.count("supply_cost").alias("costed"),
        F.sum("available_quantity").alias("available"),
    )
    suppliers = join_geography(stg["stg_suppliers"].select("supplier_id", "supplier_name", "nation_id"),
                               _geo(stg, geo), nation_alias="supplier_nation", region_alias="supplier_region")
    joined = suppliers.join(per_supplier, "supplier_id", "inner")
    return joined.groupBy("supplier_id", "supplier_name", "supplier_nation", "supplier_region").agg(
        F.max("orders").cast("bigint").alias("orders_fulfilled"),
        F.sum("quantity").alias("total_quantity_supplied"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("net").alias("net_revenue"),
        safe_divide(F.sum("revenue"), F.sum("priced")).alias("avg_item_price"),
        F.min("min_cost").alias("min_supply_cost"),
        safe_divide(F.sum("cost_sum"), F.sum("costed")).alias("avg_supply_cost"),
        F.sum("available").cast("bigint").alias("total_available_quantity"),
    )


def build_shipping_analysis(stg: dict[str, DataFrame], geo: DataFrame | None = None) -> DataFrame:
    """Transit times, late rate and return rate per ship mode and customer geography.

    Day differences are signed. A NULL commit date is not late but stays in the
    denominator of the late rate. Repeated order rows multiply the joined line
    rows; they are first collapsed into a ``copies`` weight (partitioned by
    order_id, which the line join then reuses), so a heavily repeated order
    does not multiply rows in the shuffle.
    """
    orders = stg["stg_orders"].select("order_id", "customer_id", "order_date")
    customers = stg["stg_customers"].select("customer_id", "nation_id")
    located = (join_geography(orders.join(customers, "customer_id", "inner"), _geo(stg, geo),
                              nation_alias="customer_nation", region_alias="customer_region")
               .repartition("order_id")
               .groupBy("order_id", "order_date", "customer_nation", "customer_region")
               .agg(F.count(F.lit(1)).alias("copies")))
    lines = stg["stg_line_items"].select("order_id", "ship_mode", "quantity", "extended_price", "discount",
                                         "ship_date", "commit_date", "receipt_date", "return_flag")
    joined = lines.join(located, "order_id", "inner")
    copies = F.col("copies")

    def total(value: Column) -> Column:
        return F.sum(value * copies)

    def mean(value: Column) -> Column:
        return safe_divide(F.sum(value * copies), F.sum(F.when(value.isNotNull(), copies)))

    def count_where(predicate: Column) -> Column:
        return F.sum(F.when(F.coalesce(predicate, F.lit(False)), copies).otherwise(F.lit(0)))

    rows = F.sum(copies)
    late = count_where(F.col("receipt_date") > F.col("commit_date"))
    returned = count_where(F.col("return_flag") == F.lit("R"))
    return joined.groupBy("ship_mode", "customer_region", "customer_nation").agg(
        rows.cast("bigint").alias("shipment_count"),
        total(F.col("quantity")).alias("total_quantity_shipped"),
        total(net_price("extended_price", "discount")).alias("net_revenue"),
        mean(day_diff("ship_date", "receipt_date")).alias("avg_delivery_days"),
        mean(day_diff("commit_date", "receipt_date")).alias("avg_receipt_vs_commit_days"),
        mean(day_diff("order_date", "ship_date")).alias("avg_days_to_ship"),
        late.cast("bigint").alias("late_deliveries"),
        (late.cast("double") / rows).alias("late_delivery_rate"),
        returned.cast("bigint").alias("returned_items"),
        (returned.cast("double") / rows).alias("return_rate"),
    )


def build_part_pricing_analysis(stg: dict[str, DataFrame]) -> DataFrame:
    """Price, cost, margin, stock and sales per part category, keeping unsold offers.

    An offer with ``n`` matching lines weighs ``n`` in the means and in the
    stock sum, an unsold offer weighs 1. Sales measures are 0 when nothing sold.
    """
    sales = stg["stg_line_items"].groupBy("part_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum(net_price("extended_price", "discount")).alias("net"),
        F.sum("discount").alias("discount_sum"),
        F.count("discount").alias("discounted"),
    )
    parts = stg["stg_parts"].select("part_id", "part_type", "brand", "manufacturer", "container", "retail_price")
    offers = stg["stg_part_suppliers"].select("part_id", "supplier_id", "supply_cost", "available_quantity")
    joined = (parts.join(offers, "part_id", "inner")
              .join(sales, ["part_id", "supplier_id"], "left")
              .withColumn("w", F.coalesce(F.col("n_rows"), F.lit(1))))
    retail_sum, retail_weight = _weighted(F.col("retail_price"), F.col("w"))
    cost_sum, cost_weight = _weighted(F.col("supply_cost"), F.col("w"))
    margin_value = F.col("retail_price") - F.col("supply_cost")
    margin_sum, margin_weight = _weighted(margin_value, F.col("w"))
    return joined.groupBy("part_type", "brand", "manufacturer", "container").agg(
        F.count_distinct("part_id").alias("part_count"),
        safe_divide(retail_sum, retail_weight).alias("avg_retail_price"),
        F.min("retail_price").alias("min_retail_price"),
        F.max("retail_price").alias("max_retail_price"),
        F.count_distinct("supplier_id").alias("supplier_count"),
        safe_divide(cost_sum, cost_weight).alias("avg_supply_cost"),
        safe_divide(margin_sum, margin_weight).alias("avg_margin"),
        F.sum(F.col("available_quantity").cast("bigint") * F.col("w")).alias("total_available_inventory"),
        zero_if_null(F.sum("quantity")).cast("double").alias("total_quantity_sold"),
        zero_if_null(F.sum("net")).cast("double").alias("total_net_revenue"),
        zero_if_null(safe_divide(F.sum("discount_sum"), F.sum("discounted"))).cast("double")
        .alias("avg_discount_applied"),
    )


def build_marts(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six marts from the staging frames, sharing one geography."""
    geo = geography(stg["stg_nations"], stg["stg_regions"])
    return {
        "order_summary": build_order_summary(stg, geo),
        "revenue_by_region": build_revenue_by_region(stg, geo),
        "customer_lifetime_value": build_customer_lifetime_value(stg, geo),
        "supplier_performance": build_supplier_performance(stg, geo),
        "shipping_analysis": build_shipping_analysis(stg, geo),
        "part_pricing_analysis": build_part_pricing_analysis(stg),
    }


_BUILDERS = {
    "order_summary": build_order_summary,
    "revenue_by_region": build_revenue_by_region,
    "customer_lifetime_value": build_customer_lifetime_value,
    "supplier_performance": build_supplier_performance,
    "shipping_analysis": build_shipping_analysis,
    "part_pricing_analysis": lambda stg, geo=None: build_part_pricing_analysis(stg),
}


def build_mart(name: str, stg: dict[str, DataFrame], geo: DataFrame | None = None) -> DataFrame:
    return _BUILDERS[name](stg, geo)


def publish_mart(name: str, stg: Mapping[str, DataFrame], namespace: str) -> DataFrame:
    """Build mart ``name`` and write it as table ``<namespace>.<name>``, described; returns the table."""
    return publish_table(build_mart(name, stg), f"{namespace}.{name}", description=MODEL_DESCRIPTIONS[name],
                         comments=column_description)


def _mart_job(name: str):
    def job(spark: SparkSession, root: str, namespace: str = DEFAULT_MART_NAMESPACE) -> DataFrame:
        return publish_mart(name, load_staging(spark, root), namespace)
    job.__name__ = name
    job.__doc__ = (f"Build the {name} mart from the sources under ``root``, write it as table "
                   f"``<namespace>.{name}`` (replaced in full on rerun) and return the table.")
    return job


order_summary = _mart_job("order_summary")
revenue_by_region = _mart_job("revenue_by_region")
customer_lifetime_value = _mart_job("customer_lifetime_value")
supplier_performance = _mart_job("supplier_performance")
shipping_analysis = _mart_job("shipping_analysis")
part_pricing_analysis = _mart_job("part_pricing_analysis")


# Plain join-then-aggregate definitions of the marts in DuckDB SQL over the
# stored source tables. Tests compare the DataFrame plans above with them.
ORDER_SUMMARY_SQL = """
SELECT o.orderkey AS order_id, o.orderdate AS order_date, o.orderstatus AS order_status,
       o.orderpriority AS order_priority, c.name AS customer_name, c.mktsegment AS market_segment,
       n.n_name AS customer_nation, r.r_name AS customer_region, o.totalprice AS total_price,
       count(l.linenumber) AS line_item_count, sum(l.quantity) AS total_quantity,
       sum(l.extendedprice) AS gross_revenue, sum(l.extendedprice * (1 - l.discount)) AS net_revenue,
       sum(l.extendedprice * (1 - l.discount) * (1 + l.tax)) AS total_with_tax
FROM tpch_orders o
JOIN tpch_customer c ON o.custkey = c.custkey
JOIN nation n ON c.nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
JOIN tpch_lineitem l ON l.orderkey = o.orderkey
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
"""

REVENUE_BY_REGION_SQL = """
SELECT r.r_name AS region_name, n.n_name AS nation_name,
       count(DISTINCT c.custkey) AS customer_count, count(DISTINCT o.orderkey) AS order_count,
       sum(l.extendedprice * (1 - l.discount)) AS net_revenue, avg(o.totalprice) AS avg_order_value
FROM region r
JOIN nation n ON r.r_regionkey = n.n_regionkey
JOIN tpch_customer c ON n.n_nationkey = c.nationkey
JOIN tpch_orders o ON c.custkey = o.custkey
JOIN tpch_lineitem l ON o.orderkey = l.orderkey
GROUP BY 1, 2
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.custkey AS customer_id, c.name AS customer_name, c.mktsegment AS market_segment,
       n.n_name AS customer_nation, r.r_name AS customer_region, c.acctbal AS account_balance,
       count(DISTINCT o.orderkey) AS total_orders, min(o.orderdate) AS first_order_date,
       max(o.orderdate) AS last_order_date,
       sum(l.extendedprice * (1 - l.discount)) AS lifetime_net_revenue,
       sum(l.quantity) AS lifetime_quantity, avg(o.totalprice) AS avg_order_value,
       sum(l.extendedprice * (1 - l.discount)) / nullif(count(DISTINCT o.orderkey), 0) AS revenue_per_order,
       count(l.linenumber) AS total_line_items, count(DISTINCT l.partkey) AS distinct_parts_ordered,
       count(DISTINCT l.suppkey) AS distinct_suppliers_used
FROM tpch_customer c
JOIN nation n ON c.nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
LEFT JOIN tpch_orders o ON c.custkey = o.custkey
LEFT JOIN tpch_lineitem l ON o.orderkey = l.orderkey
GROUP BY 1, 2, 3, 4, 5, 6
"""

SUPPLIER_PERFORMANCE_SQL = """
SELECT s.suppkey AS supplier_id, s.name AS supplier_name, n.n_name AS supplier_nation,
       r.r_name AS supplier_region, count(DISTINCT l.orderkey) AS orders_fulfilled,
       sum(l.quantity) AS total_quantity_supplied, sum(l.extendedprice) AS total_revenue,
       sum(l.extendedprice * (1 - l.discount)) AS net_revenue, avg(l.extendedprice) AS avg_item_price,
       min(ps.supplycost) AS min_supply_cost, avg(ps.supplycost) AS avg_supply_cost,
       CAST(sum(ps.availqty) AS BIGINT) AS total_available_quantity
FROM tpch_supplier s
JOIN nation n ON s.nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
JOIN tpch_lineitem l ON s.suppkey = l.suppkey
JOIN tpch_partsupp ps ON l.suppkey = ps.suppkey AND l.partkey = ps.partkey
GROUP BY 1, 2, 3, 4
"""

SHIPPING_ANALYSIS_SQL = """
SELECT l.shipmode AS ship_mode, r.r_name AS customer_region, n.n_name AS customer_nation,
       count(*) AS shipment_count, sum(l.quantity) AS total_quantity_shipped,
       sum(l.extendedprice * (1 - l.discount)) AS net_revenue,
       avg(l.receiptdate - l.shipdate) AS avg_delivery_days,
       avg(l.receiptdate - l.commitdate) AS avg_receipt_vs_commit_days,
       avg(l.shipdate - o.orderdate) AS avg_days_to_ship,
       sum(CASE WHEN l.receiptdate > l.commitdate THEN 1 ELSE 0 END) AS late_deliveries,
       CAST(sum(CASE WHEN l.receiptdate > l.commitdate THEN 1 ELSE 0 END) AS DOUBLE) / count(*)
           AS late_delivery_rate,
       sum(CASE WHEN l.returnflag = 'R' THEN 1 ELSE 0 END) AS returned_items,
       CAST(sum(CASE WHEN l.returnflag = 'R' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS return_rate
FROM tpch_lineitem l
JOIN tpch_orders o ON l.orderkey = o.orderkey
JOIN tpch_customer c ON o.custkey = c.custkey
JOIN nation n ON c.nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY 1, 2, 3
"""

PART_PRICING_ANALYSIS_SQL = """
SELECT p.type AS part_type, p.brand AS brand, p.mfgr AS manufacturer, p.container AS container,
       count(DISTINCT p.partkey) AS part_count, avg(p.retailprice) AS avg_retail_price,
       min(p.retailprice) AS min_retail_price, max(p.retailprice) AS max_retail_price,
       count(DISTINCT ps.suppkey) AS supplier_count, avg(ps.supplycost) AS avg_supply_cost,
       avg(p.retailprice - ps.supplycost) AS avg_margin,
       CAST(sum(ps.availqty) AS BIGINT) AS total_available_inventory,
       coalesce(sum(l.quantity), 0) AS total_quantity_sold,
       coalesce(sum(l.extendedprice * (1 - l.discount)), 0) AS total_net_revenue,
       coalesce(avg(l.discount), 0) AS avg_discount_applied
FROM tpch_part p
JOIN tpch_partsupp ps ON p.partkey = ps.partkey
LEFT JOIN tpch_lineitem l ON ps.partkey = l.partkey AND ps.suppkey = l.suppkey
GROUP BY 1, 2, 3, 4
"""
