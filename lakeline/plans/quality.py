"""Data-quality jobs over the raw sources and the marts.

* source_validation: documented value domains, counted per rule, with the
  breaking rows written to a quarantine table;
* source_key_integrity: NULL and orphan foreign keys per declared relationship;
* line_duplicate_report: repeated (order, line number) pairs and their versions;
* mart_revenue_reconciliation: net revenue totals of the six marts side by side.

Each check is one aggregation pass per table; orphan keys are found with an
outer join against the distinct parent keys, so no key set is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.measures import net_price, safe_divide
from lakeline.operators.joins import geography, join_geography
from lakeline.plans import marts as mart_plans
from lakeline.plans.marts import build_marts
from lakeline.plans.publish import publish_table
from lakeline.plans.staging import load_staging
from lakeline.session import ensure_checkpoint_dir
from lakeline.sources.tables import read_table

# Documented value domains of the order and line sources: (table, rule, valid-row predicate).
ORDER_STATUSES = ("F", "O", "P")
RETURN_FLAGS = ("R", "A", "N")
SHIP_MODES = ("AIR", "FOB", "MAIL", "RAIL", "REG AIR", "SHIP", "TRUCK")


def domain_rules() -> list[tuple[str, str, Column]]:
    """The six validation rules. A NULL value breaks its rule."""
    return [
        ("tpch_orders", "orderstatus_domain", F.col("orderstatus").isin(*ORDER_STATUSES)),
        ("tpch_lineitem", "quantity_range", F.col("quantity").between(1, 50)),
        ("tpch_lineitem", "discount_range", F.col("discount").between(0, 0.10)),
        ("tpch_lineitem", "tax_range", F.col("tax").between(0, 0.08)),
        ("tpch_lineitem", "returnflag_domain", F.col("returnflag").isin(*RETURN_FLAGS)),
        ("tpch_lineitem", "shipmode_domain", F.col("shipmode").isin(*SHIP_MODES)),
    ]


def _broken(valid: Column) -> Column:
    return ~F.coalesce(valid, F.lit(False))


def validate_table(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """(table_name, rule, checked_rows, violations) for every rule, in one pass."""
    aggs = [F.count(F.lit(1)).alias("checked_rows")]
    aggs += [F.count_if(_broken(valid)).alias(f"v{i}") for i, (_, valid) in enumerate(rules)]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{rule}', v{i}" for i, (rule, _) in enumerate(rules))
    return counts.select(
        F.lit(table).alias("table_name"),
        F.col("checked_rows"),
        F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)"),
    ).select("table_name", "rule", "checked_rows", "violations")


def quarantine_rows(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (breaking row, broken rule): table_name, rule and the row as JSON."""
    broken = F.filter(F.array(*[F.when(_broken(valid), F.lit(rule)) for rule, valid in rules]),
                      lambda r: r.isNotNull())
    return (df.withColumn("_broken", broken)
            .filter(F.size("_broken") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_broken").alias("rule"),
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json")))


def source_validation(spark: SparkSession, root: str, namespace: str = "quality") -> DataFrame:
    """Count rule violations per rule and write breaking rows to ``<namespace>.quarantine``.

    Valid rows are left untouched; the quarantine table is replaced in full.
    """
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, rule, valid in domain_rules():
        by_table.setdefault(table, []).append((rule, valid))
    reports, quarantined = [], []
    for table, rules in by_table.items():
        df = read_table(spark, root, table)
        reports.append(validate_table(df, table, rules))
        quarantined.append(quarantine_rows(df, table, rules))
    publish_table(reduce(DataFrame.unionByName, quarantined), f"{namespace}.quarantine")
    return reduce(DataFrame.unionByName, reports)


# Declared relationships: (check, child table, child keys, parent table, parent keys).
KEY_CHECKS = [
    ("lineitem_order", "tpch_lineitem", ["orderkey"], "tpch_orders", ["orderkey"]),
    ("lineitem_part", "tpch_lineitem", ["partkey"], "tpch_part", ["partkey"]),
    ("lineitem_supplier", "tpch_lineitem", ["suppkey"], "tpch_supplier", ["suppkey"]),
    ("lineitem_offer", "tpch_lineitem", ["partkey", "suppkey"], "tpch_partsupp", ["partkey", "suppkey"]),
    ("order_customer", "tpch_orders", ["custkey"], "tpch_customer", ["custkey"]),
    ("customer_nation", "tpch_customer", ["nationkey"], "nation", ["n_nationkey"]),
    ("supplier_nation", "tpch_supplier", ["nationkey"], "nation", ["n_nationkey"]),
    ("offer_part", "tpch_partsupp", ["partkey"], "tpch_part", ["partkey"]),
    ("offer_supplier", "tpch_partsupp", ["suppkey"], "tpch_supplier", ["suppkey"]),
    ("order_has_lines", "tpch_orders", ["orderkey"], "tpch_lineitem", ["orderkey"]),
]


def key_check(check: str, child: DataFrame, child_keys: list[str], parent: DataFrame,
              parent_keys: list[str]) -> DataFrame:
    """(check_name, child_rows, null_keys, orphan_rows) for one relationship."""
    keys = [f"_k{i}" for i in range(len(child_keys))]
    c = child.select(*[F.col(k).cast("bigint").alias(a) for k, a in zip(child_keys, keys)])
    p = (parent.select(*[F.col(k).cast("bigint").alias(a) for k, a in zip(parent_keys, keys)])
         .dropna().distinct().withColumn("_found", F.lit(True)))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # One row per distinct key enters the join, however many rows carry it.
    joined = c.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).join(p, keys, "left")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return joined.agg(
        total(F.col("_rows")).alias("child_rows"),
        total(F.when(any_null, F.col("_rows"))).alias("null_keys"),
        total(F.when(~any_null & F.col("_found").isNull(), F.col("_rows"))).alias("orphan_rows"),
    ).select(F.lit(check).alias("check_name"), "child_rows", "null_keys", "orphan_rows")


def source_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    """NULL and orphan foreign keys for every declared relationship between the sources."""
    tables: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        if name not in tables:
            tables[name] = read_table(spark, root, name)
        return tables[name]

    checks = [key_check(name, table(ct), ck, table(pt), pk) for name, ct, ck, pt, pk in KEY_CHECKS]
    return reduce(DataFrame.unionByName, checks)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """(order, line number) pairs held by two or more rows, with their distinct versions.

    First the repeated keys are found from the two key columns only (a narrow,
    partially aggregated shuffle), and written with a reliable checkpoint.
    Only rows of those keys are then compared in full; Spark picks the join from the
    written keys' size. Versions are counted from distinct
    full rows after map-side partial aggregation, so a pair repeated very many
    times never reaches one task as raw rows.
    """
    key = ["orderkey", "linenumber"]
    repeated = (lines.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") >= 2).select(*key))
    ensure_checkpoint_dir(lines.sparkSession)
    repeated = repeated.checkpoint(eager=True)
    rows = lines.join(repeated, key, "left_semi")
    versions = rows.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(*key)
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .select(F.col("orderkey").alias("order_id"), F.col("linenumber").alias("line_number"),
                    "copies", "versions"))


def line_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose (order, line number) occurs in more than one row, with their versions."""
    return duplicate_lines(read_table(spark, root, "tpch_lineitem"))


def offer_coverage(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Per supplier: lines, lines that match one of the supplier's offers on
    (part, supplier), and the share that match. supplier_performance keeps only
    the matching lines; this shows how much each supplier loses."""
    offered = offers.select("partkey", "suppkey").distinct().withColumn("_offer", F.lit(True))
    pairs = lines.groupBy("partkey", "suppkey").agg(F.count(F.lit(1)).alias("n")).join(offered, ["partkey", "suppkey"], "left")
    matched = F.coalesce(F.sum(F.when(F.col("_offer"), F.col("n"))), F.lit(0))
    return pairs.groupBy(F.col("suppkey").alias("supplier_id")).agg(
        F.sum("n").alias("lines"), matched.alias("lines_with_offer"), (matched / F.sum("n")).alias("coverage"))


def supplier_offer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many of each supplier's order lines match one of its offers."""
    return offer_coverage(read_table(spark, root, "tpch_lineitem"), read_table(spark, root, "tpch_partsupp"))


# Net revenue column of each mart; the four order-side marts read the same lines.
MART_REVENUE_COLUMNS = {
    "order_summary": "net_revenue",
    "revenue_by_region": "net_revenue",
    "customer_lifetime_value": "lifetime_net_revenue",
    "supplier_performance": "net_revenue",
    "shipping_analysis": "net_revenue",
    "part_pricing_analysis": "total_net_revenue",
}
ORDER_SIDE_MARTS = ("order_summary", "revenue_by_region", "customer_lifetime_value", "shipping_analysis")


def reconcile_revenue(marts: dict[str, DataFrame], rel_tol: float = 1e-9) -> DataFrame:
    """One row per mart with its net revenue total and whether it agrees with order_summary."""
    totals = reduce(DataFrame.unionByName, [
        marts[name].agg(F.sum(col).alias("net_revenue")).select(F.lit(name).alias("mart"), "net_revenue")
        for name, col in MART_REVENUE_COLUMNS.items()])
    # ``totals`` has exactly one row per mart (six), so an unpartitioned window is cheap here.
    reference = F.max(F.when(F.col("mart") == "order_summary", F.col("net_revenue"))).over(Window.partitionBy())
    agrees = F.abs(F.col("net_revenue") - F.col("_ref")) <= F.lit(rel_tol) * F.abs(F.col("_ref"))
    return (totals.withColumn("_ref", reference)
            .select("mart", "net_revenue",
                    F.when(F.col("mart").isin(*ORDER_SIDE_MARTS), F.coalesce(agrees, F.lit(False)))
                    .alias("agrees")))


def mart_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue totals of the six marts, and agreement of the order-side four."""
    return reconcile_revenue(build_marts(load_staging(spark, root)))


def build_revenue_by_region_approx(stg: dict[str, DataFrame], lg_k: int = 12) -> DataFrame:
    """revenue_by_region with estimated distinct counts; rows, revenue and
    average order value stay exact.

    The counts come from mergeable HLL sketches with ``2**lg_k`` buckets
    (about 1.6 % relative standard error at 12); small groups are counted
    exactly by the sketch's sparse mode. Estimating the two distinct counts
    removes the row expansion and extra aggregation stages that exact distinct
    counts need on very large inputs.
    """
    lines = stg["stg_line_items"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(net_price("extended_price", "discount")).alias("net"))
    orders = stg["stg_orders"].select("order_id", "customer_id", "total_price")
    customers = stg["stg_customers"].select("customer_id", "nation_id")
    joined = join_geography(orders.join(lines, "order_id").join(customers, "customer_id"),
                            geography(stg["stg_nations"], stg["stg_regions"]))
    return joined.groupBy("region_name", "nation_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customer_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("order_count"),
        F.sum("net").alias("net_revenue"),
        safe_divide(F.sum(F.col("total_price") * F.col("n_rows")),
                    F.sum(F.when(F.col("total_price").isNotNull(), F.col("n_rows")))).alias("avg_order_value"),
    )


def revenue_by_region_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate-count form of revenue_by_region for very large inputs."""
    return build_revenue_by_region_approx(load_staging(spark, root))


SOURCE_VALIDATION_SQL = """
SELECT 'tpch_orders' AS table_name, 'orderstatus_domain' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE NOT coalesce(orderstatus IN ('F', 'O', 'P'), false)) AS violations
FROM tpch_orders
UNION ALL
SELECT 'tpch_lineitem', 'quantity_range', count(*),
       count(*) FILTER (WHERE NOT coalesce(quantity BETWEEN 1 AND 50, false)) FROM tpch_lineitem
UNION ALL
SELECT 'tpch_lineitem', 'discount_range', count(*),
       count(*) FILTER (WHERE NOT coalesce(discount BETWEEN 0 AND 0.10, false)) FROM tpch_lineitem
UNION ALL
SELECT 'tpch_lineitem', 'tax_range', count(*),
       count(*) FILTER (WHERE NOT coalesce(tax BETWEEN 0 AND 0.08, false)) FROM tpch_lineitem
UNION ALL
SELECT 'tpch_lineitem', 'returnflag_domain', count(*),
       count(*) FILTER (WHERE NOT coalesce(returnflag IN ('R', 'A', 'N'), false)) FROM tpch_lineitem
UNION ALL
SELECT 'tpch_lineitem', 'shipmode_domain', count(*),
       count(*) FILTER (WHERE NOT coalesce(shipmode IN ('AIR', 'FOB', 'MAIL', 'RAIL', 'REG AIR', 'SHIP', 'TRUCK'),
                                           false))
FROM tpch_lineitem
"""

SOURCE_KEY_INTEGRITY_SQL = """
WITH checks AS (
  SELECT 'lineitem_order' AS check_name, count(*) AS child_rows,
         count(*) FILTER (WHERE l.orderkey IS NULL) AS null_keys,
         count(*) FILTER (WHERE l.orderkey IS NOT NULL
                          AND NOT EXISTS (SELECT 1 FROM tpch_orders o WHERE o.orderkey = l.orderkey)) AS orphan_rows
  FROM tpch_lineitem l
  UNION ALL
  SELECT 'lineitem_part', count(*), count(*) FILTER (WHERE partkey IS NULL),
         count(*) FILTER (WHERE partkey IS NOT NULL AND partkey NOT IN (SELECT partkey FROM tpch_part
                                                                      WHERE partkey IS NOT NULL))
  FROM tpch_lineitem
  UNION ALL
  SELECT 'lineitem_supplier', count(*), count(*) FILTER (WHERE suppkey IS NULL),
         count(*) FILTER (WHERE suppkey IS NOT NULL AND suppkey NOT IN (SELECT suppkey FROM tpch_supplier
                                                                      WHERE suppkey IS NOT NULL))
  FROM tpch_lineitem
  UNION ALL
  SELECT 'lineitem_offer', count(*), count(*) FILTER (WHERE l.partkey IS NULL OR l.suppkey IS NULL),
         count(*) FILTER (WHERE l.partkey IS NOT NULL AND l.suppkey IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM tpch_partsupp ps WHERE ps.partkey = l.partkey AND ps.suppkey = l.suppkey))
  FROM tpch_lineitem l
  UNION ALL
  SELECT 'order_customer', count(*), count(*) FILTER (WHERE custkey IS NULL),
         count(*) FILTER (WHERE custkey IS NOT NULL AND custkey NOT IN (SELECT custkey FROM tpch_customer
                                                                      WHERE custkey IS NOT NULL))
  FROM tpch_orders
  UNION ALL
  SELECT 'customer_nation', count(*), count(*) FILTER (WHERE nationkey IS NULL),
         count(*) FILTER (WHERE nationkey IS NOT NULL AND nationkey NOT IN (SELECT n_nationkey FROM nation
                                                                          WHERE n_nationkey IS NOT NULL))
  FROM tpch_customer
  UNION ALL
  SELECT 'supplier_nation', count(*), count(*) FILTER (WHERE nationkey IS NULL),
         count(*) FILTER (WHERE nationkey IS NOT NULL AND nationkey NOT IN (SELECT n_nationkey FROM nation
                                                                          WHERE n_nationkey IS NOT NULL))
  FROM tpch_supplier
  UNION ALL
  SELECT 'offer_part', count(*), count(*) FILTER (WHERE partkey IS NULL),
         count(*) FILTER (WHERE partkey IS NOT NULL AND partkey NOT IN (SELECT partkey FROM tpch_part
                                                                      WHERE partkey IS NOT NULL))
  FROM tpch_partsupp
  UNION ALL
  SELECT 'offer_supplier', count(*), count(*) FILTER (WHERE suppkey IS NULL),
         count(*) FILTER (WHERE suppkey IS NOT NULL AND suppkey NOT IN (SELECT suppkey FROM tpch_supplier
                                                                      WHERE suppkey IS NOT NULL))
  FROM tpch_partsupp
  UNION ALL
  SELECT 'order_has_lines', count(*), count(*) FILTER (WHERE orderkey IS NULL),
         count(*) FILTER (WHERE orderkey IS NOT NULL AND orderkey NOT IN (SELECT orderkey FROM tpch_lineitem
                                                                        WHERE orderkey IS NOT NULL))
  FROM tpch_orders
)
SELECT * FROM checks
"""

LINE_DUPLICATE_REPORT_SQL = """
WITH versions AS (
  SELECT orderkey, linenumber, count(*) AS n
  FROM tpch_lineitem
  GROUP BY orderkey, partkey, suppkey, linenumber, quantity, extendedprice, discount, tax, returnflag,
           linestatus, shipdate, commitdate, receiptdate, shipinstruct, shipmode, comment
)
SELECT orderkey AS order_id, linenumber AS line_number, CAST(sum(n) AS BIGINT) AS copies,
       count(*) AS versions
FROM versions
GROUP BY orderkey, linenumber
HAVING sum(n) >= 2
"""

MART_REVENUE_RECONCILIATION_SQL = f"""
WITH totals AS (
  SELECT 'order_summary' AS mart, sum(net_revenue) AS net_revenue FROM ({mart_plans.ORDER_SUMMARY_SQL})
  UNION ALL
  SELECT 'revenue_by_region', sum(net_revenue) FROM ({mart_plans.REVENUE_BY_REGION_SQL})
  UNION ALL
  SELECT 'customer_lifetime_value', sum(lifetime_net_revenue) FROM ({mart_plans.CUSTOMER_LIFETIME_VALUE_SQL})
  UNION ALL
  SELECT 'supplier_performance', sum(net_revenue) FROM ({mart_plans.SUPPLIER_PERFORMANCE_SQL})
  UNION ALL
  SELECT 'shipping_analysis', sum(net_revenue) FROM ({mart_plans.SHIPPING_ANALYSIS_SQL})
  UNION ALL
  SELECT 'part_pricing_analysis', sum(total_net_revenue) FROM ({mart_plans.PART_PRICING_ANALYSIS_SQL})
)
SELECT t.mart, t.net_revenue,
       CASE WHEN t.mart IN ('order_summary', 'revenue_by_region', 'customer_lifetime_value', 'shipping_analysis')
            THEN abs(t.net_revenue - r.net_revenue) <= 1e-9 * abs(r.net_revenue) END AS agrees
FROM totals t, (SELECT net_revenue FROM totals WHERE mart = 'order_summary') r
"""

SUPPLIER_OFFER_COVERAGE_SQL = """
SELECT l.suppkey AS supplier_id, count(*) AS lines,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tpch_partsupp ps
                                      WHERE ps.partkey = l.partkey AND ps.suppkey = l.suppkey)) AS lines_with_offer,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tpch_partsupp ps
                                           WHERE ps.partkey = l.partkey AND ps.suppkey = l.suppkey)) AS DOUBLE)
           / count(*) AS coverage
FROM tpch_lineitem l
GROUP BY l.suppkey
"""
