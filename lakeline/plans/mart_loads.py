"""The six marts kept up to date by daily loads, without building them anew.

A load is what arrived since the last one: the orders of a day with their lines. Each mart keeps
partial aggregates (sums, extremes, sets of ids) that a load's own aggregates are added to, so a load reads its own
rows, the keys that they touch in the stored sets, and the stored aggregates.

Everything that a load makes lies in a new folder, and one row a mart in the log names it. Writing these rows is the
commit: a load without them never happened, and is done again. The published tables follow the log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.measures import day_diff, net_price, safe_divide, taxed_price, zero_if_null
from lakeline.operators.id_sets import id_words, new_words, set_sizes
from lakeline.operators.joins import geography, join_geography
from lakeline.operators.ordered import join_null_safe
from lakeline.plans.descriptions import MODEL_DESCRIPTIONS, column_description
from lakeline.plans.marts import MART_MODELS
from lakeline.plans.publish import ensure_namespace, publish_table, remove_own_folder
from lakeline.plans.staging import load_staging
from lakeline.session import new_job_dir
from lakeline.sources.tables import path_exists

DAILY_LOADS = 7
LOADED_NAMESPACE = "loaded_marts"

LOG_SCHEMA = "load_date date, mart string, inserted_rows bigint, updated_rows bigint, row_count bigint, folder string, loaded_at timestamp"

_ORDER = ["order_date", "order_status", "order_priority", "customer_id", "total_price", "copies"]
_LINE = ["line_number", "part_id", "supplier_id", "quantity", "extended_price", "discount", "tax", "return_flag", "ship_mode",
         "ship_date", "commit_date", "receipt_date"]

KEYS = {
    "order_summary": ["order_id", "order_date", "order_status", "order_priority", "customer_name", "market_segment", "customer_nation",
                      "customer_region", "total_price"],
    "revenue_by_region": ["region_name", "nation_name"],
    "customer_lifetime_value": ["customer_id", "customer_name", "market_segment", "customer_nation", "customer_region", "account_balance"],
    "supplier_performance": ["supplier_id", "supplier_name", "supplier_nation", "supplier_region"],
    "shipping_analysis": ["ship_mode", "customer_region", "customer_nation"],
    "part_pricing_analysis": ["part_type", "brand", "manufacturer", "container"],
}


def _sum(value: Column | str, times: Column | None = None) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value if times is None else value * times)


def _known(value: Column | str, times: Column) -> Column:
    """How many joined rows have a value: the weight of its mean."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(value.isNotNull(), times).otherwise(0))


def _where(predicate: Column, times: Column) -> Column:
    return F.sum(F.when(F.coalesce(predicate, F.lit(False)), times).otherwise(0))


@dataclass
class Load:
    """One load: its joined order and line rows, and what the store holds from earlier ones."""

    spark: SparkSession
    staging: dict[str, DataFrame]
    rows: DataFrame  # lines full-joined to orders; ``copies`` counts the order's rows, ``line`` is null without a line
    folder: str
    earlier: list[str]  # folders of the loads before

    @cached_property
    def geography(self) -> DataFrame:
        return geography(self.staging["stg_nations"], self.staging["stg_regions"])

    @cached_property
    def customers(self) -> DataFrame:
        columns = ["customer_id", "customer_name", "market_segment", "nation_id", "account_balance"]
        return join_geography(self.staging["stg_customers"].select(columns), self.geography, nation_alias="customer_nation",
                              region_alias="customer_region").drop("nation_id")

    @cached_property
    def orders(self) -> DataFrame:
        """Per order, the sums over its joined rows; ``lines`` is 0 for an order without any."""
        times = F.col("copies")
        net = net_price("extended_price", "discount")
        sums = self.rows.filter("copies is not null").groupBy("order_id", *_ORDER).agg(
            _sum(F.when(F.col("line").isNotNull(), times).otherwise(0)).alias("lines"), _known("line_number", times).alias("line_numbers"),
            _sum("quantity", times).alias("quantity"), _sum("extended_price", times).alias("gross"), _sum(net, times).alias("net"),
            _sum(taxed_price("extended_price", "discount", "tax"), times).alias("taxed"))
        return self.keep(sums, "orders")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store rows with the load and read them back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def kept_before(self, name: str, schema: DataFrame) -> DataFrame | None:
        """The rows that all earlier loads stored under a name."""
        return self.spark.read.schema(schema.schema).parquet(*[f"{folder}/{name}" for folder in self.earlier]) if self.earlier else None

    def new_members(self, members: DataFrame, keys: list[str], id_col: str, name: str) -> DataFrame:
        """Per ``keys``, how many ids this load adds to the set ``name``: ``keys`` and ``name``."""
        words = id_words(members, keys, id_col)
        return set_sizes(self.keep(new_words(words, self.kept_before(name, words), keys), name), keys, name)


def _orders(load: Load) -> DataFrame:
    joined = load.orders.filter("lines > 0").join(load.customers, "customer_id")
    return joined.groupBy(*KEYS["order_summary"]).agg(*[_sum(c).alias(c) for c in ("line_numbers", "quantity", "gross", "net", "taxed")])


def _regions(load: Load) -> DataFrame:
    buyers = load.orders.filter("lines > 0").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), _sum("net").alias("net"), _sum("total_price", F.col("lines")).alias("value"), _known("total_price", F.col("lines")).alias("valued"))
    located = buyers.join(load.customers.withColumnsRenamed({"customer_region": "region_name", "customer_nation": "nation_name"}), "customer_id")
    keys = KEYS["revenue_by_region"]
    sums = located.groupBy(*keys).agg(*[_sum(c).alias(c) for c in ("orders", "net", "value", "valued")])
    return join_null_safe(sums, load.new_members(located, keys, "customer_id", "region_customers"), keys, "left")


def _customers(load: Load) -> DataFrame:
    weight = F.when(F.col("lines") > 0, F.col("lines")).otherwise(F.col("copies"))
    sums = load.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"), _sum("net").alias("net"),
        _sum("quantity").alias("quantity"), _sum("total_price", weight).alias("value"), _known("total_price", weight).alias("valued"), _sum("line_numbers").alias("line_numbers"))
    bought = load.rows.filter("copies is not null and line is not null")
    for id_col, name in (("part_id", "customer_parts"), ("supplier_id", "customer_suppliers")):
        sums = sums.join(load.new_members(bought, ["customer_id"], id_col, name), "customer_id", "left")
    # Customers are complete from the start; later loads touch those who order.
    return load.customers.join(sums, "customer_id", "inner" if load.earlier else "left")


def _suppliers(load: Load) -> DataFrame:
    offers = load.staging["stg_part_suppliers"].select("supplier_id", "part_id", "supply_cost", "available_quantity")
    sold = load.rows.filter("line is not null").select("supplier_id", "part_id", "order_id", "quantity", "extended_price",
                                                       net_price("extended_price", "discount").alias("net")).join(offers, ["supplier_id", "part_id"])
    one = F.lit(1)
    sums = sold.groupBy("supplier_id").agg(
        F.count_distinct("order_id").alias("orders"), _sum("quantity").alias("quantity"), _sum("extended_price").alias("gross"), _known("extended_price", one).alias("priced"),
        _sum("net").alias("net"), F.min("supply_cost").alias("min_cost"), _sum("supply_cost").alias("cost"), _known("supply_cost", one).alias("costed"),
        _sum("available_quantity").alias("stock"))
    suppliers = join_geography(load.staging["stg_suppliers"].select("supplier_id", "supplier_name", "nation_id"), load.geography,
                               nation_alias="supplier_nation", region_alias="supplier_region").drop("nation_id")
    return suppliers.join(sums, "supplier_id")


def _shipping(load: Load) -> DataFrame:
    times = F.col("copies")
    days = {"delivery": day_diff("ship_date", "receipt_date"), "receipt": day_diff("commit_date", "receipt_date"), "shipping": day_diff("order_date", "ship_date")}
    sums = load.rows.filter("copies is not null and line is not null").groupBy("customer_id", "ship_mode").agg(
        _sum(times).alias("shipments"), _sum("quantity", times).alias("quantity"), _sum(net_price("extended_price", "discount"), times).alias("net"),
        *[_sum(d, times).alias(name) for name, d in days.items()], *[_known(d, times).alias(f"{name}_known") for name, d in days.items()],
        _where(F.col("receipt_date") > F.col("commit_date"), times).alias("late"), _where(F.col("return_flag") == "R", times).alias("returned"))
    names = [c for c in sums.columns if c not in ("customer_id", "ship_mode")]
    return sums.join(load.customers, "customer_id").groupBy(*KEYS["shipping_analysis"]).agg(*[_sum(c).alias(c) for c in names])


def _parts(load: Load) -> DataFrame:
    keys, offer = KEYS["part_pricing_analysis"], ["part_id", "supplier_id"]
    sales = load.keep(load.rows.filter("line is not null").groupBy(*offer).agg(
        F.count(F.lit(1)).alias("lines"), _sum("quantity").alias("quantity"), _sum(net_price("extended_price", "discount")).alias("net"),
        _sum("discount").alias("discounts"), F.count("discount").alias("discounted")), "offer_sales")
    parts = load.staging["stg_parts"].select("part_id", *keys, "retail_price")
    offers = load.staging["stg_part_suppliers"].select(*offer, "supply_cost", "available_quantity")
    joined = parts.join(offers, "part_id").join(sales, offer, "inner" if load.earlier else "left")
    # An offer weighs as much as it has lines, and 1 as long as it has none.
    before = load.kept_before("offer_sales", sales)
    if before is None:
        joined = joined.withColumn("weight", F.coalesce("lines", F.lit(1)))
    else:
        sold = before.join(sales.select(*offer), offer, "left_semi").groupBy(*offer).agg(F.sum("lines").alias("sold"))
        sold_before = F.coalesce("sold", F.lit(0))
        joined = joined.join(sold, offer, "left").withColumn("weight", sold_before + F.col("lines") - F.greatest(sold_before, F.lit(1)))
    weight = F.col("weight")
    values = {"retail": F.col("retail_price"), "cost": F.col("supply_cost"), "margin": F.col("retail_price") - F.col("supply_cost")}
    sums = joined.groupBy(*keys).agg(
        F.min("retail_price").alias("min_retail"), F.max("retail_price").alias("max_retail"), *[_sum(v, weight).alias(name) for name, v in values.items()],
        *[_known(v, weight).alias(f"{name}_known") for name, v in values.items()], _sum(F.col("available_quantity").cast("long"), weight).alias("stock"),
        *[_sum(c).alias(c) for c in ("quantity", "net", "discounts", "discounted")])
    for id_col, name in (("part_id", "category_parts"), ("supplier_id", "category_suppliers")):
        # Offers are complete from the start, so later loads add no part or supplier.
        sums = sums.withColumn(name, F.lit(0).cast("long")) if load.earlier else join_null_safe(sums, load.new_members(joined, keys, id_col, name), keys, "left")
    return sums


PARTIALS = {"order_summary": _orders, "revenue_by_region": _regions, "customer_lifetime_value": _customers, "supplier_performance": _suppliers,
            "shipping_analysis": _shipping, "part_pricing_analysis": _parts}


def _mean(name: str, weight: str) -> Column:
    return safe_divide(F.col(name), F.col(weight))


def _count(name: str) -> Column:
    return zero_if_null(F.col(name)).cast("bigint")


def _amount(name: str) -> Column:
    return zero_if_null(F.col(name)).cast("double")


# The columns of every mart behind its keys, over its stored aggregates.
MEASURES = {
    "order_summary": lambda: {
        "line_item_count": _count("line_numbers"), "total_quantity": F.col("quantity"), "gross_revenue": F.col("gross"), "net_revenue": F.col("net"),
        "total_with_tax": F.col("taxed")},
    "revenue_by_region": lambda: {
        "customer_count": _count("region_customers"), "order_count": _count("orders"), "net_revenue": F.col("net"), "avg_order_value": _mean("value", "valued")},
    "customer_lifetime_value": lambda: {
        "total_orders": _count("orders"), "first_order_date": F.col("min_date"), "last_order_date": F.col("max_date"), "lifetime_net_revenue": F.col("net"),
        "lifetime_quantity": F.col("quantity"), "avg_order_value": _mean("value", "valued"), "revenue_per_order": _mean("net", "orders"),
        "total_line_items": _count("line_numbers"), "distinct_parts_ordered": _count("customer_parts"), "distinct_suppliers_used": _count("customer_suppliers")},
    "supplier_performance": lambda: {
        "orders_fulfilled": _count("orders"), "total_quantity_supplied": F.col("quantity"), "total_revenue": F.col("gross"), "net_revenue": F.col("net"),
        "avg_item_price": _mean("gross", "priced"), "min_supply_cost": F.col("min_cost"), "avg_supply_cost": _mean("cost", "costed"),
        "total_available_quantity": F.col("stock").cast("bigint")},
    "shipping_analysis": lambda: {
        "shipment_count": _count("shipments"), "total_quantity_shipped": F.col("quantity"), "net_revenue": F.col("net"), "avg_delivery_days": _mean("delivery", "delivery_known"),
        "avg_receipt_vs_commit_days": _mean("receipt", "receipt_known"), "avg_days_to_ship": _mean("shipping", "shipping_known"), "late_deliveries": _count("late"),
        "late_delivery_rate": F.col("late").cast("double") / F.col("shipments"), "returned_items": _count("returned"),
        "return_rate": F.col("returned").cast("double") / F.col("shipments")},
    "part_pricing_analysis": lambda: {
        "part_count": _count("category_parts"), "avg_retail_price": _mean("retail", "retail_known"), "min_retail_price": F.col("min_retail"),
        "max_retail_price": F.col("max_retail"), "supplier_count": _count("category_suppliers"), "avg_supply_cost": _mean("cost", "cost_known"),
        "avg_margin": _mean("margin", "margin_known"), "total_available_inventory": F.col("stock").cast("bigint"), "total_quantity_sold": _amount("quantity"),
        "total_net_revenue": _amount("net"), "avg_discount_applied": zero_if_null(_mean("discounts", "discounted")).cast("double")},
}


def finished(stored: DataFrame, mart: str) -> DataFrame:
    """The mart that the stored aggregates stand for."""
    return stored.select(*KEYS[mart], *[value.alias(name) for name, value in MEASURES[mart]().items()])


def add_partials(stored: DataFrame | None, added: DataFrame, keys: list[str]) -> DataFrame:
    """Stored aggregates with those of a load added, and ``change``: 'inserted' or 'updated' by it, or null.

    Columns named min_ and max_ keep their extreme; all others are sums.
    """
    added = added.withColumn("change", F.lit("inserted"))
    if stored is None:
        return added
    merge = {"min": F.min, "max": F.max}
    both = stored.withColumn("change", F.lit("stored")).unionByName(added)
    changes = F.count_if(F.col("change") == "stored"), F.count_if(F.col("change") == "inserted")
    return (both.groupBy(*keys).agg(*[merge.get(c[:3], F.sum)(c).cast(added.schema[c].dataType).alias(c) for c in added.columns if c not in (*keys, "change")],
                                    F.when(changes[1] == 0, F.lit(None)).when(changes[0] == 0, "inserted").otherwise("updated").alias("change")))


def applied_loads(spark: SparkSession, store: str) -> DataFrame:
    """The log of a store: one row per load and mart."""
    path = f"{store}/log"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def waiting_loads(orders: DataFrame, last: dt.date | None, first: bool, daily: int = DAILY_LOADS) -> list[tuple[str, dt.date | None]]:
    """Name and date of the loads to apply, in order.

    A new store gets the latest ``daily`` days as a load each, after one with all that is older. Later, each day
    after the ``last`` applied one is a load.
    """
    days = orders.select("order_date").filter("order_date is not null").distinct().orderBy(F.desc("order_date"))
    if first:
        found = [r[0] for r in days.limit(daily + 1).collect()]
        return [("first", found[daily] if len(found) > daily else None), *((str(d), d) for d in reversed(found[:daily]))]
    return [(str(r[0]), r[0]) for r in reversed((days if last is None else days.filter(F.col("order_date") > F.lit(last))).collect())]


def join_arrivals(staging: dict[str, DataFrame], loads: list[tuple[str, dt.date | None]]) -> DataFrame:
    """The joined order and line rows of the waiting loads, with the name of their load (``arrival``).

    Copies of an order are counted instead of joined. Lines without an order belong to a store's first load.
    """
    first = loads[0][0] == "first"
    orders = staging["stg_orders"].filter(F.lit(first) | (F.col("order_date") >= F.lit(loads[0][1])))
    orders = orders.groupBy("order_id", *[c for c in _ORDER if c != "copies"]).agg(F.count(F.lit(1)).alias("copies"))
    lines = staging["stg_line_items"].select("order_id", *_LINE, F.lit(True).alias("line"))
    daily = [name for name, _ in loads if name != "first"]
    day = F.col("order_date").cast("string")
    return orders.join(lines, "order_id", "full" if first else "left").withColumn("arrival", F.when(day.isin(daily), day).otherwise("first"))


def _build(load: Load, mart: str, stored: DataFrame | None) -> tuple[DataFrame, int, int]:
    """The mart's stored rows with the load added, and how many of them it inserted and updated."""
    added = PARTIALS[mart](load)
    if mart == "order_summary":  # an order arrives with its lines, so its row never changes
        rows = load.keep(finished(added, mart), mart)
        return rows, rows.count(), 0
    rows = load.keep(add_partials(stored, added, KEYS[mart]), mart)
    changes = dict(rows.groupBy("change").count().collect())
    return rows, changes.get("inserted", 0), changes.get("updated", 0)


def _publish(spark: SparkSession, store: str, namespace: str, mart: str, stored: DataFrame, folders: dict[str, str], keep_seconds: float) -> None:
    """Make table ``namespace.mart`` show what is ``stored``; that of the orders shows the loads in ``folders``."""
    name = f"{namespace}.{mart}"
    if mart != "order_summary":
        publish_table(finished(stored, mart), name, description=MODEL_DESCRIPTIONS[mart], comments=column_description, keep_seconds=keep_seconds)
        return
    # Rows are only added: every load is a partition, and adding it is one step of the catalog.
    parts = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, store).hex}"
    if not spark.catalog.tableExists(parts):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema)
        spark.sql(f"CREATE TABLE {parts} ({columns}, arrival string) USING parquet PARTITIONED BY (arrival)")
    for arrival, folder in folders.items():
        spark.sql(f"ALTER TABLE {parts} ADD IF NOT EXISTS PARTITION (arrival = '{arrival}') LOCATION '{folder}/{mart}'")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(c for c in spark.table(parts).columns if c != 'arrival')} FROM {parts}")


def apply_loads(spark: SparkSession, root: str, store: str, namespace: str = LOADED_NAMESPACE, daily: int = DAILY_LOADS,
                keep_seconds: float = 60.0, parallelism: int = 6) -> DataFrame:
    """Apply the loads under ``root`` that ``store`` does not hold yet, one after the other; returns the store's log.

    After each load the marts in ``namespace`` hold what a full build over all rows so far would give. Each switches to its new rows
    at once. A run that stops halfway is continued by the next one; without new days nothing changes. One run may write to a
    store at a time. Orders are expected in the order of their dates, with their lines.
    """
    ensure_namespace(spark, namespace)
    staging = load_staging(spark, root)
    log = applied_loads(spark, store)
    done = log.select("load_date", "loaded_at", "folder").distinct().orderBy("loaded_at").collect()
    folders = {r.folder.rpartition("/")[2].rpartition("_")[0]: r.folder for r in done}
    counts = dict(log.groupBy("mart").agg(F.sum("inserted_rows")).collect())
    loads = waiting_loads(staging["stg_orders"], max((r.load_date for r in done if r.load_date), default=None), first=not done, daily=daily)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        def publish(added: dict[str, str]) -> None:
            list(pool.map(lambda mart: _publish(spark, store, namespace, mart, stored[mart], added, keep_seconds), MART_MODELS))

        stored = {mart: spark.read.parquet(f"{done[-1].folder}/{mart}") for mart in MART_MODELS} if done else {}
        if done:  # the run before may have stopped between its last commit and the tables
            publish(folders)
        if not loads:
            return log
        arrived, own = f"{store}/arrivals/{uuid.uuid4().hex}", None
        try:
            join_arrivals(staging, loads).write.partitionBy("arrival").parquet(arrived)
            rows = spark.read.parquet(arrived)
            for name, load_date in loads:
                folder = f"{store}/loads/{name}_{uuid.uuid4().hex}"
                try:
                    load = Load(spark, staging, rows.filter(F.col("arrival").cast("string") == name).drop("arrival"), folder, list(folders.values()))
                    load.orders, load.customers  # made once, before the marts that share them are built side by side
                    built = dict(zip(MART_MODELS, pool.map(lambda mart: _build(load, mart, stored.get(mart)), MART_MODELS), strict=True))
                except Exception:
                    remove_own_folder(spark, folder)
                    raise
                counts = {mart: counts.get(mart, 0) + inserted for mart, (_, inserted, _) in built.items()}  # no load removes rows
                now = dt.datetime.now(dt.timezone.utc)
                entries = [(load_date, mart, inserted, updated, counts[mart], folder, now) for mart, (_, inserted, updated) in built.items()]
                spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")
                folders[name], stored = folder, {mart: rows for mart, (rows, _, _) in built.items()}
                publish({name: folder})
                if own:  # what only the next load needed, as far as this run wrote it
                    for part in ("orders", *(m for m in MART_MODELS if m != "order_summary")):
                        remove_own_folder(spark, f"{own}/{part}")
                own = folder
        finally:
            remove_own_folder(spark, arrived)
    return applied_loads(spark, store)


def warehouse_incremental_load(spark: SparkSession, root: str, namespace: str = LOADED_NAMESPACE, store: str | None = None) -> DataFrame:
    """Load the warehouse day by day into a store (a new one by default): per load and mart, the rows it inserted, updated and left."""
    log = apply_loads(spark, root, store or new_job_dir(spark, "mart_loads"), namespace)
    return log.select("load_date", "mart", "inserted_rows", "updated_rows", "row_count")
