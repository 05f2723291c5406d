"""Build-graph lineage: edges, closure, build levels, impact and critical paths.

The build manifest declares each node's parents. Graph jobs iterate frontier
by frontier: every step is an equi-join of the newest frontier with the edge
table, and each frontier is written with a reliable checkpoint so the plan of
the next step stays short. The number of steps is the depth of the graph, and
an anti-join against pairs already found keeps cycles finite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.plans import runs as _runs_sql
from lakeline.plans.publish import publish_table
from lakeline.plans.runs import coverage, latest_shards
from lakeline.session import ensure_checkpoint_dir
from lakeline.sources.tables import read_table


def declared_parents(nodes: DataFrame) -> DataFrame:
    """(unique_id, parent, occurrences): every distinct parent reference of every node."""
    return (nodes.select("unique_id", F.explode("parents").alias("parent"))
            .groupBy("unique_id", "parent").agg(F.count(F.lit(1)).alias("occurrences")))


def edges_of(nodes: DataFrame) -> DataFrame:
    """Distinct edges (upstream_id, downstream_id, upstream_relation, downstream_relation)
    whose parent is a declared node."""
    refs = declared_parents(nodes).select(F.col("parent").alias("upstream_id"),
                                          F.col("unique_id").alias("downstream_id"))
    ups = nodes.select(F.col("unique_id").alias("upstream_id"), F.col("relation").alias("upstream_relation"))
    downs = nodes.select(F.col("unique_id").alias("downstream_id"),
                         F.col("relation").alias("downstream_relation"))
    return (refs.join(ups, "upstream_id", "inner").join(downs, "downstream_id", "inner")
            .select("upstream_id", "downstream_id", "upstream_relation", "downstream_relation"))


def orphan_parents(nodes: DataFrame) -> DataFrame:
    """Parent references that name no declared node, with how often each appears."""
    ids = nodes.select(F.col("unique_id").alias("parent"))
    return (declared_parents(nodes).join(ids, "parent", "left_anti")
            .select("unique_id", F.col("parent").alias("missing_parent"), "occurrences"))


def _frozen(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def closure(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Every (ancestor_id, descendant_id) pair reachable by one or more edges,
    with the shortest depth. Breadth-first: a pair first found at step ``d``
    has depth ``d``; pairs already found are not expanded again."""
    step = edges.select(F.col("upstream_id").alias("a"), F.col("downstream_id").alias("b")).distinct()
    frontier = _frozen(step.withColumn("depth", F.lit(1)))
    found = [frontier]
    depth = 1
    while max_steps is None or depth < max_steps:
        known = reduce(DataFrame.unionByName, [f.select("a", "b") for f in found])
        nxt = (frontier.select("a", F.col("b").alias("mid"))
               .join(step.select(F.col("a").alias("mid"), "b"), "mid", "inner")
               .select("a", "b").distinct()
               .join(known, ["a", "b"], "left_anti")
               .withColumn("depth", F.lit(depth + 1)))
        nxt = _frozen(nxt)
        if nxt.isEmpty():
            break
        found.append(nxt)
        frontier = nxt
        depth += 1
    return reduce(DataFrame.unionByName, found).select(
        F.col("a").alias("ancestor_id"), F.col("b").alias("descendant_id"), F.col("depth").cast("int"))


def build_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(unique_id, resource_type, level): 0 without declared parents, else one
    more than the greatest parent level. Nodes on or below a cycle stay NULL."""
    e = edges.select(F.col("upstream_id").alias("p"), F.col("downstream_id").alias("c")).distinct()
    e = _frozen(e)
    parents = e.groupBy("c").agg(F.count(F.lit(1)).alias("n_parents"))
    ids = nodes.select("unique_id")
    known = [_frozen(ids.join(e.select(F.col("c").alias("unique_id")), "unique_id", "left_anti")
                     .withColumn("level", F.lit(0)))]
    level = 0
    while True:
        done = reduce(DataFrame.unionByName, known)
        ready = (e.join(done.select(F.col("unique_id").alias("p"), "level"), "p", "inner")
                 .groupBy("c").agg(F.count(F.lit(1)).alias("n_known"), F.max("level").alias("top"))
                 .join(parents, "c", "inner")
                 .filter((F.col("n_known") == F.col("n_parents")) & (F.col("top") == F.lit(level)))
                 .select(F.col("c").alias("unique_id"), F.lit(level + 1).alias("level")))
        ready = _frozen(ready)
        if ready.isEmpty():
            break
        known.append(ready)
        level += 1
    levels = reduce(DataFrame.unionByName, known)
    return (nodes.select("unique_id", "resource_type").join(levels, "unique_id", "left")
            .select("unique_id", "resource_type", F.col("level").cast("int")))


def downstream_counts(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per node: descendants, descendants materialized as tables, and the deepest reach."""
    kinds = nodes.select(F.col("unique_id").alias("descendant_id"), "materialized")
    reach = (pairs.join(kinds, "descendant_id", "left")
             .groupBy(F.col("ancestor_id").alias("unique_id"))
             .agg(F.count_distinct("descendant_id").alias("descendants"),
                  F.count_distinct(F.when(F.col("materialized") == "table", F.col("descendant_id")))
                  .alias("descendant_tables"),
                  F.max("depth").alias("max_depth")))
    return (nodes.select("unique_id").join(reach, "unique_id", "left")
            .select("unique_id",
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
                    F.coalesce("descendant_tables", F.lit(0)).cast("bigint").alias("descendant_tables"),
                    F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth")))


def critical_paths(shards: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per run: the heaviest chain of dependent model execution times, and total work.

    Weights are the run's execution times of its declared models (NULL and
    not run count 0). The longest path is found level by level; only
    (run, node) pairs with a positive best chain are carried, so nodes that
    no weighted model reaches cost nothing.
    """
    edges = edges_of(nodes)
    levels = build_levels(nodes, edges).filter(F.col("level").isNotNull())
    weights = (coverage(shards, nodes)
               .select("dag_id", "run_id", "unique_id",
                       F.coalesce("execution_time", F.lit(0.0)).alias("w")))
    runs = shards.select("dag_id", "run_id").distinct()
    totals = weights.groupBy("dag_id", "run_id").agg(F.sum("w").alias("total_seconds"))
    positive = weights.filter(F.col("w") > 0).join(levels.select("unique_id", "level"), "unique_id", "inner")
    positive = _frozen(positive)
    step = _frozen(edges.select(F.col("upstream_id").alias("p"), F.col("downstream_id").alias("unique_id"))
                   .join(levels.select("unique_id", "level"), "unique_id", "inner"))
    top = levels.agg(F.max("level")).first()[0]
    best: list[DataFrame] = []
    for level in range(0, (top or 0) + 1):
        own = positive.filter(F.col("level") == level).select("dag_id", "run_id", "unique_id", "w")
        inherited = F.lit(0.0)
        if best:
            done = reduce(DataFrame.unionByName, best)
            carried = (step.filter(F.col("level") == level)
                       .join(done.select("dag_id", "run_id", F.col("unique_id").alias("p"), "best"), "p", "inner")
                       .groupBy("dag_id", "run_id", "unique_id").agg(F.max("best").alias("inherited")))
            own = own.join(carried, ["dag_id", "run_id", "unique_id"], "full")
            inherited = F.coalesce(F.col("inherited"), F.lit(0.0))
        current = own.select("dag_id", "run_id", "unique_id",
                             (F.coalesce(F.col("w"), F.lit(0.0)) + inherited).alias("best"))
        best.append(_frozen(current))
    chains = (reduce(DataFrame.unionByName, best).groupBy("dag_id", "run_id")
              .agg(F.max("best").alias("critical_seconds")) if best else None)
    out = runs.join(totals, ["dag_id", "run_id"], "left")
    if chains is not None:
        out = out.join(chains, ["dag_id", "run_id"], "left")
    else:
        out = out.withColumn("critical_seconds", F.lit(None).cast("double"))
    return out.select("dag_id", "run_id",
                      F.coalesce("critical_seconds", F.lit(0.0)).alias("critical_seconds"),
                      F.coalesce("total_seconds", F.lit(0.0)).alias("total_seconds"))


# Jobs over the stored tables -------------------------------------------------

def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifest_nodes")


def lineage_edges(spark: SparkSession, root: str, namespace: str = "lineage") -> DataFrame:
    """Table-level lineage edges, written as ``<namespace>.lineage_edges``."""
    return publish_table(edges_of(_nodes(spark, root)), f"{namespace}.lineage_edges")


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """All ancestor and descendant pairs with their shortest distance."""
    return closure(edges_of(_nodes(spark, root)))


def model_build_levels(spark: SparkSession, root: str) -> DataFrame:
    """Build wave of every node."""
    nodes = _nodes(spark, root)
    return build_levels(nodes, edges_of(nodes))


def lineage_downstream_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many nodes and tables depend on each node, and how far."""
    nodes = _nodes(spark, root)
    return downstream_counts(nodes, closure(edges_of(nodes)))


def lineage_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """Longest chain of dependent model execution times per run, beside total work."""
    shards = latest_shards(read_table(spark, root, "task_attempts"))
    return critical_paths(shards, _nodes(spark, root))


def manifest_orphan_parents(spark: SparkSession, root: str) -> DataFrame:
    """Parent references in the manifest that point to no declared node."""
    return orphan_parents(_nodes(spark, root))


# DuckDB definitions over manifest_nodes (and task_attempts) ----------------------

_EDGES_SQL = """
SELECT DISTINCT p.parent AS upstream_id, n.unique_id AS downstream_id, u.relation AS upstream_relation,
       n.relation AS downstream_relation
FROM (SELECT unique_id, relation, unnest(parents) AS parent FROM manifest_nodes) p
JOIN manifest_nodes n ON n.unique_id = p.unique_id
JOIN manifest_nodes u ON u.unique_id = p.parent
"""

LINEAGE_EDGES_SQL = _EDGES_SQL

MANIFEST_ORPHAN_PARENTS_SQL = """
SELECT unique_id, parent AS missing_parent, count(*) AS occurrences
FROM (SELECT unique_id, unnest(parents) AS parent FROM manifest_nodes) p
WHERE parent NOT IN (SELECT unique_id FROM manifest_nodes)
GROUP BY unique_id, parent
"""

LINEAGE_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (SELECT upstream_id AS a, downstream_id AS b FROM ({_EDGES_SQL})),
c(a, b, depth) AS (
  SELECT a, b, 1 FROM e
  UNION ALL
  SELECT c.a, e.b, c.depth + 1 FROM c JOIN e ON e.a = c.b
  WHERE c.depth < (SELECT count(*) FROM manifest_nodes)
)
SELECT a AS ancestor_id, b AS descendant_id, CAST(min(depth) AS INTEGER) AS depth FROM c GROUP BY a, b
"""

MODEL_BUILD_LEVELS_SQL = f"""
WITH RECURSIVE e AS (SELECT upstream_id AS a, downstream_id AS b FROM ({_EDGES_SQL})),
roots AS (SELECT unique_id FROM manifest_nodes WHERE unique_id NOT IN (SELECT b FROM e)),
p(n, lvl) AS (
  SELECT unique_id, 0 FROM roots
  UNION ALL
  SELECT e.b, p.lvl + 1 FROM p JOIN e ON e.a = p.n
)
SELECT m.unique_id, m.resource_type, CAST(max(p.lvl) AS INTEGER) AS level
FROM manifest_nodes m LEFT JOIN p ON p.n = m.unique_id
GROUP BY m.unique_id, m.resource_type
"""

LINEAGE_DOWNSTREAM_COUNTS_SQL = f"""
WITH c AS ({LINEAGE_CLOSURE_SQL})
SELECT m.unique_id, count(DISTINCT c.descendant_id) AS descendants,
       count(DISTINCT CASE WHEN d.materialized = 'table' THEN c.descendant_id END) AS descendant_tables,
       CAST(coalesce(max(c.depth), 0) AS INTEGER) AS max_depth
FROM manifest_nodes m
LEFT JOIN c ON c.ancestor_id = m.unique_id
LEFT JOIN manifest_nodes d ON d.unique_id = c.descendant_id
GROUP BY m.unique_id
"""

LINEAGE_CRITICAL_PATH_SQL = f"""
WITH RECURSIVE cov AS ({_runs_sql.RUN_COVERAGE_SQL}),
runs AS (SELECT DISTINCT dag_id, run_id FROM cov),
w AS (SELECT dag_id, run_id, unique_id, coalesce(execution_time, 0.0) AS w FROM cov),
nw AS (
  SELECT r.dag_id, r.run_id, m.unique_id, coalesce(w.w, 0.0) AS w
  FROM runs r CROSS JOIN manifest_nodes m
  LEFT JOIN w ON w.dag_id = r.dag_id AND w.run_id = r.run_id AND w.unique_id = m.unique_id
),
e AS (SELECT upstream_id AS a, downstream_id AS b FROM ({_EDGES_SQL})),
paths(dag_id, run_id, n, total) AS (
  SELECT dag_id, run_id, unique_id, w FROM nw
  UNION ALL
  SELECT p.dag_id, p.run_id, e.b, p.total + nw.w
  FROM paths p JOIN e ON e.a = p.n
  JOIN nw ON nw.dag_id = p.dag_id AND nw.run_id = p.run_id AND nw.unique_id = e.b
)
SELECT r.dag_id, r.run_id, coalesce(max(p.total), 0.0) AS critical_seconds,
       coalesce((SELECT sum(w) FROM w WHERE w.dag_id = r.dag_id AND w.run_id = r.run_id), 0.0) AS total_seconds
FROM runs r LEFT JOIN paths p ON p.dag_id = r.dag_id AND p.run_id = r.run_id
GROUP BY r.dag_id, r.run_id
"""
