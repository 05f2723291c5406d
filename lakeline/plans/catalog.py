"""Relation catalog: harvested columns, soft-delete sync, documentation, drift.

A harvest is a snapshot of every relation document (relation, kind, columns,
row_count) the warehouse reports at one time. The jobs keep a catalog of all
relations ever seen, overlay descriptions and tags from the build manifest,
track column definitions across harvests and compare the manifest with the
latest harvest. Per-relation "latest" values use ``max_by`` aggregates; order
across harvests uses the range-chunked ordered operators, so a relation with
an unusually long history is still spread over many tasks.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.operators.ordered import join_null_safe
from lakeline.plans import lineage as _lineage_sql
from lakeline.plans.lineage import edges_of
from lakeline.plans.publish import publish_table
from lakeline.sources.tables import read_table

DOC_KEY = ["harvest_id", "relation"]


def harvest_documents(harvest: DataFrame) -> DataFrame:
    """Harvested documents with identical repeats collapsed to one."""
    return harvest.dropDuplicates(DOC_KEY)


def catalog_columns_of(docs: DataFrame, include_tables: bool = True, include_views: bool = True) -> DataFrame:
    """One row per column of each document: harvest_id, relation, kind, column_name, position, data_type.

    Documents of other kinds than table and view are always included.
    """
    left_out = [k for k, keep in (("table", include_tables), ("view", include_views)) if not keep]
    return (docs.filter(F.coalesce(~F.col("kind").isin(*left_out), F.lit(True)) if left_out else F.lit(True))
            .select("harvest_id", "relation", "kind", F.explode("columns").alias("c"))
            .select("harvest_id", "relation", "kind", F.col("c.name").alias("column_name"),
                    F.col("c.position").alias("position"), F.col("c.type").alias("data_type")))


def latest_harvest_id(docs: DataFrame) -> int | None:
    """The greatest harvest id (a single value)."""
    return docs.agg(F.max("harvest_id")).first()[0]


def sync_catalog(docs: DataFrame, latest: int | None = None, mark_deleted: bool = True) -> DataFrame:
    """The catalog after applying every harvest in order, in one aggregation.

    Per relation: kind, columns and row_count of its newest document,
    first_seen and last_seen harvest ids, and deleted when the latest harvest
    does not contain it (kept, not dropped).
    """
    latest = latest_harvest_id(docs) if latest is None else latest
    synced = docs.groupBy("relation").agg(
        F.max_by(F.struct("kind", "columns", "row_count"), "harvest_id").alias("_d"),
        F.min("harvest_id").alias("first_seen"),
        F.max("harvest_id").alias("last_seen"))
    deleted = (F.col("last_seen") < F.lit(latest)) if mark_deleted else F.lit(False)
    return synced.select("relation", "_d.kind", "_d.columns", "_d.row_count", "first_seen", "last_seen",
                         deleted.alias("deleted"))


def sync_step(previous: DataFrame | None, harvest: DataFrame, harvest_id: int,
              mark_deleted: bool = True) -> DataFrame:
    """Apply one harvest to a stored catalog (the incremental form of :func:`sync_catalog`).

    Relations in the harvest are upserted and undeleted; relations missing
    from it keep their last attributes and are marked deleted. Applying a
    harvest that is already applied changes nothing.
    """
    current = harvest_documents(harvest).select(
        "relation", F.col("kind").alias("new_kind"), F.col("columns").alias("new_columns"),
        F.col("row_count").alias("new_row_count"), F.lit(harvest_id).cast("bigint").alias("seen"))
    if previous is None:
        return current.select("relation", F.col("new_kind").alias("kind"), F.col("new_columns").alias("columns"),
                              F.col("new_row_count").alias("row_count"), F.col("seen").alias("first_seen"),
                              F.col("seen").alias("last_seen"), F.lit(False).alias("deleted"))
    joined = previous.join(current, "relation", "full")
    found = F.col("seen").isNotNull()
    newer = found & (F.col("seen") >= F.coalesce(F.col("last_seen"), F.lit(-1)))
    keep_deleted = F.col("deleted") if not mark_deleted else (F.col("last_seen") < F.lit(harvest_id))
    return joined.select(
        "relation",
        F.when(newer, F.col("new_kind")).otherwise(F.col("kind")).alias("kind"),
        F.when(newer, F.col("new_columns")).otherwise(F.col("columns")).alias("columns"),
        F.when(newer, F.col("new_row_count")).otherwise(F.col("row_count")).alias("row_count"),
        F.least(F.col("first_seen"), F.col("seen")).alias("first_seen"),
        F.greatest(F.col("last_seen"), F.col("seen")).alias("last_seen"),
        F.when(found, F.lit(False)).otherwise(F.coalesce(keep_deleted, F.lit(False))).alias("deleted"))


def apply_docs(synced: DataFrame, nodes: DataFrame, update_descriptions: bool = True,
               include_tags: bool = True, current: DataFrame | None = None) -> DataFrame:
    """Relation rows (position 0) and column rows of the synced catalog with
    manifest descriptions and tags overlaid.

    ``current`` is the documented catalog already stored (same columns as the
    result), if any. With ``update_descriptions`` a manifest description
    replaces the stored one; without it, manifest descriptions only fill rows
    that have none. Stored columns are matched by name, and stored tags are kept
    beside the manifest's.
    """
    node = (nodes.groupBy("relation")
            .agg(F.min_by(F.struct("unique_id", "description", "tags", "columns"), "unique_id").alias("_n"))
            .select("relation", F.col("_n.description").alias("node_description"),
                    F.col("_n.tags").alias("node_tags"), F.col("_n.columns").alias("node_columns")))
    node_cols = (node.select("relation", F.posexplode("node_columns").alias("pos", "c"))
                 .groupBy("relation", F.col("c.name").alias("column_name"))
                 .agg(F.min_by("c.description", "pos").alias("column_description")))
    rel_rows = synced.select("relation", F.lit(0).alias("position"), F.lit(None).cast("string").alias("column_name"),
                             F.lit(None).cast("string").alias("data_type"), "deleted")
    col_rows = (synced.select("relation", "deleted", F.explode("columns").alias("c"))
                .select("relation", F.col("c.position").alias("position"), F.col("c.name").alias("column_name"),
                        F.col("c.type").alias("data_type"), "deleted"))
    tags = F.array_sort(F.array_distinct(F.col("node_tags"))) if include_tags else F.array()
    rel = (rel_rows.join(node.select("relation", "node_description", "node_tags"), "relation", "left")
           .select("relation", "position", "column_name", "data_type",
                   F.col("node_description").alias("description"),
                   F.coalesce(tags, F.array().cast("array<string>")).alias("tags"), "deleted"))
    cols = (col_rows.join(node_cols, ["relation", "column_name"], "left")
            .select("relation", "position", "column_name", "data_type",
                    F.col("column_description").alias("description"),
                    F.array().cast("array<string>").alias("tags"), "deleted"))
    out = rel.unionByName(cols)
    if current is None:
        return out
    stored = current.select("relation", "column_name", F.col("description").alias("_stored"), F.col("tags").alias("_tags"))
    merged = join_null_safe(out, stored, ["relation", "column_name"], "left")
    all_tags = F.array_sort(F.array_union("tags", F.coalesce("_tags", F.array().cast("array<string>"))))
    chosen = (F.coalesce(F.col("description"), F.col("_stored")) if update_descriptions
              else F.coalesce(F.col("_stored"), F.col("description")))
    return merged.withColumns({"description": chosen, "tags": all_tags}).select(*out.columns)


def _documented(description: Column) -> Column:
    """A description that is not NULL and not only white space."""
    return F.coalesce(description.rlike(r"\S"), F.lit(False))


def refresh_report(synced: DataFrame, docs: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per relation of the synced catalog with its documentation and lineage counts."""
    rel = docs.filter(F.col("column_name").isNull() & (F.col("position") == 0)) \
        .select("relation", "description", "tags")
    cols = docs.filter(F.col("column_name").isNotNull() | (F.col("position") != 0)).groupBy("relation").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(_documented(F.col("description"))).alias("documented_columns"))
    ups = edges.groupBy(F.col("downstream_relation").alias("relation")).agg(
        F.count_distinct("upstream_relation").alias("upstream_relations"))
    return (synced.select("relation", "kind", "deleted")
            .join(rel, "relation", "left").join(cols, "relation", "left").join(ups, "relation", "left")
            .select("relation", "kind", "deleted", "description", "tags",
                    F.coalesce("column_count", F.lit(0)).cast("bigint").alias("column_count"),
                    F.coalesce("documented_columns", F.lit(0)).cast("bigint").alias("documented_columns"),
                    F.coalesce("upstream_relations", F.lit(0)).cast("bigint").alias("upstream_relations")))


def schema_drift(docs: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between consecutive documents of each relation.

    A relation has at most one (deduplicated) document per harvest, so the
    ordering window per relation holds at most one row per harvest, however
    large the catalog grows.
    """
    by_relation = Window.partitionBy("relation").orderBy("harvest_id")
    ordered = (docs.select("relation", "harvest_id")
               .withColumn("from_harvest", F.lag("harvest_id").over(by_relation))
               .filter(F.col("from_harvest").isNotNull()))
    cols = docs.select("relation", "harvest_id", F.explode("columns").alias("c")) \
        .select("relation", "harvest_id", F.col("c.name").alias("column_name"), F.col("c.type").alias("type"))
    new = ordered.select("relation", F.col("harvest_id").alias("to_harvest"), "from_harvest").join(
        cols.select("relation", F.col("harvest_id").alias("to_harvest"), "column_name",
                    F.col("type").alias("new_type")), ["relation", "to_harvest"], "inner")
    old = ordered.select("relation", F.col("harvest_id").alias("to_harvest"), "from_harvest").join(
        cols.select("relation", F.col("harvest_id").alias("from_harvest"), "column_name",
                    F.col("type").alias("old_type")), ["relation", "from_harvest"], "inner")
    both = new.join(old, ["relation", "to_harvest", "from_harvest", "column_name"], "full")
    change = (F.when(F.col("old_type").isNull() & F.col("new_type").isNotNull(), F.lit("added"))
              .when(F.col("new_type").isNull() & F.col("old_type").isNotNull(), F.lit("removed"))
              .when(~F.col("old_type").eqNullSafe(F.col("new_type")), F.lit("type_changed")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("relation", "from_harvest", "to_harvest", "column_name", "change", "old_type", "new_type"))


def row_count_trend(docs: DataFrame, drop_ratio: float = 0.5) -> DataFrame:
    """Row-count changes of tables between consecutive harvests of each relation.

    One row per table document after the relation's first: previous and new
    row count, the change, and ``shrunk`` when the new count is below
    ``drop_ratio`` times the previous one (a likely partial load). Views and
    NULL counts are left out.
    """
    tables = docs.filter((F.col("kind") == "table") & F.col("row_count").isNotNull()) \
        .select("relation", "harvest_id", "row_count")
    by_relation = Window.partitionBy("relation").orderBy("harvest_id")
    prev = tables.withColumn("_before", F.lag(F.struct("harvest_id", "row_count")).over(by_relation))
    return (prev.filter(F.col("_before").isNotNull())
            .select("relation", F.col("_before.harvest_id").alias("from_harvest"),
                    F.col("harvest_id").alias("to_harvest"), F.col("_before.row_count").alias("previous_rows"),
                    F.col("row_count").alias("rows"), (F.col("row_count") - F.col("_before.row_count")).alias("change"),
                    (F.col("row_count") < F.lit(drop_ratio) * F.col("_before.row_count")).alias("shrunk")))


def doc_coverage(report: DataFrame) -> DataFrame:
    """Documentation coverage per warehouse schema over live relations."""
    live = report.filter(~F.col("deleted"))
    schema = F.split(F.col("relation"), r"\.", 3).getItem(1)
    agg = live.groupBy(schema.alias("schema")).agg(
        F.count(F.lit(1)).alias("relations"),
        F.count_if(_documented(F.col("description"))).alias("documented_relations"),
        F.sum("column_count").alias("columns"),
        F.sum("documented_columns").alias("documented_columns"))
    return agg.select("schema", "relations", "documented_relations", F.col("columns").cast("bigint"),
                      F.col("documented_columns").cast("bigint"),
                      (F.col("documented_columns") / F.nullif(F.col("columns"), F.lit(0))).alias("column_coverage"))


def manifest_reconcile(docs: DataFrame, nodes: DataFrame, latest: int | None = None) -> DataFrame:
    """Declared nodes against the latest harvest: missing, undeclared and kind mismatches."""
    latest = latest_harvest_id(docs) if latest is None else latest
    found = (docs.filter(F.col("harvest_id") == F.lit(latest))
             .groupBy("relation").agg(F.collect_set("kind").alias("kinds")))
    declared = nodes.groupBy("relation").agg(F.min("unique_id").alias("unique_id"))
    missing = declared.join(found, "relation", "left_anti").select(
        "relation", F.lit("missing_in_warehouse").alias("issue"), "unique_id")
    undeclared = found.join(declared, "relation", "left_anti").select(
        "relation", F.lit("undeclared").alias("issue"), F.lit(None).cast("string").alias("unique_id"))
    mismatch = (nodes.filter(F.col("resource_type") == "model").join(found, "relation", "inner")
                .filter(~F.array_contains("kinds", F.col("materialized")))
                .groupBy("relation").agg(F.min("unique_id").alias("unique_id"))
                .select("relation", F.lit("kind_mismatch").alias("issue"), "unique_id"))
    return missing.unionByName(undeclared).unionByName(mismatch)


# Jobs over the stored tables -------------------------------------------------

def _docs(spark: SparkSession, root: str) -> DataFrame:
    return harvest_documents(read_table(spark, root, "catalog_harvest"))


def catalog_columns(spark: SparkSession, root: str, include_tables: bool = True,
                    include_views: bool = True) -> DataFrame:
    """One row per harvested column of every relation document."""
    return catalog_columns_of(_docs(spark, root), include_tables, include_views)


def catalog_sync(spark: SparkSession, root: str, namespace: str = "catalog") -> DataFrame:
    """Relation catalog after all harvests, written as ``<namespace>.relations``."""
    return publish_table(sync_catalog(_docs(spark, root)), f"{namespace}.relations")


def catalog_apply_docs(spark: SparkSession, root: str) -> DataFrame:
    """Synced catalog with manifest descriptions and tags overlaid."""
    return apply_docs(sync_catalog(_docs(spark, root)), read_table(spark, root, "manifest_nodes"))


def catalog_ingestion_refresh(spark: SparkSession, root: str, namespace: str = "catalog") -> DataFrame:
    """Scheduled refresh: column catalog, synced relations, docs and lineage; report each relation.

    Writes ``columns``, ``relations``, ``documented`` and ``lineage_edges``
    tables in ``namespace``. A failure while applying documentation only
    warns: the relations are reported without descriptions.
    """
    docs = _docs(spark, root)
    nodes = read_table(spark, root, "manifest_nodes")
    publish_table(catalog_columns_of(docs), f"{namespace}.columns")
    synced = publish_table(sync_catalog(docs), f"{namespace}.relations")
    try:
        documented = publish_table(apply_docs(synced, nodes), f"{namespace}.documented")
    except Exception as exc:
        warnings.warn(f"documentation import failed: {exc}", RuntimeWarning)
        documented = apply_docs(synced, nodes.limit(0))
    edges = publish_table(edges_of(nodes), f"{namespace}.lineage_edges")
    return refresh_report(synced, documented, edges)


def catalog_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed or retyped between consecutive harvests of each relation."""
    return schema_drift(_docs(spark, root))


def catalog_doc_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Documentation coverage per warehouse schema."""
    docs = _docs(spark, root)
    nodes = read_table(spark, root, "manifest_nodes")
    synced = sync_catalog(docs)
    return doc_coverage(refresh_report(synced, apply_docs(synced, nodes), edges_of(nodes)))


def relation_row_count_trend(spark: SparkSession, root: str) -> DataFrame:
    """Row-count changes of tables between consecutive harvests, flagging sharp drops."""
    return row_count_trend(_docs(spark, root))


def catalog_manifest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Declared build nodes against the latest harvest."""
    return manifest_reconcile(_docs(spark, root), read_table(spark, root, "manifest_nodes"))


# DuckDB definitions over catalog_harvest and manifest_nodes ---------------------

_DOCS_SQL = "SELECT DISTINCT ON (harvest_id, relation) * FROM catalog_harvest"

CATALOG_COLUMNS_SQL = f"""
SELECT harvest_id, relation, kind, c.name AS column_name, c.position AS position, c.type AS data_type
FROM (SELECT harvest_id, relation, kind, unnest(columns) AS c FROM ({_DOCS_SQL}))
"""

CATALOG_SYNC_SQL = f"""
WITH d AS ({_DOCS_SQL}),
s AS (
  SELECT relation, arg_max({{'kind': kind, 'columns': columns, 'row_count': row_count}}, harvest_id) AS x,
         min(harvest_id) AS first_seen, max(harvest_id) AS last_seen
  FROM d GROUP BY relation
)
SELECT relation, x.kind AS kind, x.columns AS columns, x.row_count AS row_count, first_seen, last_seen,
       last_seen < (SELECT max(harvest_id) FROM d) AS deleted
FROM s
"""

CATALOG_APPLY_DOCS_SQL = f"""
WITH s AS ({CATALOG_SYNC_SQL}),
node AS (
  SELECT relation, arg_min({{'description': description, 'tags': tags, 'columns': columns}}, unique_id) AS n
  FROM manifest_nodes GROUP BY relation
),
nc AS (
  SELECT relation, c.name AS column_name, arg_min({{'d': c.description}}, pos).d AS description
  FROM (SELECT relation, unnest(n.columns) AS c, generate_subscripts(n.columns, 1) AS pos FROM node)
  GROUP BY relation, c.name
),
rel AS (
  SELECT s.relation, 0 AS position, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS data_type,
         node.n.description AS description, coalesce(list_sort(list_distinct(node.n.tags)), []) AS tags,
         s.deleted
  FROM s LEFT JOIN node ON node.relation = s.relation
),
cols AS (
  SELECT x.relation, x.c.position AS position, x.c.name AS column_name, x.c.type AS data_type,
         nc.description, CAST([] AS VARCHAR[]) AS tags, x.deleted
  FROM (SELECT relation, deleted, unnest(columns) AS c FROM s) x
  LEFT JOIN nc ON nc.relation = x.relation AND nc.column_name = x.c.name
)
SELECT * FROM rel UNION ALL SELECT * FROM cols
"""

_DOCUMENTED_SQL = "coalesce(regexp_matches(description, '\\S'), false)"

CATALOG_INGESTION_REFRESH_SQL = f"""
WITH s AS ({CATALOG_SYNC_SQL}),
a AS ({CATALOG_APPLY_DOCS_SQL}),
e AS ({_lineage_sql.LINEAGE_EDGES_SQL}),
r AS (SELECT relation, description, tags FROM a WHERE column_name IS NULL AND position = 0),
c AS (
  SELECT relation, count(*) AS n, count(*) FILTER (WHERE {_DOCUMENTED_SQL}) AS dn
  FROM a WHERE NOT (column_name IS NULL AND position = 0) GROUP BY relation
),
u AS (SELECT downstream_relation AS relation, count(DISTINCT upstream_relation) AS n FROM e GROUP BY 1)
SELECT s.relation, s.kind, s.deleted, r.description, r.tags, coalesce(c.n, 0) AS column_count,
       coalesce(c.dn, 0) AS documented_columns, coalesce(u.n, 0) AS upstream_relations
FROM s LEFT JOIN r ON r.relation = s.relation LEFT JOIN c ON c.relation = s.relation
LEFT JOIN u ON u.relation = s.relation
"""

CATALOG_DOC_COVERAGE_SQL = f"""
WITH r AS ({CATALOG_INGESTION_REFRESH_SQL})
SELECT split_part(relation, '.', 2) AS schema, count(*) AS relations,
       count(*) FILTER (WHERE {_DOCUMENTED_SQL}) AS documented_relations,
       CAST(sum(column_count) AS BIGINT) AS columns, CAST(sum(documented_columns) AS BIGINT) AS documented_columns,
       CAST(sum(documented_columns) AS DOUBLE) / nullif(sum(column_count), 0) AS column_coverage
FROM r WHERE NOT deleted
GROUP BY 1
"""

CATALOG_SCHEMA_DRIFT_SQL = f"""
WITH d AS ({_DOCS_SQL}),
o AS (
  SELECT relation, harvest_id AS to_harvest,
         lag(harvest_id) OVER (PARTITION BY relation ORDER BY harvest_id) AS from_harvest
  FROM d
),
p AS (SELECT * FROM o WHERE from_harvest IS NOT NULL),
c AS (SELECT relation, harvest_id, x.name AS column_name, x.type AS type
      FROM (SELECT relation, harvest_id, unnest(columns) AS x FROM d)),
n AS (SELECT p.relation, p.from_harvest, p.to_harvest, c.column_name, c.type AS new_type
      FROM p JOIN c ON c.relation = p.relation AND c.harvest_id = p.to_harvest),
ol AS (SELECT p.relation, p.from_harvest, p.to_harvest, c.column_name, c.type AS old_type
       FROM p JOIN c ON c.relation = p.relation AND c.harvest_id = p.from_harvest),
b AS (
  SELECT coalesce(n.relation, ol.relation) AS relation, coalesce(n.from_harvest, ol.from_harvest) AS from_harvest,
         coalesce(n.to_harvest, ol.to_harvest) AS to_harvest, coalesce(n.column_name, ol.column_name) AS column_name,
         ol.old_type, n.new_type
  FROM n FULL JOIN ol ON n.relation = ol.relation AND n.to_harvest = ol.to_harvest
                     AND n.column_name = ol.column_name
)
SELECT relation, from_harvest, to_harvest, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'type_changed' END
           AS change,
       old_type, new_type
FROM b WHERE old_type IS NULL OR new_type IS NULL OR old_type <> new_type
"""

CATALOG_MANIFEST_RECONCILE_SQL = f"""
WITH d AS ({_DOCS_SQL}),
l AS (SELECT relation, kind FROM d WHERE harvest_id = (SELECT max(harvest_id) FROM d)),
decl AS (SELECT relation, min(unique_id) AS unique_id FROM manifest_nodes GROUP BY relation)
SELECT relation, 'missing_in_warehouse' AS issue, unique_id FROM decl
WHERE relation NOT IN (SELECT relation FROM l)
UNION ALL
SELECT relation, 'undeclared', CAST(NULL AS VARCHAR) FROM l WHERE relation NOT IN (SELECT relation FROM decl)
UNION ALL
SELECT m.relation, 'kind_mismatch', min(m.unique_id) FROM manifest_nodes m JOIN l ON l.relation = m.relation
WHERE m.resource_type = 'model' AND m.materialized <> l.kind
GROUP BY m.relation
"""

RELATION_ROW_COUNT_TREND_SQL = f"""
WITH d AS ({_DOCS_SQL}),
t AS (SELECT relation, harvest_id, row_count,
             lag(harvest_id) OVER (PARTITION BY relation ORDER BY harvest_id) AS from_harvest,
             lag(row_count) OVER (PARTITION BY relation ORDER BY harvest_id) AS previous_rows
      FROM d WHERE kind = 'table' AND row_count IS NOT NULL)
SELECT relation, from_harvest, harvest_id AS to_harvest, previous_rows, row_count AS rows,
       row_count - previous_rows AS change, row_count < 0.5 * previous_rows AS shrunk
FROM t WHERE from_harvest IS NOT NULL
"""
