"""A stored relation catalog that harvests are applied to, with a log of what each one changed.

Every run writes one new version: the whole catalog after the run, and beside each
relation the changes that the run logged for it. Catalog and log are thus committed by the
same write. A version that a crash left unfinished is ignored, and the next run applies its
harvests again. One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.plans.catalog import harvest_documents, latest_harvest_id
from lakeline.session import new_job_dir
from lakeline.sources.tables import read_table

_COLUMNS = "relation string, kind string, columns array<struct<name:string,position:int,type:string>>, row_count bigint"
CATALOG_SCHEMA = f"{_COLUMNS}, first_seen bigint, last_seen bigint, deleted boolean"
_VERSION_SCHEMA = f"{CATALOG_SCHEMA}, changes array<struct<harvest_id:bigint,change:string>>"


def finished_versions(spark: SparkSession, store: str) -> list[str]:
    """Folders of the finished versions, oldest first."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().toString() for mark in found or [])


def last_applied(spark: SparkSession, store: str) -> int | None:
    """The newest harvest that the store holds, None for an empty store."""
    versions = finished_versions(spark, store)
    return int(versions[-1].rsplit("/", 1)[1].split("-")[0]) if versions else None


def stored_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The relations after the last applied harvest."""
    versions = finished_versions(spark, store)
    rows = spark.read.schema(_VERSION_SCHEMA).parquet(versions[-1]) if versions else spark.createDataFrame([], _VERSION_SCHEMA)
    return rows.drop("changes")


def catalog_changes(spark: SparkSession, store: str) -> DataFrame:
    """The log: one row (harvest_id, relation, change) per harvest and relation that it changed."""
    versions = finished_versions(spark, store)
    rows = spark.read.schema(_VERSION_SCHEMA).parquet(*versions) if versions else spark.createDataFrame([], _VERSION_SCHEMA)
    return rows.select("relation", F.explode("changes").alias("c")).select("c.harvest_id", "relation", "c.change")


def apply_harvests(harvests: DataFrame, store: str) -> None:
    """Apply the harvests that are newer than the last applied one, in order.

    Found relations are inserted or updated, live ones that a harvest misses are marked deleted.
    All waiting harvests are applied in one pass; catalog and log are the same as if
    each had been applied on its own. Older harvests change nothing.
    """
    spark = harvests.sparkSession
    done = last_applied(spark, store)
    waiting = harvest_documents(harvests if done is None else harvests.filter(F.col("harvest_id") > done))
    last = latest_harvest_id(waiting)
    if last is None:
        return
    # One row per harvest, with its neighbours in time.
    ids = waiting.select("harvest_id").union(spark.range(1).select(F.lit(done).cast("bigint"))).dropna().distinct()
    in_time = Window.orderBy("harvest_id")
    ids = ids.select("harvest_id", F.lag("harvest_id").over(in_time).alias("previous"),
                     F.lead("harvest_id").over(in_time).alias("following"))

    attributes = ["relation", "kind", "columns", "row_count"]
    found = waiting.select(*attributes, "harvest_id", F.col("harvest_id").alias("first_seen"), F.lit(False).alias("stored"))
    known = stored_catalog(spark, store).select(*attributes, F.col("last_seen").alias("harvest_id"), "first_seen",
                                                F.lit(True).alias("stored"))
    # A relation has at most one row per harvest, so these windows stay small.
    of_relation = Window.partitionBy("relation").orderBy("harvest_id")
    seen = (found.unionByName(known).join(ids, "harvest_id", "left")
            .withColumn("definition", F.struct("kind", F.array_sort("columns").alias("columns")))
            .withColumn("before", F.lag(F.struct("harvest_id", "definition")).over(of_relation))
            .withColumn("next_seen", F.lead("harvest_id").over(of_relation)))
    arrival = (F.when(F.col("stored"), F.lit(None).cast("string"))
               .when(F.col("before").isNull(), "added")
               .when(F.col("before.harvest_id") != F.col("previous"), "restored")
               .when(~F.col("before.definition").eqNullSafe(F.col("definition")), "updated"))
    gone = F.col("following").isNotNull() & ~F.col("following").eqNullSafe(F.col("next_seen"))
    changes = F.filter(F.array(F.struct("harvest_id", arrival.alias("change")),
                               F.struct(F.col("following").alias("harvest_id"), F.when(gone, "deleted").alias("change"))),
                       lambda c: c["change"].isNotNull())
    after = seen.withColumn("changes", changes).groupBy("relation").agg(
        F.max_by(F.struct("kind", "columns", "row_count"), "harvest_id").alias("d"), F.min("first_seen").alias("first_seen"),
        F.max("harvest_id").alias("last_seen"), F.flatten(F.collect_list("changes")).alias("changes"))
    (after.select("relation", "d.*", "first_seen", "last_seen", (F.col("last_seen") < last).alias("deleted"), "changes")
     .write.parquet(f"{store}/{last:019d}-{uuid.uuid4().hex}"))


def catalog_sync_incremental(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply all waiting harvests to the catalog in ``store`` (a new one by default) and return its log."""
    store = store or new_job_dir(spark, "relation_catalog")
    apply_harvests(read_table(spark, root, "catalog_harvest"), store)
    return catalog_changes(spark, store)


CATALOG_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (harvest_id, relation) harvest_id, relation,
                  {'kind': kind, 'columns': list_sort(columns)} AS definition
           FROM catalog_harvest),
every AS (SELECT * FROM (SELECT DISTINCT relation FROM d) CROSS JOIN (SELECT DISTINCT harvest_id FROM d)),
here AS (SELECT e.harvest_id, e.relation, d.relation IS NOT NULL AS found, d.definition
         FROM every e LEFT JOIN d ON d.harvest_id = e.harvest_id AND d.relation = e.relation),
steps AS (
  SELECT *, lag(found) OVER w AS was_found, lag(definition) OVER w AS old_definition,
         coalesce(bool_or(found) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS known
  FROM here WINDOW w AS (PARTITION BY relation ORDER BY harvest_id)
)
SELECT harvest_id, relation,
       CASE WHEN NOT found THEN 'deleted' WHEN NOT known THEN 'added' WHEN NOT was_found THEN 'restored'
            ELSE 'updated' END AS change
FROM steps
WHERE CASE WHEN found THEN NOT known OR NOT was_found OR definition IS DISTINCT FROM old_definition ELSE was_found END
"""
