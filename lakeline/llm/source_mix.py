"""Mixing document sources to target weights by systematic sampling.

Every document of a source is expected the same number of times. The expected copies
are summed up within the source, in order of document size, one random offset is added,
and a document is emitted once for each integer that its step of the sum crosses. Long and
short documents are thus taken evenly. Of a few random offsets, each source gets the one
whose words come closest to its target, which matters for sources of few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import free_name, stored
from lakeline.llm.words import WORD_PATTERN
from lakeline.operators.ordered import join_null_safe, running_count
from lakeline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 17
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words wanted of each source: ``source``, ``source_size``, ``target``.

    Sources, ordered by name with null last, take the weights in turn and share the total size. None
    gets more than ``most_copies`` times its own size; what is left over goes to the others by weight.
    The table has one row per source, so its windows are small.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    n = F.row_number().over(by_name) - 1
    shares = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), n % len(weights)))
              .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("level", F.col("most") / F.col("weight")))
    # Words per unit of weight if the sources up to here are full; the largest of these values holds.
    filled = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (shares.withColumn("unit", (F.sum("source_size").over(everything) - filled) / left)
            .withColumn("unit", F.max("unit").over(everything))
            .select("source", "source_size", F.least("most", F.col("weight") * F.col("unit")).alias("target")))


def copies_to_take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = SEED,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", key: Column | None = None) -> DataFrame:
    """How often the mix takes each document: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``key``, if given.

    A size is the number of words; null texts have none. Reruns with the same seed agree. A null source is a
    source of its own. Repeated rows count as separate documents. Ranks within a source are counted in ranges, so a
    source may hold most rows.
    """
    sizes = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        *([] if key is None else [key.alias("key")])), "document_sizes")
    ranked = running_count(sizes.withColumn("tie", F.xxhash64(F.lit(seed), "id")), ["source"],
                           ["size", "tie", "id", *([] if key is None else ["key"])], F.lit(True), "rank")
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def copies(offset: Column) -> Column:
        crossed = F.floor(F.col("rank") * each + offset) - F.floor((F.col("rank") - 1) * each + offset)
        return F.least(crossed, F.lit(most_copies)).cast("long")

    offsets = [F.pmod(F.xxhash64(F.lit(seed + k), "source"), F.lit(1 << 20)) / float(1 << 20) for k in range(OFFSETS)]
    planned = join_null_safe(ranked, source_targets(sizes, weights, most_copies), ["source"])
    best = planned.groupBy("source", "target").agg(*[F.sum(copies(o) * F.col("size")).alias(f"taken{k}") for k, o in enumerate(offsets)]).select(
        "source", F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("off"), o.alias("offset"))
                                        for k, o in enumerate(offsets)]))["offset"].alias("offset"))
    return (join_null_safe(planned, best, ["source"])
            .select("id", "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies"), *([] if key is None else ["key"])))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = SEED,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; rows that it leaves out are gone.

    Ids may repeat or be missing: rows are told apart by a hash of all their values. Equal rows are taken as often as
    all of them together should be.
    """
    copy, key, rows = (free_name(docs, name) for name in ("copy", "row_key", "row_copies"))
    row_hash = F.xxhash64(*docs.columns)
    taken = (copies_to_take(docs, weights, most_copies, seed, id_col, text_col, source_col, row_hash)
             .groupBy("id", "key").agg(F.sum("copies").alias(copy), F.count(F.lit(1)).alias(rows)).filter(F.col(copy) > 0))
    taken = stored(taken.select(F.col("id").alias(id_col), F.col("key").alias(key), copy, rows), "copies_to_take")
    columns = docs.columns
    found = join_null_safe(docs.withColumn(key, row_hash), taken, [id_col, key])
    if not taken.filter(F.col(rows) > 1).isEmpty():  # equal rows share their copies
        nth = F.row_number().over(Window.partitionBy(id_col, key).orderBy(F.lit(0)))
        share = F.floor(F.col(copy) / F.col(rows)) + F.when(nth <= F.col(copy) % F.col(rows), 1).otherwise(0)
        found = found.withColumn(copy, share).filter(F.col(copy) > 0)
    return found.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copy))).select(columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    return copies_to_take(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
