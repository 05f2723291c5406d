"""Order-dependent operators that stay parallel when one key holds most rows.

A window partitioned by a key sends every row of that key to one task. The
operators here range-partition by (key, order) instead, so the ordered rows of
a hot key are cut into consecutive chunks handled by different tasks. Each
chunk is summarised on its own, and the small per-chunk summaries (at most one
per chunk and key) are combined in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.session import ensure_checkpoint_dir

CHUNK = "_chunk"


def _chunks(df: DataFrame, num_chunks: int | None) -> int:
    if num_chunks:
        return num_chunks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_chunked(df: DataFrame, keys: list[str], order: list[str], num_chunks: int | None = None) -> DataFrame:
    """Add a ``_chunk`` id: rows range-partitioned by (keys, order).

    Within a key, every row of chunk ``i`` precedes every row of chunk ``i + 1``.
    The range bounds come from a sample, so two evaluations of the same input
    could cut chunks differently; the chunked rows are therefore written once
    with a reliable checkpoint (to the session's checkpoint folder), and every
    later use reads the same assignment, also after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    chunked = (df.repartitionByRange(_chunks(df, num_chunks), *[F.col(c) for c in keys + order])
               .withColumn(CHUNK, F.spark_partition_id()))
    return chunked.checkpoint(eager=True)


def longest_runs(df: DataFrame, keys: list[str], order: list[str], flag: Column,
                 num_chunks: int | None = None) -> DataFrame:
    """Per key: ``rows``, the longest run of consecutive rows where ``flag`` is
    true (``longest_run``), and the run that ends at the last row (``current_run``).

    ``flag`` NULL counts as false. Rows are ordered by ``order`` within a key;
    the order must be total (ties would make runs ambiguous).
    """
    chunked = range_chunked(df.withColumn("_flag", F.coalesce(flag, F.lit(False))), keys, order, num_chunks)
    part = keys + [CHUNK]
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # breaks = number of unflagged rows so far; consecutive flagged rows share it.
    marked = chunked.withColumn("_breaks", F.sum(F.when(F.col("_flag"), 0).otherwise(1)).over(w))
    runs = (marked.filter("_flag").groupBy(*part, "_breaks").agg(F.count(F.lit(1)).alias("_len")))
    per_run = runs.groupBy(*part).agg(
        F.max("_len").alias("longest"),
        F.max(F.when(F.col("_breaks") == 0, F.col("_len"))).alias("prefix"),
        F.max_by("_len", "_breaks").alias("last_len"),
        F.max("_breaks").alias("last_breaks"))
    per_chunk = marked.groupBy(*part).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("_breaks").alias("breaks"),
        F.min(F.struct(*[F.col(c) for c in order])).alias("start"))
    seg = join_null_safe(per_chunk, per_run, part, "left").select(
        *keys, "start", "n",
        F.coalesce("longest", F.lit(0)).alias("longest"),
        F.coalesce("prefix", F.lit(0)).alias("prefix"),
        # the run touching the end of the chunk: only if no unflagged row follows it
        F.when(F.col("last_breaks") == F.col("breaks"), F.col("last_len")).otherwise(F.lit(0)).alias("suffix"),
        (F.col("breaks") == 0).alias("all_flag"))
    folded = seg.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.array_sort(F.collect_list(F.struct("start", "n", "longest", "prefix", "suffix", "all_flag")))
        .alias("segs"))
    init = F.struct(F.lit(0).cast("bigint").alias("best"), F.lit(0).cast("bigint").alias("tail"))

    def merge(acc: Column, s: Column) -> Column:
        joined = acc["tail"] + s["prefix"]
        return F.struct(
            F.greatest(acc["best"], s["longest"].cast("bigint"), joined).alias("best"),
            F.when(s["all_flag"], acc["tail"] + s["n"]).otherwise(s["suffix"].cast("bigint")).alias("tail"))

    result = F.aggregate("segs", init, merge)
    return folded.select(*keys, F.col("rows"), result["best"].alias("longest_run"),
                         result["tail"].alias("current_run"))


def kth_smallest(df: DataFrame, keys: list[str], value: str, k: DataFrame, k_col: str = "k",
                 num_chunks: int | None = None) -> DataFrame:
    """Exact k-th smallest ``value`` per key (1-based), for keys listed in ``k``.

    ``k`` holds one row per key with the rank wanted in ``k_col``. Rows are
    range-partitioned by (keys, value); each chunk counts its rows, the chunk
    offsets are summed per key, and only the chunk that holds rank ``k`` is
    ranked row by row. NULL values are ignored. Returns keys and ``value``.
    """
    rows = df.select(*keys, value).filter(F.col(value).isNotNull())
    chunked = range_chunked(rows, keys, [value], num_chunks)
    counts = chunked.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = join_null_safe(counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))),
                             k.select(*keys, F.col(k_col).alias("_k")), keys) \
        .filter((F.col("_k") > F.col("_offset")) & (F.col("_k") <= F.col("_offset") + F.col("_n")))
    target = join_null_safe(chunked, offsets.select(*keys, CHUNK, "_offset", "_k"), keys + [CHUNK])
    rank = Window.partitionBy(*keys, CHUNK).orderBy(value)
    return (target.withColumn("_rank", F.col("_offset") + F.row_number().over(rank))
            .filter(F.col("_rank") == F.col("_k"))
            .select(*keys, value))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; the keys appear once."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: Column, out: str,
                  inclusive: bool = True, num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: per key, the number of rows up to this one (in ``order``)
    where ``flag`` is true; ``inclusive=False`` leaves the row itself out.

    Exact across chunks: each chunk counts locally and adds the totals of the
    key's earlier chunks.
    """
    chunked = range_chunked(df.withColumn("__f", F.coalesce(flag, F.lit(False)).cast("long")), keys, order,
                            num_chunks)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn("__local", F.sum("__f").over(w))
    totals = local.groupBy(*keys, CHUNK).agg(F.sum("__f").alias("__tot"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(earlier), F.lit(0))).drop("__tot")
    joined = join_null_safe(local, offsets, keys + [CHUNK])
    value = F.col("__off") + F.col("__local") - (F.lit(0) if inclusive else F.col("__f"))
    return joined.withColumn(out, value).drop("__f", "__local", "__off", CHUNK)


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                   num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the same key in ``order``
    (NULL for the first row of a key). Exact across chunks."""
    chunked = range_chunked(df, keys, order, num_chunks)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c) for c in order])
    local = (chunked.withColumn("__prev", F.lag(value).over(w))
             .withColumn("__first", F.row_number().over(w) == 1))
    last = local.groupBy(*keys, CHUNK).agg(F.max_by(F.col(value), _order_struct(order)).alias("__last"))
    before = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = last.withColumn("__carry", F.lag("__last").over(before)).drop("__last")
    joined = join_null_safe(local, carry, keys + [CHUNK])
    return (joined.withColumn(out, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev")))
            .drop("__prev", "__first", "__carry", CHUNK))


def next_match(df: DataFrame, keys: list[str], order: list[str], is_target: Column, payload: Column,
               out: str, num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: ``payload`` of the first later row of the same key (in
    ``order``) where ``is_target`` is true, or NULL. Exact across chunks."""
    chunked = range_chunked(df.withColumn("__t", F.coalesce(is_target, F.lit(False)))
                            .withColumn("__p", F.when(F.col("__t"), payload)), keys, order, num_chunks)
    reverse = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).desc() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("__next", F.last("__p", ignorenulls=True).over(reverse))
    first = (local.filter("__t").groupBy(*keys, CHUNK)
             .agg(F.min_by(F.col("__p"), _order_struct(order)).alias("__first_t")))
    chunks = local.select(*keys, CHUNK).distinct()
    later = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = (join_null_safe(chunks, first, keys + [CHUNK], "left")
             .withColumn("__carry", F.last("__first_t", ignorenulls=True).over(later))
             .drop("__first_t"))
    joined = join_null_safe(local, carry, keys + [CHUNK])
    return (joined.withColumn(out, F.coalesce(F.col("__next"), F.col("__carry")))
            .drop("__t", "__p", "__next", "__carry", CHUNK))
