"""Hot keys: one key with most of the rows is still spread over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeline.operators.ordered import CHUNK, range_chunked, running_count


def _skewed(spark):
    # made-up rows: key "hot" holds 60 % of them, the rest spread over 40 cold keys
    return spark.range(0, 5000).select(
        F.when(F.col("id") % 5 < 3, F.lit("hot")).otherwise(F.concat(F.lit("cold-"), (F.col("id") % 40).cast("string")))
        .alias("k"), F.col("id").alias("t"))


def test_hot_key_spans_many_chunks(spark):
    chunked = range_chunked(_skewed(spark), ["k"], ["t"], num_chunks=16)
    per_key = {r["k"]: r["chunks"] for r in chunked.groupBy("k").agg(F.count_distinct(CHUNK).alias("chunks")).collect()}
    assert per_key["hot"] >= 8
    biggest = chunked.groupBy(CHUNK).count().agg(F.max("count")).first()[0]
    assert biggest <= 5000 * 0.2


def test_running_count_is_exact_across_chunks(spark):
    df = _skewed(spark)
    got = running_count(df, ["k"], ["t"], F.col("t") % 2 == 0, "evens", num_chunks=16)
    hot = sorted((r["t"], r["evens"]) for r in got.filter(F.col("k") == "hot").collect())
    seen = 0
    for t, evens in hot:
        seen += t % 2 == 0
        assert evens == seen
