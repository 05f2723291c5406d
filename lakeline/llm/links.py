"""Links between similar rows, found in small groups and joined into components.

A similarity search puts rows into groups over several rounds, so that similar
rows share a group in some round. The functions here compare the rows of each
group in blocks of bounded size, count every linked pair once however many groups
it shares, and join links into connected components. Pairs never become rows: a
block returns one row per member with its number of links and one link to follow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.session import ensure_checkpoint_dir

BLOCK_ROWS = 1000

_LINKS = "id long, n_links long, root long"


def shared_groups(entries: DataFrame, block: int = BLOCK_ROWS) -> DataFrame:
    """Per id, the groups worth comparing: ``id``, ``groups`` (round, key, parts), ordered by round.

    ``entries`` has one row (id, round, key) per id and round; keys differ between rounds.
    A group of one member is left out, and so is one whose members already share a group of an
    earlier round. ``parts`` is the number of blocks that the members are dealt to.
    """
    sizes = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.min("round").alias("round"),
        F.bit_xor(F.xxhash64("id")).alias("xor_a"), F.bit_xor(F.xxhash64(F.lit(7), "id")).alias("xor_b"))
    kept = (sizes.filter("size > 1").groupBy("size", "xor_a", "xor_b")
            .agg(F.min_by("key", F.struct("round", "key")).alias("key"))
            .select("key", F.ceil(F.col("size") / block).cast("int").alias("parts")))
    return (entries.join(kept, "key").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("round", "key", "parts"))).alias("groups")))


def compare_groups(members: DataFrame, linked: Callable[[pa.Table, pa.Table | None], tuple[np.ndarray, np.ndarray]],
                   ) -> DataFrame:
    """Compare the members of every group: ``id``, ``n_links``, ``root`` (an id of the same component).

    ``members`` has columns ``id``, ``copies`` (what a link to the row counts), ``groups`` and whatever
    ``linked`` reads. ``linked(a, b)`` returns the row numbers of linked pairs between two blocks,
    or within one when ``b`` is None (each pair once). An id may occur in several returned rows.
    """
    spread = (members.withColumn("group", F.explode("groups"))
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("group.parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group.parts") - 1)))
              .withColumns({"key": F.col("group.key"), "round": F.col("group.round"),
                            "low": F.least("own", "other"), "high": F.greatest("own", "other")})
              .withColumn("groups", F.transform("groups", lambda g: F.struct(g["round"].alias("round"), g["key"].alias("key"))))
              .drop("group", "other"))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        own = np.asarray(rows.column("own"))
        if low == high:
            order, (i, j) = np.arange(len(own)), linked(rows, None)
        else:
            a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
            order = np.concatenate([a, b])
            i, j = linked(rows.take(pa.array(a)), rows.take(pa.array(b))) if len(a) and len(b) else (a[:0], b[:0])
            i, j = order[i], order[len(a):][j]
        now = rows.column("round")[0].as_py()
        met = np.zeros(len(i), bool)
        groups = rows.column("groups").combine_chunks()
        groups = pa.concat_arrays(groups.chunks) if isinstance(groups, pa.ChunkedArray) else groups
        rounds, keys = (np.asarray(groups.flatten().field(c)) for c in ("round", "key"))
        owner = np.repeat(np.arange(len(own)), np.asarray(groups.value_lengths()))
        for earlier in np.unique(rounds[rounds < now]) if len(i) else ():
            place, has = np.zeros(len(own), np.int64), np.zeros(len(own), bool)
            here = rounds == earlier
            place[owner[here]], has[owner[here]] = keys[here], True
            met |= has[i] & has[j] & (place[i] == place[j])
        i, j = i[~met], j[~met]
        ids, copies = np.asarray(rows.column("id")), np.asarray(rows.column("copies"))
        counts = np.bincount(i, copies[j], len(own)) + np.bincount(j, copies[i], len(own))
        some = counts > 0
        return pa.table({"id": ids[some], "n_links": counts[some].astype(np.int64), "root": ids[roots(len(own), i, j)][some]})

    return spread.groupBy("key", "low", "high").applyInArrow(run, _LINKS)


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that links lead to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id that it reaches, for every id on an edge (a, b) to another one.

    Alternates two steps until every id is linked to its smallest one alone: larger neighbours move to the
    smallest neighbour, then smaller ones do. Each step aggregates before it joins, so an id with very many
    edges is no bottleneck. Each round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("u != v").distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(lower, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lower).distinct().checkpoint())


def component_table(links: DataFrame) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every linked id, from the rows of ``compare_groups``."""
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return counts.join(components, "id")
