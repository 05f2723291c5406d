"""Merkle manifest of a dataset: one digest stands for all rows, and each row can be checked against it.

The digests of a group's rows are the leaves of a tree; every ``ARITY`` consecutive nodes become one, until one is
left. The tops of all groups are the leaves of the dataset's tree.

The manifest is an append log of finished subtrees. Each builder takes an aligned block of ``BLOCK`` leaves and
writes its nodes in the order in which they are complete: children before their parent. Where a node lies in its
block then follows from the number of leaves alone (see ``position``), so the siblings on a row's way to the top are
read without links or an index. The tops of a round's blocks are the leaves of the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.tables import stored
from lakeline.operators.ordered import running_count

ARITY = 16
BLOCK_LEVELS = 3
BLOCK = ARITY**BLOCK_LEVELS

_LOG = "tree string, block long, leaves int, nodes binary"
_PATH = "array<struct<before:string,after:string>>"
_ABOVE = f"tree string, block long, subroot string, above {_PATH}"
_PROOF = "leaf string, subroot string, proof_sha256 string, folded_root string"

# The siblings of a node on each level up to the root, as hex text: those before it and those behind it.
Path = list[tuple[str, str]]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row as lowercase hex: each value with its length in bytes before it, or ``-`` for null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def position(level: int, index: int, leaves: int) -> int:
    """Where the log of a block with so many leaves holds the ``index``-th node of a level.

    The node follows its last leaf, the parents complete before that leaf, and the node's own descendants since.
    """
    last = min((index + 1) * ARITY**level, leaves) - 1
    return last + sum(last // ARITY**k for k in range(1, BLOCK_LEVELS + 1)) + level


def levels_above(leaves: int, alone: bool) -> int:
    """Levels above the leaves of a block; a tree that is one block ends at its top, the others all go equally high."""
    return next(k for k in range(BLOCK_LEVELS + 1) if ARITY**k >= leaves) if alone else BLOCK_LEVELS


def append_nodes(leaves: list[str], levels: int) -> Iterator[str]:
    """The nodes of a block in the order in which they are complete."""
    unfinished: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves):
        yield node
        unfinished[0].append(node)
        for level in range(levels):
            if len(unfinished[level]) < ARITY and i < len(leaves) - 1:
                break
            node = _hash("".join(unfinished[level]))
            yield node
            unfinished[level] = []
            unfinished[level + 1].append(node)


def block_paths(nodes: str, leaves: int) -> Iterator[Path]:
    """For every leaf of a block in order, its path to the block's top; ``nodes`` is the block's log as hex text."""
    levels = []
    while sum(len(texts) for texts in levels) < len(nodes):
        level = len(levels)
        places = (64 * position(level, k, leaves) for k in range(-(-leaves // ARITY**level)))
        levels.append("".join(nodes[at:at + 64] for at in places))
    higher: Path = []
    for leaf in range(leaves):
        path = []
        for level, texts in enumerate(levels[:-1]):
            if level == 1 and leaf % ARITY:  # the same as for the leaf before
                path += higher
                break
            own = leaf // ARITY**level
            run = own - own % ARITY
            path.append((texts[64 * run:64 * own], texts[64 * (own + 1):64 * (run + ARITY)]))
        higher = path[1:]
        yield path


def fold(digest: str, path: Path) -> str:
    """The root that a digest and its siblings lead to."""
    for before, after in path:
        digest = _hash(before + digest + after)
    return digest


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    block = rows.column("place")[0].as_py() // BLOCK
    leaves = [d.hex() for d in rows.column("digest").to_pylist()]
    levels = levels_above(len(leaves), alone=block == 0 and len(leaves) < BLOCK)
    nodes = bytes.fromhex("".join(append_nodes(leaves, levels)))
    return pa.table({"tree": rows.column("tree").slice(0, 1), "block": pa.array([block]), "leaves": pa.array([len(leaves)], pa.int32()),
                     "nodes": pa.array([nodes], pa.binary())})


def _grow(level: DataFrame, path: str) -> int:
    """Append the blocks of all rounds to the log at ``path``; returns their number. ``level``: tree, place, digest."""
    spark, rounds = level.sparkSession, 0
    while True:
        folder = f"{path}/round={rounds}"
        level.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(_build, _LOG).write.parquet(folder)
        log = spark.read.schema(_LOG).parquet(folder)
        rounds += 1
        if log.filter("block > 0").isEmpty():
            return rounds
        level = _tops(log)


def _tops(log: DataFrame) -> DataFrame:
    """The last node of every block: a leaf of the next round."""
    return log.select("tree", F.col("block").alias("place"), F.expr("substring(nodes, -32, 32)").alias("digest"))


def write_manifest(rows: DataFrame, path: str, digest: Column, group_col: str = "source", id_col: str = "doc_id", claim: Column | None = None) -> None:
    """Write the manifest of ``rows`` to the new folder ``path``.

    ``digest`` is a row's digest in hex, such as ``row_digest`` gives. Rows of a group are ordered by id, null first, and by
    digest where ids repeat; groups are ordered by name, null first. ``claim`` is another digest of the row to check with
    ``prove_rows``, for example that of a copy; null claims what the manifest holds.
    A group may hold most rows: ranks are counted in ranges, and blocks are built on their own.
    """
    spark = rows.sparkSession
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    claimed = F.lit(None) if claim is None else claim
    leaves = stored(rows.select(name.alias("tree"), F.col(id_col).alias("id"), F.unhex(digest).alias("digest"),
                                F.unhex(claimed).alias("claim")), "row_digests")
    running_count(leaves, ["tree"], ["id", "digest"], F.lit(True), "place", inclusive=False).write.parquet(f"{path}/rows")
    rounds = _grow(spark.read.parquet(f"{path}/rows").select("tree", "place", "digest"), f"{path}/groups")
    subroots = _tops(spark.read.schema(_LOG).parquet(f"{path}/groups/round={rounds - 1}")).select(F.col("tree").alias("name"), "digest")
    running_count(subroots, [], ["name"], F.lit(True), "place", inclusive=False).write.parquet(f"{path}/subroots")
    _grow(spark.read.parquet(f"{path}/subroots").select(F.lit("").alias("tree"), "place", "digest"), f"{path}/dataset")


def _rounds(spark: SparkSession, path: str) -> list[DataFrame]:
    """The log's blocks by round."""
    last = spark.read.schema(f"{_LOG}, round int").parquet(path).agg(F.max("round")).first()[0]
    return [spark.read.schema(_LOG).parquet(f"{path}/round={k}") for k in range(last + 1)] if last is not None else []


def _paths(key: tuple, rows: pa.Table, log: pa.Table) -> tuple[np.ndarray, list[Path], str]:
    """Places in the block, the path of every leaf to the root, and the group's top."""
    nodes, leaves, above, subroot = (log.column(c)[0].as_py() for c in ("nodes", "leaves", "above", "subroot"))
    higher = [(step["before"], step["after"]) for step in above]
    return np.asarray(rows.column("place")) % BLOCK, [path + higher for path in block_paths(nodes.hex(), leaves)], subroot


def _extend(key: tuple, rows: pa.Table, log: pa.Table) -> pa.Table:
    """The paths of a block's leaves, which are the blocks of the round before."""
    at, paths, subroot = _paths(key, rows, log)
    steps = [[{"before": b, "after": a} for b, a in paths[k]] for k in at]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": rows.column("tree"), "block": rows.column("place"), "subroot": pa.array([subroot] * len(at), pa.string()), "above": pa.array(steps, kind)})


def _prove(key: tuple, rows: pa.Table, log: pa.Table) -> pa.Table:
    """Fold the claimed digest of every row of a block with its siblings."""
    at, paths, subroot = _paths(key, rows, log)
    leaves = [d.hex() for d in rows.column("digest").to_pylist()]
    claims = [leaf if c is None else c.hex() for c, leaf in zip(rows.column("claim").to_pylist(), leaves, strict=True)]
    proofs = [_hash("".join(before + after for before, after in paths[k])) for k in at]
    return pa.table({"id": rows.column("id"), "leaf": leaves, "subroot": pa.array([subroot] * len(at), pa.string()), "proof_sha256": proofs,
                     "folded_root": [fold(claim, paths[k]) for claim, k in zip(claims, at, strict=True)]})


def prove_rows(spark: SparkSession, path: str) -> DataFrame:
    """Check the claimed digest of every row of the manifest at ``path``.

    Returns ``id``, ``leaf`` (the digest in the manifest), ``subroot`` and ``root`` (the tops of the group and of the dataset),
    ``proof_sha256`` (a digest of all siblings from the leaf to the root), ``folded_root`` (what the claim and these
    siblings lead to) and ``verified`` (whether that is the root). Without rows there is nothing to check.
    """
    rows = spark.read.parquet(f"{path}/rows")
    proof = f"id {rows.schema['id'].dataType.simpleString()}, {_PROOF}"
    groups, dataset = _rounds(spark, f"{path}/groups"), _rounds(spark, f"{path}/dataset")
    if not groups:
        return spark.createDataFrame([], f"{proof}, root string, verified boolean")
    root = F.lit(_tops(dataset[-1]).first()["digest"].hex())
    subroots = spark.read.parquet(f"{path}/subroots")

    def blocks(entries: DataFrame, log: DataFrame, above: DataFrame, run, schema: str) -> DataFrame:
        own = entries.groupBy("tree", F.floor(F.col("place") / BLOCK))
        return own.cogroup(log.join(above, ["tree", "block"]).groupBy("tree", "block")).applyInArrow(run, schema)

    above = dataset[-1].select("tree", "block", F.lit("").alias("subroot"), F.array().cast(_PATH).alias("above"))
    for k in range(len(dataset) - 1, -1, -1):
        entries = _tops(dataset[k - 1]) if k else subroots.select(F.lit("").alias("tree"), "place")
        above = blocks(entries.select("tree", "place"), dataset[k], above, _extend, _ABOVE)
    tops = subroots.select("name", "place", F.lower(F.hex("digest")).alias("top"))
    above = above.join(tops, F.col("block") == F.col("place")).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("top").alias("subroot"), "above")
    for k in range(len(groups) - 1, 0, -1):
        above = blocks(_tops(groups[k - 1]).select("tree", "place"), groups[k], above, _extend, _ABOVE)
    found = blocks(rows, groups[0], above, _prove, proof)
    return found.withColumn("root", root).withColumn("verified", F.col("folded_root") == F.col("root"))
