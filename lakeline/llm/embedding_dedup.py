"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Unit vectors that are close stay close on every line they are projected to. Vectors
are sorted along many random lines; two vectors collide on a line when one lies in a
window centred at the other. Pairs that collide on enough lines are verified by their
exact cosine. The number of lines asked for is calibrated so that a pair at the
threshold passes with the target probability.

Whole sort orders would put most pairs of a large table into some common window. The
orders of a few further lines therefore first cut the vectors into slabs, over several
rounds, and collisions are counted among the vectors that share all slabs of a round.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.links import compare_groups, component_table, shared_groups
from lakeline.llm.tables import stored
from lakeline.llm.words import mix
from lakeline.sources.tables import read_table

COSINE = 0.95
RECALL = 0.99
LINES = 24
SEED = 11

# Slab width and window half-width, in distances of two unit vectors at the threshold.
_SLAB = 4.0
_WINDOW = 1.5
# Unrelated vectors that may share a group on average.
_CROWD = 500


def _normal_within(x: float) -> float:
    return math.erf(x / math.sqrt(2))


def share_slab(distance: float, width: float) -> float:
    """Chance that two vectors at this distance fall into one slab of a random line with a random offset."""
    x = width / distance
    return _normal_within(x) - math.sqrt(2 / math.pi) * (1 - math.exp(-x * x / 2)) / x


def collisions_needed(lines: int, chance: float, recall: float) -> int:
    """Largest count that a pair colliding with ``chance`` on each of ``lines`` reaches with probability ``recall``."""
    missed = 0.0
    for count in range(lines + 1):
        missed += math.comb(lines, count) * chance ** count * (1 - chance) ** (lines - count)
        if missed > 1 - recall:
            return count
    return lines


def plan_rounds(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Slabs that make up a group, and rounds, for a table of so many vectors."""
    near = math.sqrt(2 - 2 * cosine)
    width = _SLAB * near
    apart = share_slab(math.sqrt(2), width)
    slabs = max(1, math.ceil(math.log(max(vectors, 1) / _CROWD) / -math.log(apart)))
    return slabs, math.ceil(math.log(1 - recall) / math.log(1 - share_slab(near, width) ** slabs))


def _unit(flat: np.ndarray, rows: int) -> np.ndarray:
    vectors = flat.reshape(rows, -1).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(slabs: int, rounds: int, width: float, seed: int) -> Callable:
    """Group keys of each vector, one per round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = np.asarray(lists.value_lengths())
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                part = lists.take(pa.array(rows))
                draw = np.random.default_rng([seed, int(size)])
                lines = draw.standard_normal((int(size), rounds * slabs))
                shifts = draw.random(rounds * slabs)
                cells = np.floor(_unit(np.asarray(part.flatten()), len(rows)) @ lines / width + shifts).astype(np.int64)
                keys = np.broadcast_to(mix(np.arange(rounds, dtype=np.uint64) + np.uint64(int(size) << 20)), (len(rows), rounds))
                for k in range(slabs):
                    keys = mix(keys ^ cells[:, k::slabs].view(np.uint64))
                flat = pa.array(keys.ravel().view(np.int64))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rounds)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.ListArray.from_arrays(offsets, flat)],
                                                 names=["id", "keys"])

    return run


def _close(cosine: float, lines: int, needed: int, half: float, seed: int) -> Callable:
    def linked(a: pa.Table, b: pa.Table | None) -> tuple[np.ndarray, np.ndarray]:
        left, right = (_unit(np.asarray(t.column("embedding").combine_chunks().flatten()), t.num_rows)
                       for t in (a, a if b is None else b))
        directions = np.random.default_rng([seed, 1, left.shape[1]]).standard_normal((left.shape[1], lines))
        from_left, from_right = left @ directions, right @ directions
        counts = np.zeros((len(left), len(right)), np.uint8)
        for k in range(lines):
            order = np.argsort(from_right[:, k])
            line = from_right[order, k]
            low, high = np.searchsorted(line, from_left[:, k] - half), np.searchsorted(line, from_left[:, k] + half, side="right")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            counts += (place >= low[:, None]) & (place < high[:, None])
        i, j = np.nonzero(counts >= needed)
        if b is None:
            i, j = i[i < j], j[i < j]
        near = np.zeros(len(i), bool)
        for at in range(0, len(i), 1 << 16):
            part = slice(at, at + (1 << 16))
            near[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= cosine
        return i[near], j[near]

    return linked


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, lines: int = LINES,
                           id_col: str = "vec_id", vector_col: str = "embedding", seed: int = SEED) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``cosine`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id that links lead to) and ``kept`` (true where both ids agree).

    Equal vectors are compared once. A pair at the threshold is found with a probability of about ``recall``,
    closer ones with a higher one; no pair below the threshold is linked. Null and zero vectors, vectors with
    null or non-finite components and rows with a null id link with nothing and are kept; vectors of different
    lengths never link. Repeated rows count as separate vectors.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"))
    usable = (F.col("id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    classes = stored(given.filter(usable).groupBy("embedding")
                     .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector_classes")
    near = math.sqrt(2 - 2 * cosine)
    slabs, rounds = plan_rounds(classes.count(), cosine, recall)
    half = _WINDOW * near
    needed = collisions_needed(lines, _normal_within(_WINDOW), 1 - (1 - recall) / 10)
    entries = (classes.select("id", "embedding").mapInArrow(_place(slabs, rounds, _SLAB * near, seed), "id long, keys array<long>")
               .select("id", F.posexplode("keys").alias("round", "key")))
    members = classes.join(shared_groups(entries), "id")
    found = component_table(stored(compare_groups(members, _close(cosine, lines, needed, half, seed)), "vector_links"))
    class_of = classes.select("embedding", F.col("id").alias("class_id"), "copies")
    own = F.coalesce("component_id", "class_id", "id")
    return (given.withColumn("usable", F.coalesce(usable, F.lit(False)))
            .withColumn("embedding", F.when(F.col("usable"), F.col("embedding")))
            .join(class_of, "embedding", "left").join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
