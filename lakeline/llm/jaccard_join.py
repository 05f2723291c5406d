"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Chosen-path search: a path starts at a document's n-gram set and samples one n-gram
at a time, always the one that a hash seeded by the path so far puts first. Two
documents that share most n-grams are likely to sample the same ones. Groups that
share a path are split by further samples until they are small, then all members are
compared. Independent runs are repeated until the target recall is met.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import words as W
from lakeline.llm.links import compare_groups, component_table, shared_groups
from lakeline.llm.tables import stored
from lakeline.sources.tables import read_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
SMALL_GROUP = 50

# Cells of a block's membership matrix that are held at a time.
_CELLS = 1 << 24


def runs_needed(similarity: float, depth: int, recall: float) -> int:
    """Runs after which a pair of this similarity has shared a full path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def ngram_sets(rows: pa.RecordBatch | pa.Table, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text, and where each text's begin.

    A text with fewer words than ``size`` has one n-gram, all its words; one without words has none.
    """
    data, offsets = W.text_buffer(rows.column(text))
    opens, closes, first = W.word_spans(data, offsets)
    words = W.word_hashes(data, opens, closes)
    grams, owner, _ = W.window_hashes(words, first, size)
    for length in range(1, size):
        few = np.flatnonzero(np.diff(first) == length)
        if len(few):
            whole = np.zeros(len(few), np.uint64)
            for k in range(length):
                whole = W.mix(whole + words[first[few] + k])
            grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, few])
    grams = W.mix(grams)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(rows.num_rows + 1))


def _sketch(size: int, runs: int, depth: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                grams, first = ngram_sets(rows, "text", size)
                count = np.diff(first)
                some = np.flatnonzero(count)
                begins, held = first[:-1][some], count[some]
                prints = [np.zeros(rows.num_rows, np.uint64) for _ in range(2)]
                paths = np.zeros((rows.num_rows, runs * depth), np.uint64)
                if len(some):
                    prints[0][some] = np.add.reduceat(grams, begins)
                    prints[1][some] = np.add.reduceat(W.mix(grams + np.uint64(1)), begins)
                    for r in range(runs):
                        path = np.full(len(some), r + 1, np.uint64)
                        for d in range(depth):
                            path = np.minimum.reduceat(W.mix(grams ^ np.repeat(W.mix(path), held)), begins)
                            paths[some, r * depth + d] = path
                flat = pa.array(paths.ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * runs * depth), flat)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(count.astype(np.int64)), *(pa.array(p.view(np.int64)) for p in prints), lists],
                    names=["id", "n_grams", "print_a", "print_b", "paths"])

    return run


def _with_sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                grams, first = ngram_sets(rows, "text", size)
                sets = [grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("copies"), rows.column("groups"),
                                                  pa.array(sets, pa.binary())], names=["id", "copies", "groups", "grams"])

    return run


def _similar(threshold: float) -> Callable:
    def linked(a: pa.Table, b: pa.Table | None) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(x, np.uint64) for t in (a, b) if t is not None for x in t.column("grams").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        border = a.num_rows
        _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        common = counts[gram] > 1
        owner, gram = owner[common], (np.cumsum(counts > 1) - 1)[gram[common]]
        order = np.argsort(gram, kind="stable")
        owner, gram = owner[order], gram[order]
        rows, columns = (border, len(sets) - border) if b is not None else (border, border)
        both = np.zeros((rows, columns), np.float32)
        width = max(1, _CELLS // len(sets))
        for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
            x, y = np.searchsorted(gram, [low, low + width])
            has = np.zeros((len(sets), min(width, int(gram[-1]) + 1 - low)), np.float32)
            has[owner[x:y], gram[x:y] - low] = 1
            both += has[:border] @ (has[border:] if b is not None else has).T
        right = sizes[border:] if b is not None else sizes
        close = both >= threshold * (sizes[:border, None] + right[None, :] - both) - 1e-6
        return np.nonzero(close if b is not None else np.triu(close, 1))

    return linked


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM_WORDS, recall: float = RECALL,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``similarity`` or more.

    Returns one row per input row: the id, ``class_id`` (smallest id with the same n-gram set), ``n_links``
    (other documents linked directly, those of its class included), ``component_id`` (smallest id that
    links lead to) and ``kept`` (true for the one document that stands for its component).

    Documents with equal n-gram sets are compared once, as a class. A pair is found with a probability of
    ``recall`` or more; no pair below the similarity is linked. A text of fewer words than ``ngram`` has
    one n-gram, the whole text. Null texts, texts without words and rows with a null id link with nothing
    and are kept, each in a class of its own. Repeated rows count as separate documents of one class.
    """
    runs = runs_needed(similarity, DEPTH, recall)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(given.mapInArrow(
        _sketch(ngram, runs, DEPTH), "id long, n_grams long, print_a long, print_b long, paths array<long>"), "ngram_paths")
    same_set = ["n_grams", "print_a", "print_b"]
    classes = stored(sketches.filter("n_grams > 0 and id is not null").groupBy(*same_set)
                     .agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths")),
                     "ngram_classes")

    steps = classes.select(F.col("class_id").alias("id"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.struct(
            r.alias("round"), *[F.get("paths", r * DEPTH + d).alias(f"path{d}") for d in range(DEPTH)]))).alias("step")).select("id", "step.*")
    key = F.col(f"path{DEPTH - 1}")
    for d in range(DEPTH):
        sizes = steps.groupBy(f"path{d}").agg(F.count(F.lit(1)).alias(f"size{d}"))
        steps = steps.join(sizes.filter(f"size{d} > 1"), f"path{d}", "inner" if d == 0 else "left")
    for d in reversed(range(DEPTH - 1)):
        key = F.when(F.col(f"size{d}") <= SMALL_GROUP, F.col(f"path{d}")).otherwise(key)
    groups = shared_groups(steps.select("id", "round", key.alias("key")))

    members = (given.join(groups.join(classes.select(F.col("class_id").alias("id"), "copies"), "id"), "id")
               .dropDuplicates(["id"]).select("id", "text", "copies", "groups"))
    with_sets = members.mapInArrow(
        _with_sets(ngram), "id long, copies long, groups array<struct<round:int,key:long,parts:int>>, grams binary")
    found = component_table(stored(compare_groups(with_sets, _similar(similarity)), "ngram_links"))

    own = F.coalesce("component_id", "class_id", "id")
    known = F.col("id").isNotNull()
    return (sketches.select("id", "n_grams", "print_b", F.when(known, F.col("print_a")).alias("print_a")).join(classes.drop("paths"), same_set, "left")
            .join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
