"""Removal of passages that repeat across or within documents.

Every window of a fixed number of words gets a Rabin-Karp hash. Equal hashes
meet in one bucket, where every occurrence but the first is marked. The marked
windows of a document merge into maximal intervals, which are cut from its text.

Hashes cross the network packed, many to a row. Occurrences that repeat within
one slice of the input are marked there and not counted again, so even a passage
that fills a third of the corpus reaches its bucket once per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import words as W
from lakeline.llm.tables import free_name, partitions
from lakeline.sources.tables import read_table

WINDOW_WORDS = 20

# Where several texts share an id, their hashes tell them apart ("tie"). An id and a tie combine to the row's key.
_SHIPPED = "bucket int, ids binary, ties binary, starts binary, hashes binary"
_MARKED = "part int, keys binary, starts binary"
_NO_ID = np.int64(-(2**63))


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by the leading bits, so that the hashes of a bucket share them."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _packed_rows(place: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The values of ``columns`` for each distinct ``place``, in their order."""
    order = np.argsort(place, kind="stable")
    places, begins = np.unique(place[order], return_index=True)
    for key, rows in zip(places, np.split(order, begins[1:]), strict=True) if len(place) else ():
        yield int(key), [c[rows] for c in columns]


def _packed_ids(ids: np.ndarray) -> bytes:
    return W.pack(np.diff(ids, prepend=np.int64(0)))


def _unpacked_ids(data: bytes) -> np.ndarray:
    return np.cumsum(W.unpack(data, np.int64))


def _later_ones(ids: np.ndarray, ties: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows also occur earlier: with a smaller id or tie, or in the same text further up."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(order), bool)
    shared[1:] |= same
    shared[:-1] |= same
    later = np.zeros(len(order), bool)
    rows = order[shared]
    if len(rows):
        rows = rows[np.lexsort((starts[rows], ties[rows], ids[rows], hashes[rows]))]
        new = np.ones(len(rows), bool)
        new[1:] = hashes[rows[1:]] != hashes[rows[:-1]]
        first = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        later[rows] = (ids[rows] != ids[first]) | (ties[rows] != ties[first]) | (starts[rows] != starts[first])
    return later


def _hash_windows(size: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                doc_ids, doc_ties = np.asarray(rows.column("id")), np.asarray(rows.column("tie"))
                data, offsets = W.text_buffer(rows.column("text"))
                opens, closes, first = W.word_spans(data, offsets)
                hashes, text, starts = W.window_hashes(W.word_hashes(data, opens, closes), first, size)
                ids, ties, starts = doc_ids[text], doc_ties[text], starts.astype(np.uint32)
                later = _later_ones(ids, ties, starts, hashes)
                out = []
                once = ~later
                for key, (i, t, s, h) in _packed_rows(_bucket_of(hashes[once], buckets),
                                                      [ids[once], ties[once], starts[once], hashes[once]]):
                    out.append((key, _packed_ids(i), _packed_ids(t) if t.any() else None, W.pack(s), W.pack(h)))
                keys = ids[later] ^ ties[later]
                for key, (k, s) in _packed_rows(np.mod(keys, buckets).astype(np.int32), [keys, starts[later]]):
                    out.append((key, _packed_ids(k), None, W.pack(s), None))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True),
                                                        (pa.int32(), *[pa.binary()] * 4), strict=True)],
                        names=["bucket", "ids", "ties", "starts", "hashes"])

    return run


def _mark_repeats(parts: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        ids, ties, starts, hashes, known = [], [], [], [], []
        for i, t, s, h in zip(*(table.column(c).to_pylist() for c in ("ids", "ties", "starts", "hashes")), strict=True):
            i, s = _unpacked_ids(i), W.unpack(s, np.uint32)
            if h is None:
                known.append((i, s))
            else:
                ids.append(i)
                ties.append(np.zeros_like(i) if t is None else _unpacked_ids(t))
                starts.append(s)
                hashes.append(W.unpack(h, np.uint64))
        if ids:
            i, t, s = np.concatenate(ids), np.concatenate(ties), np.concatenate(starts)
            later = _later_ones(i, t, s, np.concatenate(hashes))
            known.append((i[later] ^ t[later], s[later]))
        k, s = (np.concatenate(x) for x in zip(*known, strict=True))
        order = np.lexsort((s, k))
        out = [(key, _packed_ids(a), W.pack(b))
               for key, (a, b) in _packed_rows(np.mod(k, parts).astype(np.int32)[order], [k[order], s[order]])]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({"part": pa.array(columns[0], pa.int32()), "keys": pa.array(columns[1], pa.binary()),
                         "starts": pa.array(columns[2], pa.binary())})

    return run


def _cut(size: int, key_col: str, text_col: str, kept: list[str], counts: list[str]) -> Callable:
    """Cut the marked windows out of the texts that share a part."""

    def run(docs: pa.Table, marked: pa.Table) -> pa.Table:
        packed = [(_unpacked_ids(k), W.unpack(s, np.uint32))
                  for k, s in zip(marked.column("keys").to_pylist(), marked.column("starts").to_pylist(), strict=True)]
        keys, starts = (np.concatenate(x) for x in zip(*packed, strict=True)) if packed else (np.zeros(0, np.int64),) * 2
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order].astype(np.int64)
        doc_keys = np.asarray(docs.column(key_col))
        done, at = [], 0
        for rows in W.slices(docs, text_col):
            own = doc_keys[at:at + rows.num_rows]
            at += rows.num_rows
            data, offsets = W.text_buffer(rows.column(text_col))
            opens, _, first = W.word_spans(data, offsets)
            which, owner = W.expand(np.searchsorted(keys, own), np.searchsorted(keys, own, side="right"))
            begin = first[owner] + starts[which]
            steps = np.zeros(len(opens) + 1, np.int64)
            np.add.at(steps, begin, 1)
            np.add.at(steps, begin + size, -1)
            gone = np.cumsum(steps)[:-1] > 0
            # An interval is cut from its first word to the next word that stays, or to the end of the text.
            text = np.repeat(np.arange(len(own)), np.diff(first))
            upto = np.append(opens[1:], len(data)) if len(opens) else opens
            upto = np.minimum(upto, offsets[text + 1])
            edges = np.zeros(len(data) + 1, np.int8)
            np.add.at(edges, opens[gone], 1)
            np.add.at(edges, upto[gone], -1)
            stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
            before = np.concatenate([[0], np.cumsum(stays)])
            removed = np.concatenate([[0], np.cumsum(gone)])
            text = W.make_texts(data[stays], before[offsets], rows.column(text_col))
            both = [np.diff(first), np.diff(removed[first])][:len(counts)]
            done.append(pa.table([*(text if c == text_col else rows.column(c) for c in kept), *both], names=[*kept, *counts]))
        if not done:
            return pa.table([*(docs.column(c) for c in kept), *(pa.array([], pa.int64()) for _ in counts)], names=[*kept, *counts])
        return pa.concat_tables(done)

    return run


def _ids_repeat(ids: Column, texts: Column, docs: DataFrame) -> bool:
    """Whether any id stands for several texts."""
    hashes = docs.select(ids.alias("id"), F.xxhash64(texts).alias("hash")).groupBy("id").agg(F.min("hash").alias("a"), F.max("hash").alias("b"))
    return not hashes.filter("a != b").isEmpty()


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text", with_counts: bool = True) -> DataFrame:
    """Cut every passage of ``window`` words or more that occurs earlier in the corpus.

    A word goes if a window that covers it starts earlier too: in a document with a
    smaller id, or further up in the same one. All windows are judged on the input.
    Separators between the words that stay are kept as they are.

    Returns the columns of ``docs`` with the shortened text, then, if ``with_counts``, ``n_words`` (words of
    the input text) and ``n_removed``; input columns of these two names are then replaced.
    A null text stays null, with no words. A null id counts as the smallest. Repeated rows
    are treated alike and do not remove each other. Texts that share an id are told apart and
    ordered by their hashes. Hashes have 64 bits: two different windows agree with a chance of 2^-64.
    """
    counts = ["n_words", "n_removed"] if with_counts else []
    docs = docs.drop(*counts)
    buckets = partitions(docs)
    parts = buckets | 1
    part, key = free_name(docs, "part"), free_name(docs, "row_key")
    ids, text = F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID))), F.col(text_col)
    tie = F.xxhash64(text) if _ids_repeat(ids, text, docs) else F.lit(0).cast("long")
    marked = (docs.select(ids.alias("id"), tie.alias("tie"), text.alias("text"))
              .mapInArrow(_hash_windows(window, buckets), _SHIPPED)
              .groupBy("bucket").applyInArrow(_mark_repeats(parts), _MARKED))
    placed = docs.withColumn(key, ids.bitwiseXOR(tie)).withColumn(part, F.pmod(key, F.lit(parts)).cast("int"))
    schema = docs.withColumns({c: F.lit(0).cast("long") for c in counts}).schema
    for field in schema:
        field.nullable = True
    return (placed.groupBy(part).cogroup(marked.groupBy("part"))
            .applyInArrow(_cut(window, key, text_col, docs.columns, counts), schema))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the kept words joined by single spaces."""
    cut = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(W.SPACE_CHARS)), W.SPACE_PATTERN, " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
