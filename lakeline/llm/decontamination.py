"""Passages of documents that also occur in benchmark items.

An item is cut into windows of ``WINDOW_WORDS`` words, a shorter one is a single window. A document that holds a
window holds all its shingles (a few words in a row), so it is enough to look for one of them: the rarest in the
corpus. The search is a prefix-filtered join on that shingle. What comes out is checked against the bounds
of the text and then word by word.

One pass over the documents keeps the stretches around shingles that occur in any item, which a bitmap of
fixed size tells. Everything else works on these stretches, so its work grows with the contaminated text. Larger
benchmarks fill the bitmap and let more text through; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.llm import words as W
from lakeline.llm.tables import stored
from lakeline.operators.ordered import join_null_safe
from lakeline.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BITMAP_BITS = 1 << 26

# Bytes of text whose words are compared at a time; a longer text is handled on its own.
SLICE_BYTES = 1 << 20

# Words are made of digits, letters and all characters beyond ASCII; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False

_STRETCHES = "array<struct<first:bigint,text:string>>"
_PASSAGES = "array<struct<start:bigint,length:bigint>>"


def _words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, start and end of every word, and each text's first word."""
    data, offsets = W.text_buffer(texts)
    data = _LOWER[data]
    return data, *W.word_spans(data, offsets, _BETWEEN)


def _shingles(data: np.ndarray, opens: np.ndarray, closes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``size`` words in a row of one text, and the number of their first word."""
    hashes, text, place = W.window_hashes(W.word_hashes(data, opens, closes), first, size)
    return W.mix(hashes + np.uint64(size)).view(np.int64), first[text] + place


def _joined(data: np.ndarray, opens: np.ndarray, closes: np.ndarray, low: int, high: int) -> str:
    """The words from ``low`` up to ``high``, each with a space behind it."""
    return b"".join(data[a:b].tobytes() + b" " for a, b in zip(opens[low:high], closes[low:high], strict=True)).decode()


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bitmap holds."""
    bits = hashes & (BITMAP_BITS - 1)
    return (bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _windows(size: int, shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text", SLICE_BYTES):
                data, opens, closes, first = _words(rows.column("text"))
                out = []
                for item, low, high in zip(rows.column("item").to_pylist(), first[:-1], first[1:], strict=True):
                    n = min(size, high - low)
                    part = min(shingle, n)
                    if n:
                        hashes, _ = _shingles(data, opens[low:high], closes[low:high], np.array([0, high - low]), part)
                        out += [(item, n, part, _joined(data, opens, closes, k, k + n), hashes[k - low:k - low + n - part + 1].tolist()) for k in range(low, high - n + 1)]
                columns = zip(*out, strict=True) if out else ((),) * 5
                kinds = (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["item", "words", "part", "text", "shingles"])

    return run


def _stretches(bitmap: Broadcast, least: dict[int, int]) -> Callable:
    """Keep the stretches of every text in which at least ``least[size]`` shingles of ``size`` words in a row are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text", SLICE_BYTES):
                data, opens, closes, first = _words(rows.column("text"))
                steps = np.zeros(len(opens) + 1, np.int64)
                for size, need in least.items():
                    hashes, at = _shingles(data, opens, closes, first, size)
                    at = at[_marked(bitmap.value, hashes)]
                    # Shingles in a row of one text: there is none that reaches into the next text.
                    begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                    ends = np.append(begins[1:], len(at))[:len(begins)] - 1
                    long = ends - begins + 1 >= need
                    np.add.at(steps, at[begins[long]], 1)
                    np.add.at(steps, at[ends[long]] + size, -1)
                inside = np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]])
                # A stretch that touches the end of a text ends there.
                begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | np.isin(np.arange(len(opens)), first)))
                ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | np.isin(np.arange(1, len(opens) + 1), first))) + 1
                text = np.searchsorted(first, begins, side="right") - 1
                found = pa.StructArray.from_arrays([pa.array(begins - first[text]), pa.array([_joined(data, opens, closes, a, b) for a, b in zip(begins, ends, strict=True)], pa.string())],
                                                   names=["first", "text"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))).astype(np.int32)), found)
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("tie"), pa.array(np.diff(first)), lists], names=["id", "tie", "n_words", "stretches"])

    return run


def _count_shingles(sizes: list[int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text", SLICE_BYTES):
                spans = _words(rows.column("text"))
                shingles, counts = np.unique(np.concatenate([_shingles(*spans, size)[0] for size in sizes]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(counts)], names=["shingle", "seen"])

    return run


def _candidates(bitmap: Broadcast, sizes: list[int], window: int) -> Callable:
    """Every marked shingle of the stretches, with the words around it that may belong to a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text", SLICE_BYTES):
                data, opens, closes, first = _words(rows.column("text"))
                for size in sizes:
                    hashes, at = _shingles(data, opens, closes, first, size)
                    marked = _marked(bitmap.value, hashes)
                    hashes, at = hashes[marked], at[marked]
                    row = np.searchsorted(first, at, side="right") - 1
                    low, high = np.maximum(at - window + size, first[row]), np.minimum(at + window, first[row + 1])
                    keys = rows.select(["id", "tie"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*keys.columns, pa.array(hashes), pa.array(np.asarray(rows.column("first"))[row] + at - first[row]), pa.array(at - low), pa.array(high - at),
                         pa.array([" " + _joined(data, opens, closes, a, b) for a, b in zip(low, at, strict=True)], pa.string()),
                         pa.array([_joined(data, opens, closes, a, b) for a, b in zip(at, high, strict=True)], pa.string())],
                        names=["id", "tie", "shingle", "at", "ahead", "left", "before", "after"])

    return run


def shingle_bitmap(shingles: DataFrame) -> Broadcast:
    """A bitmap of fixed size (8 MB) that marks the hashes in column ``shingle``, for use in tasks."""
    bit = F.pmod("shingle", F.lit(BITMAP_BITS)) + 1  # buckets and their bits count from 1
    parts = shingles.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for bucket, bits in parts.collect():  # at most one row for each row of the bitmap
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    return shingles.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _passages(hits: DataFrame) -> DataFrame:
    """Per document, the windows found in it merged to passages."""
    of_doc = Window.partitionBy("id", "tie").orderBy("start", "end")
    reached = F.max("end").over(of_doc.rowsBetween(Window.unboundedPreceding, -1))
    merged = (hits.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
              .withColumn("passage", F.sum("new").over(of_doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy("id", "tie", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return merged.groupBy("id", "tie").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length")))).alias("passages"))


def _items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document, the sorted ids of the items whose windows it holds.

    Documents that hold the same windows share their list, which is put together once: a window may belong to very many items.
    """
    held = hits.groupBy("id", "tie").agg(F.array_sort(F.collect_set("window")).alias("windows"))
    lists = (held.select("windows").distinct().withColumn("window", F.explode("windows"))
             .join(windows.select(F.xxhash64("text").alias("window"), "item"), "window")
             .groupBy("windows").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return held.join(lists, "windows").select("id", "tie", "items")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """What every document shares with the benchmark: ``id``, ``n_words``, ``passages`` and ``items``.

    ``passages`` lists the stretches (start, length; in words counted from 0) covered by windows of ``window`` words of an
    item, or by a whole item that is shorter. ``items`` lists the ids of the items whose windows occur, sorted as text. Both
    are empty where nothing is shared. Words are runs of digits, letters and characters beyond ASCII, A-Z taken as a-z.

    One row comes back for every row of ``docs``, in no order. Null texts have no words, and items without words no
    windows; a null item id counts as an empty one. Items that share an id are one item.
    """
    ids = docs.schema[id_col].dataType.simpleString()
    benchmark = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    windows = stored(benchmark.mapInArrow(_windows(window, min(SHINGLE_WORDS, window)), "item string, words int, part int, text string, shingles array<long>"), "item_windows")
    # How many shingles in a row any window has, for each of the few sizes of shingles.
    least = {r["part"]: r["words"] - r["part"] + 1 for r in windows.groupBy("part").agg(F.min("words").alias("words")).collect()}
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tie"), F.col(text_col).alias("text"))
    shared = stored(texts.mapInArrow(_stretches(shingle_bitmap(windows.select(F.explode("shingles").alias("shingle"))), least),
                                     f"id {ids}, tie long, n_words long, stretches {_STRETCHES}"), "shared_stretches")

    stretches = shared.select("id", "tie", F.inline("stretches")).distinct()
    sizes = list(least) or [window]
    seen = stretches.select("text").mapInArrow(_count_shingles(sizes), "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    unique = windows.dropDuplicates(["text"]).select("text", "words", F.posexplode("shingles").alias("offset", "shingle"))
    rarest = stored(unique.join(seen, "shingle", "left").groupBy("text", "words")
                    .agg(F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("seen", F.lit(0)), "offset")).alias("key"))
                    .select("key.*", "words", "text"), "rarest_shingles")
    lead = F.when(F.col("offset") == 0, " ").otherwise(F.concat(F.lit(" "), F.expr("substring_index(text, ' ', offset)"), F.lit(" ")))
    prefixes = (rarest.withColumn("lead", lead).withColumn("rest", F.substr("text", F.length("lead")))
                .select("shingle", "offset", "words", "lead", "rest", F.xxhash64("text").alias("window")))
    candidates = stretches.mapInArrow(_candidates(shingle_bitmap(rarest), sizes, window),
                                      f"id {ids}, tie long, shingle long, at long, ahead long, left long, before string, after string")
    fits = (F.col("offset") <= F.col("ahead")) & (F.col("words") - F.col("offset") <= F.col("left"))
    start = F.col("at") - F.col("offset")
    hits = stored(candidates.join(prefixes, "shingle").filter(fits).filter(F.endswith("before", "lead") & F.startswith("after", "rest"))
                  .select("id", "tie", start.alias("start"), (start + F.col("words")).alias("end"), "window"), "benchmark_hits")
    found = join_null_safe(join_null_safe(shared.select("id", "tie", "n_words"), _passages(hits), ["id", "tie"], "left"),
                           _items(hits, windows), ["id", "tie"], "left")
    return found.select("id", "n_words", F.coalesce("passages", F.array().cast(_PASSAGES)).alias("passages"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the number and digest of the items that it shares text with."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["length"])
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
