"""SentencePiece encoding and decoding of whole documents.

Giant documents are cut into chunks that are encoded in parallel, with the same result as in
one piece: see ``piece_scan``. All other documents are one chunk each.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.piece_scan import ChunkScanner, border_states, pack_states, unpack_states
from lakeline.llm.tables import free_name, stored
from lakeline.llm.word_encoders import SLICE_BYTES, PieceEncoder
from lakeline.llm.words import make_texts, slices
from lakeline.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
GIANT_CHARS = 100_000
CHUNK_CHARS = 25_000

_ENCODERS: dict[str, PieceEncoder] = {}
_SCANNERS: dict[str, ChunkScanner] = {}


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _encoder(path: str) -> PieceEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def _scanner(path: str) -> ChunkScanner:
    if path not in _SCANNERS:
        _SCANNERS[path] = ChunkScanner(_encoder(path).model)
    return _SCANNERS[path]


def _lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(ids.astype(np.int32)))


def _texts(path: str, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts that ids in a row stand for, ``counts`` of them each."""
    data, offsets = _encoder(path).decode(ids, counts)
    try:
        data.tobytes().decode()
        return make_texts(data, offsets, pa.nulls(len(counts), pa.string()).fill_null(""))
    except UnicodeDecodeError:  # ids that are no encoding of a text may end within a character
        return pa.array([data[a:b].tobytes().decode(errors="replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())


def _encode(path: str, text: str, ids: str, decoded: str | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, SLICE_BYTES):
                found = _encoder(path).encode(rows.column(text))
                columns = [*rows.columns, _lists(*found), *([_texts(path, *found)] if decoded else [])]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, ids, *([decoded] if decoded else [])])

    return run


def _decode(path: str, ids: str, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                lists = rows.column(ids)
                texts = _texts(path, np.asarray(lists.flatten()), np.asarray(lists.value_lengths().fill_null(0)))
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, text])

    return run


def _chunks(path: str, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        halo = _scanner(path).longest
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text"), strict=True):
                whole = _scanner(path).model.normalize(text.as_py())
                for chunk, begin in enumerate(range(0, len(whole), size)):
                    end, low = min(begin + size, len(whole)), max(0, begin - halo)
                    yield pa.RecordBatch.from_arrays([pa.array([key.as_py()]), pa.array([chunk]), pa.array([whole[low:end + halo]]),
                                                      pa.array([begin - low]), pa.array([end - low])], names=["key", "chunk", "part", "begin", "end"])

    return run


def _matrices(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, chunk, *part in zip(*(batch.column(c).to_pylist() for c in ("key", "chunk", "part", "begin", "end")), strict=True):
                pairs = _scanner(path).matrix(*part)
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([chunk]), pa.array([pack_states([p[0] for p in pairs])]),
                                                  pa.array([pack_states([p[1] for p in pairs])])], names=["key", "chunk", "entries", "leaves"])

    return run


def _borders(table: pa.Table) -> pa.Table:
    table = table.sort_by("chunk")
    matrices = [list(zip(unpack_states(a), unpack_states(b), strict=True))
                for a, b in zip(table.column("entries").to_pylist(), table.column("leaves").to_pylist(), strict=True)]
    states = border_states(matrices)
    return pa.table({"key": table.column("key"), "chunk": table.column("chunk"),
                     "entry": pa.array([pack_states([s]) for s in states[:-1]]), "leave": pa.array([pack_states([s]) for s in states[1:]])})


def _trace(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = ("key", "chunk", "part", "begin", "end", "entry", "leave")
            for key, chunk, *part, entry, leave in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                ids = _scanner(path).trace(*part, unpack_states(entry)[0], unpack_states(leave)[0])
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([chunk]), pa.array([ids], pa.list_(pa.int32()))],
                                                 names=["key", "chunk", "ids"])

    return run


def scan_encode(texts: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Encode texts (``key``, ``text``) in parallel chunks: ``key``, ``ids``. Keys are unique; texts are not empty."""
    chunks = stored(texts.mapInArrow(_chunks(model, chunk_chars), "key long, chunk long, part string, begin long, end long"), "text_chunks")
    spread = chunks.repartition("key", "chunk")
    borders = (spread.mapInArrow(_matrices(model), "key long, chunk long, entries binary, leaves binary")
               .groupBy("key").applyInArrow(_borders, "key long, chunk long, entry binary, leave binary"))
    traced = spread.join(borders, ["key", "chunk"]).mapInArrow(_trace(model), "key long, chunk long, ids array<int>")
    return (traced.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
            .select("key", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids")))


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "token_ids", giant_chars: int = GIANT_CHARS,
                  chunk_chars: int = CHUNK_CHARS, decoded_col: str | None = None) -> DataFrame:
    """Add the SentencePiece ids of every text as the last column, ``ids_col``; an input column of that name is replaced.

    With ``decoded_col``, the text that the ids stand for follows, as ``decode_pieces`` adds it, but in the same step.

    ``model`` is a SentencePiece BPE model that keeps white space, at the same path on every machine. Null and
    empty texts have no ids. Texts of more than ``giant_chars`` characters are encoded in chunks.
    """
    docs = docs.drop(ids_col, *([decoded_col] if decoded_col else []))
    giant = F.coalesce(F.char_length(text_col) > giant_chars, F.lit(False))
    key = free_name(docs, "text_key")
    results = {ids_col: F.array().cast("array<int>"), **({decoded_col: F.lit("")} if decoded_col else {})}
    whole = docs.filter(~giant).mapInArrow(_encode(model, text_col, ids_col, decoded_col), docs.withColumns(results).schema)
    giants = stored(docs.filter(giant).withColumn(key, F.xxhash64(text_col)), "giant_texts")
    found = scan_encode(giants.select(F.col(key).alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"]), model, chunk_chars)
    scanned = giants.join(found.select(F.col("key").alias(key), F.col("ids").alias(ids_col)), key).drop(key)
    return whole.unionByName(decode_pieces(scanned, model, ids_col, decoded_col) if decoded_col else scanned)


def decode_pieces(encoded: DataFrame, model: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for as the last column, ``text_col``; null ids stand for an empty text."""
    encoded = encoded.drop(text_col)
    return encoded.mapInArrow(_decode(model, ids_col, text_col), encoded.withColumn(text_col, F.lit("")).schema)


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text."""
    model = model or default_model()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encode_pieces(docs, model, decoded_col="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", restored.alias("restored"))
