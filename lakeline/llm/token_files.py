"""Token id files with Elias-Fano encoded document boundaries.

A file is a sequence of segments in ascending document order. A segment holds the ids of its
documents in one array, and two Elias-Fano sequences: the documents' ids and their ends
in the array. Both take a few bits a document, and a sampled select structure finds any
document's bounds without a table of 64-bit offsets.

Segment layout, little-endian: magic, five 64-bit numbers (documents, documents without an id, smallest
document id, token ids, bytes of a token id), the two sequences, the token ids, then the end mark, which
Spark's text writer puts behind every segment. A sequence starts with its own length in bytes.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.llm import words as W
from lakeline.llm.tables import partitions, small_batches, stored
from lakeline.llm.word_encoders import SLICE_BYTES, LowerCaseEncoder
from lakeline.session import new_job_dir
from lakeline.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

_MAGIC = b"TOKSEG1\n"
_END_MARK = "\nTOKEND\n"
_HEADER = struct.Struct("<8s5q")
_SEQUENCE = struct.Struct("<4q")
# Every so many set bits, the position of one is stored.
_SAMPLE = 256
# A file ends after so many segments, of about a megabyte of text each, so that it can be read in one piece.
_FILE_SEGMENTS = 32


class EliasFano:
    """An ascending sequence of non-negative integers: low bits packed, high bits in unary."""

    def __init__(self, data: memoryview) -> None:
        self.bytes, self.n, self.low_bits, high_bytes = _SEQUENCE.unpack_from(data)
        low_bytes = -(-self.n * self.low_bits // 8)
        at = _SEQUENCE.size
        self._low = np.frombuffer(data, np.uint8, low_bytes, at)
        self._high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        self._samples = np.frombuffer(data, "<u4", -(-self.n // _SAMPLE), at + low_bytes + high_bytes)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """The bytes of the sequence; they take about 2 + log2(largest / count) bits a value."""
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        values = values.astype(np.uint64)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        parts = [np.packbits(low.ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(),
                 ones[::_SAMPLE].astype("<u4").tobytes()]
        size = _SEQUENCE.size + sum(map(len, parts))
        return _SEQUENCE.pack(size, n, low_bits, len(parts[1])) + b"".join(parts)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.unpackbits(self._low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (ones << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """The ``i``-th value, from the nearest stored position on."""
        at, left = int(self._samples[i // _SAMPLE]), i % _SAMPLE
        byte = at // 8
        bits = int(self._high[byte]) >> at % 8 << at % 8
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = int(self._high[byte])
        for _ in range(left):
            bits &= bits - 1
        position = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        low = int.from_bytes(self._low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little") >> first % 8
        return position - i << self.low_bits | low & (1 << self.low_bits) - 1


class Segment:
    """The documents of one segment; ``tokens(i)`` reads the ids of the ``i``-th."""

    def __init__(self, data: memoryview) -> None:
        magic, self.n, self.unnamed, self.least, count, width = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self.names = EliasFano(data[_HEADER.size:])
        at = _HEADER.size + self.names.bytes
        self.ends = EliasFano(data[at:])
        at += self.ends.bytes
        self.ids = np.frombuffer(data, f"<u{width}", count, at)
        self.bytes = at + count * width + len(_END_MARK)

    @staticmethod
    def encode(doc_ids: np.ndarray, unnamed: int, counts: np.ndarray, ids: np.ndarray) -> bytes:
        """A segment of documents in ascending order, the first ``unnamed`` of them without an id."""
        named = doc_ids[unnamed:]
        least = int(named[0]) if len(named) else 0
        head = _HEADER.pack(_MAGIC, len(doc_ids), unnamed, least, len(ids), ids.itemsize)
        return head + EliasFano.encode(named - least) + EliasFano.encode(np.cumsum(counts)) + ids.tobytes()

    def doc_ids(self) -> list[int | None]:
        """The document ids, None where there is none."""
        return [None] * self.unnamed + (self.names.values() + self.least).tolist()

    def tokens(self, i: int) -> np.ndarray:
        """Token ids of the ``i``-th document."""
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


def read_segments(content: bytes | memoryview) -> Iterator[Segment]:
    """The segments of one file."""
    view, at = memoryview(content), 0
    while at < len(content):
        segment = Segment(view[at:])
        yield segment
        at += segment.bytes


_ENCODERS: dict[str, LowerCaseEncoder] = {}


def _segments(tokenizer: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = LowerCaseEncoder(tokenizer)
        encoder = _ENCODERS[tokenizer]
        for batch in batches:
            for rows in W.slices(batch, "text", SLICE_BYTES):
                ids, counts = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                names = rows.column("id")
                segment = Segment.encode(np.asarray(names.fill_null(0)), names.null_count, counts + 1, ids)
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], names=["segment"])

    return run


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            before = 0
            for segment in read_segments(memoryview(content.as_buffer())):
                ends = segment.ends.values()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                ids = segment.ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * segment.n, pa.string()), pa.array(segment.doc_ids(), pa.int64()),
                     pa.array(starts + before), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["file", "id", "start", "n_tokens", "ids_crc32"])
                before += len(ids)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, each followed by ``end_id``, into files under ``path``, in ascending id order.

    ``tokenizer`` is a tokenizers JSON file of the kind that ``LowerCaseEncoder`` handles, at the same path on
    every machine. Null and empty texts have the end id only. Rows without an id come first; rows that
    repeat an id are all stored, next to each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(partitions(docs), "id").sortWithinPartitions("id", F.xxhash64("text"))
    segments = ordered.mapInArrow(_segments(tokenizer, end_id), "segment binary").select(F.col("segment").cast("string").alias("value"))
    with small_batches(docs.sparkSession):
        segments.write.option("lineSep", _END_MARK).option("maxRecordsPerFile", _FILE_SEGMENTS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    rows = stored(spark.read.format("binaryFile").load(path).select("path", "content")
                  .mapInArrow(_documents, "file string, id long, start long, n_tokens long, ids_crc32 long"), "token_bounds")
    # Spark names files by task, then by file of the task.
    number = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"part-(\d+)", r"-c(\d+)")]
    before = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
             .select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return rows.join(files, "file").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files in a new folder and report every document as read back.

    The tokenizer file defaults to the one in the folder that TOKENIZER_DIR names.
    """
    path = new_job_dir(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path).withColumnRenamed("id", "doc_id")
