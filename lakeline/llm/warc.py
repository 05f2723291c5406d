"""WARC archives whose records are compressed with a shared Zstandard dictionary.

A dictionary is built from a bounded sample of the records to archive. Each archive
file starts with it, in a skippable frame, followed by one Zstandard frame per record, so
any record can be read on its own. Records whose payload is already archived become
revisit records, which refer to the first one and carry no payload.

Spark's text writer stores the files, through its commit protocol and on any file system that
Spark reaches. It puts a separator behind every row; an empty skippable frame serves as one.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.tables import stored
from lakeline.session import new_job_dir
from lakeline.sources.tables import read_table

DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 1000
SAMPLE_LONGEST = 64 << 10
SMALLEST_REVISIT = 100
ARCHIVE_BYTES = 16 << 20
LEVEL = 3

_READ_BYTES = 16 << 10

# Magic numbers of the dictionary's frame and of other skippable frames, and an empty one of these.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_SEPARATOR = struct.pack("<II", _SKIPPABLE_MAGIC, 0).decode("ascii")

_RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def _one_line(value: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]+", "%20", value or "")


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the response with its payload, or a revisit with the response's header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {_one_line(url)}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The fields of one record; ``payload`` is None for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "refers_to": number("WARC-Refers-To"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def read_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, decompressed one at a time."""
    view, at, dictionary = memoryview(content), 0, None
    while at < len(content):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == _SKIPPABLE_MAGIC:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if magic == _DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(view[at + 8:at + 8 + size])
            at += 8 + size
            continue
        one = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts = []
        while not one.eof:
            if at >= len(content):
                raise ValueError("the archive ends within a record")
            parts.append(one.decompress(view[at:at + _READ_BYTES]))
            at += min(_READ_BYTES, len(content) - at)
        at -= len(one.unused_data)
        yield read_record(b"".join(parts))


def build_dictionary(records: DataFrame, size: int = DICTIONARY_BYTES, sample: int = SAMPLE_RECORDS) -> bytes:
    """A dictionary from at most ``sample`` records of at most 64 KiB; empty if they are too few to learn from.

    The sample is chosen by a hash of id and URL, before any payload is read.
    """
    keyed = records.withColumn("key", F.xxhash64("page_id", "url"))
    last = keyed.select("key").distinct().orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    rows = (keyed.filter(F.col("key") <= F.lit(last).cast("long"))
            .select("key", "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
            .filter(F.length("payload") <= SAMPLE_LONGEST)
            .groupBy("key").agg(F.min(F.struct("page_id", "url", "payload")).alias("r")).collect())
    texts = [write_record(r.page_id, r.url, bytes(r.payload), "0" * 64, None, "") for _, r in sorted(rows, key=lambda row: row.key)]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress(dictionary: bytes, date: str) -> Callable:
    """Each record as a Zstandard frame of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if learned:
            learned.precompute_compress(level=LEVEL)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_checksum=True)
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("page_id", "url", "payload", "payload_digest", "refers_to")), strict=True)
            frames = []
            for row in rows:
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                frames.append(packer.compress(write_record(page_id, url, payload, digest, refers_to, date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    return run


def _with_dictionary(dictionary: bytes) -> Callable:
    """Each file's frames, behind the dictionary they need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else None
        for batch in batches:
            if head and batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([head], pa.binary())], names=["frame"])
                head = None
            yield batch

    return run


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for record in read_archive(content.as_py()):
                rows.append(record)
                held += len(record["payload"] or b"")
                if held > ARCHIVE_BYTES // 4:
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)
                    rows, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) as ``.warc.zst`` content in files under ``path``.

    Files hold about ``archive_bytes`` of payload. Of pages with the same payload of 100 bytes or more, the one
    with the smallest id becomes the response and the others revisit it. A null html is an empty payload. Rows that
    repeat an id with the same payload are archived alike; a page without an id never becomes a revisit.
    Records are compressed where they are read, so only compressed ones move to the files.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    known = stored(pages.select("page_id", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
                   .select("page_id", F.sha2("payload", 256).alias("digest"), F.length("payload").cast("long").alias("bytes")), "page_digests")
    able = known.filter((F.col("bytes") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull())
    firsts = able.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = (able.join(firsts, "digest").filter("page_id != first")
                .select("page_id", "digest", F.col("first").alias("refers_to")).distinct())
    total = known.agg(F.sum("bytes")).first()[0] or 0
    records = (pages.withColumn("payload", F.encode(F.coalesce("html", F.lit("")), "utf-8"))
               .withColumn("payload_digest", F.sha2("payload", 256)).drop("html")
               .join(revisits.withColumnRenamed("digest", "payload_digest"), ["page_id", "payload_digest"], "left"))
    dictionary = build_dictionary(pages)
    frames = (records.mapInArrow(_compress(dictionary, date), "frame binary")
              .repartition(max(1, -(-total // archive_bytes)), F.xxhash64("frame"))
              .mapInArrow(_with_dictionary(dictionary), "frame binary"))
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records archived under ``path``, one row each; ``payload`` is null for a revisit."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_unpack, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder and report every record as read back."""
    path = new_job_dir(spark, "page_archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
