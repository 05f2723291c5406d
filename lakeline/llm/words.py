"""Words of whole text columns as NumPy arrays over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A null text has no words. Texts of one batch are
handled together, in slices of bounded size, so no work is done per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[ord(c) for c in SPACE_CHARS]] = True

# Bytes of text handled at a time; a longer text is handled on its own.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_KEYS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LONG_WORD = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def make_texts(data: np.ndarray, offsets: np.ndarray, like: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts from their bytes and starts, null where ``like`` is null."""
    made = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64).tobytes()),
                                            pa.py_buffer(data.tobytes())).cast(like.type)
    if isinstance(like, pa.ChunkedArray):
        like = pa.concat_arrays(like.chunks) if like.num_chunks else pa.array([], like.type)
    return pc.if_else(pc.is_null(like), pa.scalar(None, like.type), made)


def slices(rows: pa.Table | pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator:
    """Cut ``rows`` into consecutive parts of at most ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(rows.column(text)), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    at = 0
    while at < rows.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield rows.slice(at, upto - at)
        at = upto


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end).

    ``between`` marks the bytes that separate words.
    """
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def without_words(data: np.ndarray, offsets: np.ndarray, opens: np.ndarray, first: np.ndarray, gone: np.ndarray,
                  like: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts without the words marked in ``gone``, each cut up to where the next word of its text begins."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    upto = np.minimum(np.append(opens[1:], len(data))[:len(opens)], offsets[text + 1])
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, opens[gone], 1)
    np.add.at(edges, upto[gone], -1)
    stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
    return make_texts(data[stays], np.concatenate([[0], np.cumsum(stays)])[offsets], like)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, equal on all machines and in all runs."""
    lengths = ends - starts
    hashes = np.zeros(len(starts), np.uint64)
    open_words, at = np.flatnonzero(lengths > 0), starts
    for k in range(_LONG_WORD):
        if k:
            open_words = open_words[lengths[open_words] > k]
        if not len(open_words):
            break
        hashes[open_words] = hashes[open_words] * _BASE + _BYTE_KEYS[data[at[open_words] + k]]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return mix(hashes)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all windows of ``size`` words that lie within one text.

    Returns the hashes, the text of each window and its first word's place in the text.
    """
    count = np.maximum(np.diff(first) - (size - 1), 0)
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    if not len(text):
        return np.zeros(0, np.uint64), text, place
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        rolled *= _BASE
        rolled += words[k:k + len(rolled)]
    return rolled[first[text] + place], text, place


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first: equal high bytes then compress away in a shuffle."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes() if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The integers of type ``kind`` that ``pack`` stored."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def expand(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges [low, high), and the range that each one belongs to."""
    count = highs - lows
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + lows[owner], owner
