"""Tokenizers that encode a corpus word by word and remember the words.

Most words of a corpus occur many times, and the tokenizers used here never join
text across the borders of a word, so each distinct word is encoded once per process.
"""

from __future__ import annotations

import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeline.llm import words as W

# Bytes of text encoded at a time: the arrays made on the way take about 50 times as much memory.
SLICE_BYTES = 1 << 20


class WordMemory:
    """Token ids of the words seen so far, in sorted arrays; it starts anew when it holds ``most_words``."""

    most_words = 500_000

    def __init__(self, id_type: type) -> None:
        self._type = id_type
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int32)
        # The word of slot k has the ids from _ends[k] up to _ends[k + 1].
        self._ends = np.zeros(1, np.int64)
        self._ids = np.zeros(0, self._type)

    def encode_words(self, texts: list[str]) -> list[list[int]]:
        """Token ids of words not seen before."""
        raise NotImplementedError

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self.encode_words(texts)
        places = np.searchsorted(self._hashes, hashes)
        self._slots = np.insert(self._slots, places, np.arange(len(self._hashes), len(self._hashes) + len(found)))
        self._hashes = np.insert(self._hashes, places, hashes)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(x) for x in found])])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), self._type)])

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at these bytes in a row, and how many each text has; texts begin at ``offsets``."""
        hashes, examples, which = np.unique(W.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > self.most_words:
            self._forget()
        new = ~np.isin(hashes, self._hashes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[examples[new]], ends[examples[new]], strict=True)])
        slot = self._slots[np.searchsorted(self._hashes, hashes)][which]
        lows, highs = self._ends[slot], self._ends[slot + 1]
        places, _ = W.expand(lows, highs)
        total = np.concatenate([[0], np.cumsum(highs - lows)])
        return self._ids[places], np.diff(total[np.searchsorted(starts, offsets)])


def _byte_chars() -> dict[int, int]:
    """Byte-level BPE writes each byte as a printable character: itself, or the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


class LowerCaseEncoder(WordMemory):
    """For byte-level tokenizers that drop white space, lower the case and split words from marks.

    Words that only differ in case, or in one closing punctuation mark, share their encoding.
    """

    _lower = np.arange(256, dtype=np.uint8)
    _lower[65:91] += 32
    _letter = np.zeros(256, bool)
    _letter[97:123] = True
    _closing = np.zeros(256, bool)
    _closing[list(b".,;:!?")] = True
    _chars = _byte_chars()

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        super().__init__(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def encode_words(self, texts: list[str]) -> list[list[int]]:
        """A word of small letters alone is one unit for the model; the others go through the whole tokenizer."""
        out: list = [None] * len(texts)
        rest = []
        tokenize = self.tokenizer.model.tokenize
        for k, text in enumerate(texts):
            if text.isalpha() and text == text.lower() and (text.isascii() or unicodedata.is_normalized("NFC", text)):
                out[k] = [t.id for t in tokenize(text.encode().decode("latin-1").translate(self._chars))]
            else:
                rest.append(k)
        for k, found in zip(rest, self.tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False), strict=True):
            out[k] = found.ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        data, offsets = W.text_buffer(texts)
        if b"<|" not in data.tobytes():  # special tokens are found before the case is lowered
            # So are accents joined to their letters, and some only join small ones.
            accented = np.append(data[1:] > 127, False)[:len(data)]
            data = np.where(accented, data, self._lower[data])
        starts, ends, _ = W.word_spans(data, offsets)
        marked = (ends - starts > 1) & self._closing[data[ends - 1]] & self._letter[data[np.maximum(ends - 2, 0)]]
        marks = ends[marked] - 1
        return self.lookup(data, np.sort(np.concatenate([starts, marks])), np.sort(np.concatenate([ends, marks])), offsets)


class PieceEncoder(WordMemory):
    """For SentencePiece models that keep every character and whose pieces have spaces at their start only."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        super().__init__(np.int32)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces) or self.model.normalize(" a  b ") != "▁▁a▁▁b▁":
            raise ValueError("the model's pieces cross words, or it changes white space")
        self._bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i)
                       else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode_words(self, texts: list[str]) -> list[list[int]]:
        """Words come with the spaces before them, one of which the model adds itself."""
        blank = [k for k, text in enumerate(texts) if not text.strip(" ")]
        out = self.model.encode([text[1:] for text in texts], num_threads=1)
        one = len(self.model.encode("a"))
        for k in blank:
            out[k] = self.model.encode("a" + texts[k])[one:]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        # The model writes spaces as this character, so it cannot tell the two apart.
        data, offsets = W.text_buffer(pc.replace_substring(texts, "▁", " "))
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.searchsorted(filled, np.arange(len(offsets)))
        opens = data == 32
        opens[1:] &= data[:-1] != 32
        opens[offsets[:-1][filled]] = True
        starts = np.flatnonzero(opens)
        return self.lookup(data, starts, np.append(starts[1:], len(data))[:len(starts)], offsets)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts in a row, and where each one starts."""
        if not hasattr(self, "_flat"):
            self._flat = np.frombuffer(b"".join(self._bytes), np.uint8)
            self._stops = np.cumsum([len(b) for b in self._bytes])
        highs = self._stops[ids]
        lows = np.where(ids > 0, self._stops[ids - 1], 0)
        places, _ = W.expand(lows, highs)
        total = np.concatenate([[0], np.cumsum(highs - lows)])
        offsets = total[np.concatenate([[0], np.cumsum(counts)])]
        data = self._flat[places]
        # The model put one space before each text.
        spaced = offsets[:-1][np.diff(offsets) > 0]
        spaced = spaced[data[spaced] == 32]
        return np.delete(data, spaced), offsets - np.searchsorted(spaced, offsets)
