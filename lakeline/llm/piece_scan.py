"""Byte-pair encoding of giant texts in chunks, by a parallel scan.

A sequence of pieces is the encoding of a text exactly if each two neighbours are the encoding of
their joint text. Encoding is then a search for the one allowed path through a text, with a
score of 0 for allowed neighbours and minus infinity for others, and paths combine
like matrices over maximum and plus. The state at a border between chunks is the piece that covers
the last character before it. Each chunk yields the matrix of which states lead to which; the
matrices of a text are combined in order, which fixes the state at every border, and
each chunk is then traced back on its own.
"""

from __future__ import annotations

import numpy as np
from sentencepiece import SentencePieceProcessor

# A state: where the covering piece begins and ends, counted from the border.
State = tuple[int, int]
START: State = (0, 0)

MOST_PAIRS = 200_000


class ChunkScanner:
    """Finds allowed paths of pieces through a chunk of normalized text."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in normal}
        self.longest = max(map(len, self.ids))
        self._pairs: dict[tuple[str, str], bool] = {}  # starts anew when it holds ``MOST_PAIRS``
        self._whole: dict[str, bool] = {}  # no larger than the vocabulary

    def merge(self, text: str) -> list[str]:
        """The encoding of a short text: join the best-scored neighbours, the first of equals, until none fit."""
        parts = list(text)
        while True:
            fits = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not fits:
                return parts
            k = min(fits)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def allowed(self, a: str, b: str) -> bool:
        """Whether the pieces ``a`` and ``b`` may follow each other."""
        if (a, b) not in self._pairs:
            if len(self._pairs) >= MOST_PAIRS:
                self._pairs.clear()
            self._pairs[a, b] = not a or self.merge(a + b) == [a, b]
        return self._pairs[a, b]

    def pieces_at(self, text: str, at: int) -> list[str]:
        """The pieces that may begin at ``at``; a character without a piece stands for itself."""
        out = [text[at]]
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            piece = text[at:end]
            if piece in self.ids:
                if piece not in self._whole:
                    self._whole[piece] = self.merge(piece) == [piece]
                if self._whole[piece]:
                    out.append(piece)
        return out

    def _paths(self, text: str, begin: int, end: int, entries: list[State]) -> tuple[list[dict[str, int]], dict[State, int]]:
        """Which entries (bits) reach each piece, by where it ends, and which reach each state at ``end``."""
        ending: list[dict[str, int]] = [{} for _ in range(len(text) + 1)]
        leaving: dict[State, int] = {}
        for bit, (low, high) in enumerate(entries):
            piece = text[begin + low:begin + high]
            if begin + high >= end:  # the piece covers the whole chunk
                leaving[begin + low - end, begin + high - end] = 1 << bit
            else:
                ending[begin + high][piece] = ending[begin + high].get(piece, 0) | 1 << bit
        for at in range(begin, end):
            before = ending[at]
            if not before:
                continue
            for piece in self.pieces_at(text, at):
                reach = 0
                for last, bits in before.items():
                    if self.allowed(last, piece):
                        reach |= bits
                if reach:
                    stop = at + len(piece)
                    ending[stop][piece] = ending[stop].get(piece, 0) | reach
                    if stop >= end:
                        leaving[at - end, stop - end] = leaving.get((at - end, stop - end), 0) | reach
        return ending, leaving

    def entries(self, text: str, begin: int) -> list[State]:
        """All states possible at ``begin``."""
        if begin == 0:
            return [START]
        return [(low - begin, low + len(piece) - begin) for low in range(max(0, begin - self.longest), begin)
                for piece in self.pieces_at(text, low) if low + len(piece) >= begin]

    def matrix(self, text: str, begin: int, end: int) -> list[tuple[State, State]]:
        """The allowed (entry, exit) states of the chunk from ``begin`` to ``end``; ``text`` reaches beyond both."""
        entries = self.entries(text, begin)
        _, leaving = self._paths(text, begin, end, entries)
        return [(entry, state) for state, bits in leaving.items() for k, entry in enumerate(entries) if bits >> k & 1]

    def trace(self, text: str, begin: int, end: int, entry: State, leave: State) -> list[int]:
        """Token ids of the pieces after ``entry``'s up to and including ``leave``'s."""
        first = begin + entry[1]
        if first >= end:
            return []
        ending, _ = self._paths(text, begin, end, [entry])
        stop, low = end + leave[1], end + leave[0]
        pieces = [text[low:stop]]
        while low > first:
            last = next(p for p in ending[low] if self.allowed(p, pieces[-1]))
            pieces.append(last)
            low -= len(last)
        return [i for piece in reversed(pieces) for i in self._token_ids(piece)]

    def _token_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]


def combine(a: list[tuple[State, State]], b: list[tuple[State, State]]) -> list[tuple[State, State]]:
    """The matrix of two neighbouring chunks, from those of each."""
    after: dict[State, set[State]] = {}
    for entry, leave in b:
        after.setdefault(entry, set()).add(leave)
    return sorted({(entry, leave) for entry, middle in a for leave in after.get(middle, ())})


def border_states(matrices: list[list[tuple[State, State]]]) -> list[State]:
    """The state at the start and after every chunk of a text whose last piece ends with it."""
    prefixes = []
    for matrix in matrices:
        prefixes.append(combine(prefixes[-1], matrix) if prefixes else [pair for pair in matrix if pair[0] == START])
    state = next(leave for _, leave in prefixes[-1] if leave[1] == 0)
    states = [state]
    for k in range(len(matrices) - 1, 0, -1):
        reached = {leave for _, leave in prefixes[k - 1]}
        state = next(entry for entry, leave in matrices[k] if leave == state and entry in reached)
        states.append(state)
    return [START, *reversed(states)]


def pack_states(states: list[State]) -> bytes:
    """States as bytes."""
    return np.array(states, "<i4").tobytes()


def unpack_states(data: bytes) -> list[State]:
    """The states that ``pack_states`` stored."""
    return [tuple(x) for x in np.frombuffer(data, "<i4").reshape(-1, 2).tolist()]
