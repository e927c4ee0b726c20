"""Words, hashes and shingles of many texts at once, as NumPy arrays over Arrow memory.

Executor-side helpers: a task hands over one Arrow column of texts and gets flat
arrays for all of them, so no Python code runs per word. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_BYTES = 4 << 20

_MUL = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_TAIL = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def small_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64, n + 1, texts.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mapped(data: np.ndarray, table: bytes) -> np.ndarray:
    """``data`` with every byte replaced by its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def table_of(inside: bytes, value: int = 1, other: int = 0) -> bytes:
    """A byte table that marks the bytes of ``inside``."""
    return bytes(value if b in inside else other for b in range(256))


@dataclass
class Spans:
    """Tokens of a block of texts: bytes ``data[start:end]``; text ``i`` has tokens ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def owner(self) -> np.ndarray:
        """The text of each token."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def strings(self, which: np.ndarray) -> list[bytes]:
        return [self.data[a:b].tobytes() for a, b in zip(self.start[which].tolist(), self.end[which].tolist(), strict=True)]


def spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Spans:
    """Runs of bytes of one ``kind`` above 0; a run ends where its text ends."""
    n = len(data)
    before = np.zeros(n, kind.dtype)
    before[1:] = kind[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    before[edges] = 0
    after = np.zeros(n, kind.dtype)
    after[:-1] = kind[1:]
    after[edges[edges > 0] - 1] = 0
    start = np.flatnonzero((kind != before) & (kind > 0))
    end = np.flatnonzero((kind != after) & (kind > 0)) + 1
    return Spans(data, start, end, np.searchsorted(start, offsets))


_NOT_WHITE = table_of(WHITE, 0, 1)


def words(texts: pa.Array, lower: bool = True) -> Spans:
    """The words of each text: runs of anything but white space, A-Z lower-cased on request."""
    data, offsets = text_bytes(texts)
    if lower:
        data = mapped(data, LOWER)
    return spans(data, offsets, mapped(data, _NOT_WHITE))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers; equal inputs give equal outputs, and no two inputs the same."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight at a time."""
    padded = np.zeros(len(data) + 16, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 8,), np.uint64, padded, strides=(1,))
    length = end - start
    out = (length.astype(np.uint64) + np.uint64(1)) * _MUL
    live = np.arange(len(start))
    at = 0
    while len(live):
        left = length[live] - at
        piece = eight[start[live] + at] & _TAIL[np.minimum(left, 8)]
        out[live] = mix(out[live] ^ piece) * _MUL
        live = live[left > 8]
        at += 8
    return mix(out)


def shingles(tokens: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive tokens of a text, and where each text's begin.

    A text with fewer tokens has one shingle of them all; one without tokens has none.
    """
    count = np.diff(first)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    if not len(tokens):
        return np.zeros(0, np.uint64), begin
    at = np.repeat(first[:-1] - begin[:-1], made) + np.arange(begin[-1])
    length = np.repeat(np.minimum(count, size), made)
    out = length.astype(np.uint64)
    padded = np.concatenate([tokens, np.zeros(size, np.uint64)])
    for k in range(size):
        out = np.where(length > k, (out ^ padded[at + k]) * _MUL + np.uint64(k + 1), out)
        out ^= out >> np.uint64(29)
    return mix(out), begin


def distinct_per_text(values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted without repeats, and where each text's begin."""
    sets = [np.unique(values[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else values[:0]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed numbers, which Spark can hold."""
    return x.view(np.int64)
