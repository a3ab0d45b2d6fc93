"""Words, word hashes and shingles of whole Arrow string columns, computed with numpy.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. All of these are single bytes in UTF-8, so texts are split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BYTE = np.ones(256, np.uint8)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = 0
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
_PLACES = np.array(
    [0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    np.uint64,
)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Chunk:
    """Consecutive rows of a string column: their bytes and where each row begins and ends."""

    first: int
    data: np.ndarray
    at: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.at) - 1


@dataclass
class Words:
    """Byte spans of all words of a chunk; row ``i`` owns words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into runs of rows of about ``size`` bytes; a longer row stays whole.

    A null row counts as an empty one.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield Chunk(i, raw[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


def pieces(column: pa.Array, word_byte: np.ndarray = _WORD_BYTE, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Like ``chunks``, but a row longer than ``size`` comes in several pieces, cut between words.

    Each piece is a chunk of one row with the same ``first``. A word longer than ``size`` stays whole.
    """
    for chunk in chunks(column, size):
        data = chunk.data
        while chunk.rows == 1 and len(data) > size:
            gaps = np.flatnonzero(word_byte[data[:size]] == 0)
            cut = int(gaps[-1]) + 1 if len(gaps) else size + int(np.argmin(word_byte[data[size:]]))
            if word_byte[data[cut - 1]] and word_byte[data[cut]]:
                break
            yield Chunk(chunk.first, data[:cut], np.array([0, cut]))
            data = data[cut:]
        yield Chunk(chunk.first, data, np.array([0, len(data)])) if chunk.rows == 1 else chunk


def split_words(chunk: Chunk, word_byte: np.ndarray = _WORD_BYTE) -> Words:
    """Find the words of every row of a chunk; ``word_byte`` marks the bytes that words consist of."""
    n = len(chunk.data)
    inside = word_byte[chunk.data]
    edge = np.zeros(n + 1, np.uint8)
    edge[1:] = inside
    edge[chunk.at] = 0
    start = np.flatnonzero(inside > edge[:n])
    edge = np.zeros(n + 1, np.uint8)
    edge[:n] = inside
    edge[chunk.at] = 0
    end = np.flatnonzero(inside > edge[1:]) + 1
    return Words(start, end, np.searchsorted(start, chunk.at))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(21, int(n).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            tables.append(np.multiply.accumulate(p))
        _powers.clear()
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over the bytes."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def shingle_hashes(words: Words, hashes: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles and each row's range in them.

    A row with fewer words has its whole word sequence as its one shingle; a row without words
    has none.
    """
    counts = words.counts
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.zeros(len(n) + 1, np.int64)
    np.cumsum(n, out=first[1:])
    row = np.repeat(np.arange(len(n)), n)
    begin = words.first[row] + np.arange(first[-1]) - first[row]
    stop = words.first[row + 1]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(begin), np.uint64)
    for k in range(width):
        place = _PLACES[k % len(_PLACES)] + np.uint64(2 * (k // len(_PLACES)))
        out += np.where(begin + k < stop, padded[begin + k], np.uint64(0)) * place
    return mix(out), first


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's position and its sorted distinct shingle hashes, A-Z taken as a-z."""
    for chunk in chunks(column):
        chunk.data = LOWER_ASCII[chunk.data]
        words = split_words(chunk)
        hashes, first = shingle_hashes(words, span_hashes(chunk.data, words.start, words.end), width)
        for i in range(chunk.rows):
            yield chunk.first + i, np.unique(hashes[first[i] : first[i + 1]])
