"""Whole columns of text as numpy arrays: word boundaries, word hashes and
word shingles of every row at once.

Python workers receive text as Arrow batches. These helpers read the batch's
own buffers, so no Python string is made and a word costs a few array passes
instead of a function call. Words are maximal runs of characters other than
space and the controls 0x09-0x0D; those are single bytes in UTF-8, so words
can be found in the encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; bounds the memory of a task whatever the
# size of its input. One text larger than this is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but digits and letters: cuts text into plain terms
SIGNS = np.zeros(256, bool)
SIGNS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return table


@dataclass
class TextChunk:
    """Texts of rows ``first`` to ``first + rows`` of a batch as one array of
    UTF-8 bytes; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut an Arrow text column into chunks of whole texts. Null is empty."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    _, ends, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(ends, width)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, int(offsets[first]) + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first:last + 1].astype(np.int64)
        yield TextChunk(first, data[part[0]:part[-1]], part - part[0])
        first = last


@dataclass
class Words:
    """Words of a chunk: byte spans, and the row of each. ``row_ends`` has
    the number of words up to the start of each row, and the total."""

    starts: np.ndarray
    ends: np.ndarray
    row_ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_ends)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_ends) - 1), self.counts)


def find_words(chunk: TextChunk, blank: np.ndarray = SPACES) -> Words:
    """The words of each text; a word never runs over into the next text.
    ``blank`` tells for every byte whether it separates words."""
    size = len(chunk.data)
    inside = ~blank[chunk.data]
    border = np.zeros(size + 1, bool)
    border[chunk.offsets] = True
    border[0] = border[size] = True
    outside = np.ones(size + 2, bool)
    outside[1:-1] = ~inside
    starts = np.flatnonzero(inside & (outside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside & (outside[2:] | border[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span (spans ascend and do not overlap).

    Spans are differences of a running polynomial sum, shifted back to the
    start of the span, so the cost does not depend on their number.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        last = max(int(np.searchsorted(ends, begin + CHUNK_BYTES, side="right")), done + 1)
        part = data[begin:ends[last - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(part))[:len(part)],
                  out=total[1:])
        s, e = starts[done:last] - begin, ends[done:last] - begin
        raw = (total[e] - total[s]) * _power_table(_BASE_INVERSE, len(part) + 1)[s]
        out[done:last] = mix(raw + (e - s).astype(np.uint64) * _SHINGLE_BASE)
        done = last
    return out


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def row_shingles(words: np.ndarray, row_ends: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``size`` consecutive words.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    n = max(len(words) - size + 1, 0)
    rolled = np.full(n, np.uint64(size), np.uint64)
    for k in range(size):
        rolled = rolled * _SHINGLE_BASE + words[k:k + n]
    rolled = mix(rolled)
    out = []
    for a, b in zip(row_ends[:-1].tolist(), row_ends[1:].tolist()):
        if b - a >= size:
            hashes = np.sort(rolled[a:b - size + 1])
            keep = np.empty(len(hashes), bool)
            keep[0] = True
            np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
            out.append(hashes[keep])
        elif b > a:
            whole = np.full(1, np.uint64(b - a), np.uint64)
            for k in range(a, b):
                whole = whole * _SHINGLE_BASE + words[k]
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
