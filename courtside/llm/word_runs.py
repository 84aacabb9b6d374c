"""Runs of consecutive words as byte strings: their spans and their XXH64.

The words of a chunk are written one after the other with a single space in
between, so that any run of them is one span of bytes, the same that joining
the words would give.
"""

from __future__ import annotations

import numpy as np
import xxhash

from courtside.llm.text_arrays import SPACES, TextChunk, Words, find_words, lower_ascii

# The primes of XXH64
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def joined_words(chunk: TextChunk, blank: np.ndarray = SPACES) -> tuple[np.ndarray, Words]:
    """The chunk's words in lower case (A-Z only), each followed by a space,
    and where they are in that array. ``blank`` tells for every byte whether
    it separates words."""
    words = find_words(chunk, blank)
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes + 1) - 1
    data = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    place = np.ones(len(data), bool)
    place[ends] = False
    data[place] = lower_ascii(chunk.data[~blank[chunk.data]])
    return data, Words(ends - sizes, ends, words.row_ends)


def word_runs(words: Words, size: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of all runs of ``size`` words. With ``whole``, a
    row with fewer words has one run, all of them."""
    row = words.rows
    first = np.arange(len(row))
    last = first + size
    end = words.row_ends[1:][row]
    held = last <= end
    if whole:
        held |= first == words.row_ends[:-1][row]
        last = np.minimum(last, end)
    return words.starts[first[held]], words.ends[last[held] - 1], row[held]


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of each byte span. Spans may overlap.

    Spans under 32 bytes, nearly all, take the same few steps and go through
    them together; the others are hashed one by one.
    """
    size = ends - starts
    short = np.flatnonzero(size < 32)
    at, left = starts[short], size[short]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ascontiguousarray(np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)))
    h = np.uint64(seed) + P5 + left.astype(np.uint64)
    for _ in range(3):
        on = np.flatnonzero(left >= 8)
        lane = _turned(eight[at[on]] * P2, 31) * P1
        h[on] = _turned(h[on] ^ lane, 27) * P1 + P4
        at[on] += 8
        left[on] -= 8
    on = np.flatnonzero(left >= 4)
    h[on] = _turned(h[on] ^ (eight[at[on]] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
    at[on] += 4
    left[on] -= 4
    for k in range(3):
        on = np.flatnonzero(left > k)
        h[on] = _turned(h[on] ^ padded[at[on] + k].astype(np.uint64) * P5, 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    out = np.empty(len(starts), np.uint64)
    out[short] = h ^ (h >> np.uint64(32))
    long = np.flatnonzero(size >= 32)
    if len(long):
        raw = data.tobytes()
        out[long] = [xxhash.xxh64_intdigest(raw[a:b], seed)
                     for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    return out
