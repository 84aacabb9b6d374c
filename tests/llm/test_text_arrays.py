import random
import re

import numpy as np
import pyarrow as pa
import pytest

from courtside.llm.text_arrays import find_words, lower_ascii, row_shingles, span_hashes, text_chunks

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(autouse=True)
def wrapping():
    with np.errstate(over="ignore"):
        yield


def texts():
    rng = random.Random(5)
    # control characters and wide spaces are no word borders but 0x09-0x0D are
    alphabet = "aB é  \x1c\t\n漢😀."
    return [None, "", " ", *("".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(300)), "y" * 5000]


@pytest.mark.parametrize("max_bytes", [1, 100, 1 << 20])
def test_words_match_the_pattern(max_bytes):
    rows = texts()
    column = pa.array(["skipped", *rows]).slice(1)
    seen = 0
    for chunk in text_chunks(column, max_bytes):
        words = find_words(chunk)
        raw = chunk.data.tobytes()
        found = [raw[a:b].decode() for a, b in zip(words.starts, words.ends)]
        want = [re.findall(WORD, rows[chunk.first + i] or "") for i in range(chunk.rows)]
        assert found == [w for own in want for w in own]
        assert words.counts.tolist() == [len(own) for own in want]
        seen += chunk.rows
    assert seen == len(rows)


def test_hashes_tell_words_apart_wherever_they_stand():
    rows = ["ab ba ab abc", "ba", "AB c", "a" * 3000 + " " + "a" * 3001]
    (chunk,) = text_chunks(pa.array(rows))
    words = find_words(chunk)
    hashes = span_hashes(lower_ascii(chunk.data), words.starts, words.ends)
    raw = lower_ascii(chunk.data).tobytes()
    names = [raw[a:b] for a, b in zip(words.starts, words.ends)]
    assert len(set(hashes.tolist())) == len(set(names))
    assert len(set(zip(hashes.tolist(), names))) == len(set(names))


def test_shingles_are_the_distinct_runs():
    rng = random.Random(1)
    rows = [" ".join(rng.choices("abc", k=n)) for n in (0, 1, 4, 5, 6, 80)]
    (chunk,) = text_chunks(pa.array(rows))
    words = find_words(chunk)
    sets = row_shingles(span_hashes(chunk.data, words.starts, words.ends), words.row_ends, 5)
    for text, own in zip(rows, sets):
        w = text.split()
        assert len(own) == len({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
