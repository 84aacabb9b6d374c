"""Resampling against a plain version, and the table that interns n-grams."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from courtside.llm.resampling import NgramTable, resample
from courtside.llm.text_arrays import text_chunks
from tests.llm.documents import ODD_TEXTS, SYLLABLES, frame, prose


def features(text, max_words):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, max_words, percent):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    found = {i: features(t, max_words) for i, t in docs}
    source = Counter(bucket(f) for _, own in found.values() for f in own)
    aim = Counter(bucket(f) for t in target for f in features(t, max_words)[1])
    s, t = source.total() + 10_000, aim.total() + 10_000
    rows = {}
    for i, (words, own) in found.items():
        gains = [math.floor(1000 * math.log((aim[b] + 1) * s / ((source[b] + 1) * t))) for b in map(bucket, own)]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    drawable = sorted((i for i, (words, _) in found.items() if words >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(drawable[:percent * len(drawable) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_same_as_plain_version(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.choice(["aa", "bb", "cc"]), rng.randint(1, 90)) for _ in range(150)] + ODD_TEXTS
    target = [prose(rng, "bb", 40) for _ in range(5)] + [None, ""]
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for max_words in (1, 2):
        found = resample(docs, aim, percent=30, max_words=max_words).collect()
        assert {r.doc_id: tuple(r[1:]) for r in found} == plain(list(enumerate(texts)), target, max_words, 30)


def test_draws_what_resembles_the_target(spark):
    rng = random.Random(9)
    common = {0: SYLLABLES["cc"], 1: SYLLABLES["aa"]}
    docs = [(i, " ".join(rng.choices(common[i % 2], k=60)), None, None) for i in range(200)]
    aim = spark.createDataFrame([(" ".join(rng.choices(common[0], k=400)),)], "text string")
    drawn = [r.doc_id for r in resample(frame(spark, docs), aim, percent=25).collect() if r.rank]
    assert len(drawn) == 50 and sum(i % 2 == 0 for i in drawn) >= 45


def test_null_and_repeated_keys_and_empty_tables(spark):
    text = "some words " * 20
    docs = frame(spark, [(1, text, None, None), (1, text, None, None), (None, text, None, None)])
    rows = resample(docs, docs, percent=100).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3]
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    assert resample(frame(spark, []), docs).collect() == []
    assert {r.weight for r in resample(docs, frame(spark, [])).collect()} <= set(range(-20_000, 0))


def test_table_tells_equal_hashes_apart():
    """N-grams whose hashes are all the same still get a slot each."""
    text = "one two three one two one"
    data = np.frombuffer(text.encode(), np.uint8)
    starts, sizes = np.array([0, 4, 8, 14, 18, 22]), np.array([3, 3, 5, 3, 3, 3])
    slots, owner = NgramTable._intern(data, starts, sizes, np.full(6, 5, np.uint64))
    assert slots[0] == slots[3] == slots[5] and slots[1] == slots[4]
    assert len(set(slots.tolist())) == 3 == (owner >= 0).sum()


def test_table_counts():
    (chunk,) = text_chunks(pa.array(["b a b", None, "a"]))
    with np.errstate(over="ignore"):
        table = NgramTable.of(chunk, 1, 100)
    assert sorted(table.count[table.count > 0]) == [2, 2]
    assert table.rows.tolist() == [0, 0, 0, 2] and table.words.tolist() == [3, 0, 1]
