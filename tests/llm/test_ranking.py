"""Ranked search against a plain version."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from courtside.llm import ranking
from courtside.llm.ranking import rank_documents
from tests.llm.documents import ODD_TEXTS, frame, prose


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain(items, docs, k):
    own = {i: terms(t) for i, t in docs}
    length = {i: c.total() for i, c in own.items()}
    count, total = sum(n > 0 for n in length.values()), sum(length.values())
    holders = defaultdict(list)
    for i, found in own.items():
        for term, often in found.items():
            holders[term].append((i, often))
    rows = []
    for item, text in items:
        scores = Counter()
        for term, times in terms(text).items():
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * len(holders[term]) + 1)))
            for i, tf in holders[term]:
                m = 25 + 75 * length[i] * count // total
                scores[i] += times * weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("small", [False, True])
def test_same_as_plain_version(spark, monkeypatch, small):
    """Also with bundles, shards and passes so small that there are several."""
    if small:
        for name, value in {"BUNDLE_ITEMS": 7, "SHARD_DOCS": 40, "PASS_TERMS": 300}.items():
            monkeypatch.setattr(ranking, name, value)
    rng = random.Random(21)
    texts = [prose(rng, rng.choice(["aa", "bb"]), rng.randint(1, 60)) for _ in range(180)]
    texts += texts[:20] + ODD_TEXTS
    items = [(i, rng.choice(texts[:150]) + " " + prose(rng, "aa", 5)) for i in range(20)]
    items += [(20, None), (21, "%% ..."), (22, "nowhere-found"), (23, "word word x")]
    found = rank_documents(spark.createDataFrame(items, "item_id long, text string"),
                           frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), k=6)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(items, list(enumerate(texts)), 6)


def test_null_and_repeated_keys_and_empty_tables(spark):
    docs = frame(spark, [(2, "a b", None, None), (2, "a b", None, None), (None, "a b", None, None), (1, "a b", None, None),
                         (5, "c", None, None), (6, "d", None, None), (7, "e f", None, None), (8, "g", None, None)])
    items = spark.createDataFrame([(1, "A"), (1, "a"), (None, "a")], "item_id long, text string")
    rows = rank_documents(items, docs).collect()
    assert len(rows) == 12 and len({r.score for r in rows}) == 1
    assert [r.doc_id for r in sorted(rows, key=lambda r: r["rank"]) if r.item_id is None] == [1, 2, 2, None]
    assert rank_documents(items.limit(0), docs).collect() == []
    assert rank_documents(items, frame(spark, [])).collect() == []
