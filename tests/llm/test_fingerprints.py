"""Fingerprint groups against a plain version, and the index against all
pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from courtside.llm import fingerprints as module
from courtside.llm.fingerprints import GrayIndex, fingerprint_groups, gray_code, near_fingerprints
from tests.llm.documents import ODD_TEXTS, frame, prose


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes):
    """The smallest id reachable from each, by comparing all pairs."""
    least = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a, x in codes.items():
            for b, y in codes.items():
                if least[a] < least[b] and (x ^ y).bit_count() <= 2:
                    least[b], changed = least[a], True
    return least


def test_same_as_plain_version(spark):
    rng = random.Random(12)
    texts = [prose(rng, "aa", rng.randint(1, 400)) for _ in range(60)]
    for _ in range(120):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    texts += ODD_TEXTS + ["a rather-long-first-word and some_more_letters follow here"]
    found = fingerprint_groups(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    codes = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {r.doc_id: r.component_id for r in found} == groups(codes)
    assert len({r.component_id for r in found}) < len(texts) - 20


@pytest.mark.parametrize("block", [8, 8192])
def test_links_of_dense_groups(spark, monkeypatch, block):
    """Codes that share most of their bits, in one block and over many."""
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(13)
    codes = {rng.getrandbits(64) & 0xFF00FF for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)}
    codes = dict(enumerate(sorted(codes)))
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    links = near_fingerprints(spark.createDataFrame(signed, "id long, code long")).collect()
    assert all((codes[r.a] ^ codes[r.b]).bit_count() <= 2 or r.a != r.b for r in links)
    least = {i: i for i in codes}
    for _ in codes:
        for r in links:
            least[r.a] = least[r.b] = min(least[r.a], least[r.b])
    assert least == groups(codes)


@pytest.mark.parametrize("most", [0, 1, 2, 5])
def test_index_finds_all_near_codes(most):
    rng = np.random.default_rng(14)
    ranks = np.sort(rng.integers(0, 2**64, 700, np.uint64) & np.uint64(0xF0F0000000FFFF0F))
    codes = gray_code(ranks)
    query, leaf = GrayIndex.of(codes).search(codes, most)
    want = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= most)
    assert sorted(zip(query.tolist(), leaf.tolist())) == [tuple(pair) for pair in want.tolist()]


def test_null_and_repeated_keys_and_empty_tables(spark):
    rng = random.Random(15)
    a, b = prose(rng, "aa", 50), prose(rng, "bb", 50)
    rows = [(4, a, None, None), (3, a, None, None), (4, b, None, None), (9, b, None, None), (None, a, None, None)]
    found = fingerprint_groups(frame(spark, rows)).collect()
    assert len(found) == 5
    assert {(r.doc_id, r.component_id) for r in found} == {(4, 3), (3, 3), (9, 3), (None, None)}
    assert fingerprint_groups(frame(spark, [])).collect() == []
