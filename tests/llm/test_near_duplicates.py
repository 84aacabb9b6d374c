import random

from courtside.llm.components import connected_components
from courtside.llm.near_duplicates import near_duplicates
from tests.llm.documents import ODD_TEXTS, frame, prose


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def groups(rows):
    """Brute force: every pair, then the smallest reachable id."""
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if (sets[a] and sets[b] and least[a] < least[b]
                        and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])):
                    least[b] = least[a]
                    changed = True
    return least


def edited(rng, text, share):
    return " ".join("new" if rng.random() < share else w for w in text.split())


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    texts = [prose(rng, "aa", rng.randint(3, 120)) for _ in range(40)]
    # chains of edits, so that groups hold documents that are not alike
    for _ in range(100):
        texts.append(edited(rng, rng.choice(texts), rng.choice([0, 0.01, 0.03, 0.06])))
    rows = list(enumerate(texts + texts[:5] + [t.upper() for t in texts[5:8]]))
    found = {r.doc_id: r for r in near_duplicates(frame(spark, [(i, t, None, None) for i, t in rows])).collect()}
    want = groups(rows)
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(found[i].n_shingles == len(shingles(t)) for i, t in rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_a_bucket_larger_than_a_block(spark):
    """One text with an edit at a place of its own in each of 700 copies: all
    are linked, over stars and blocks of several parts."""
    rng = random.Random(6)
    words = prose(rng, "bb", 200).split()
    rows = []
    for i in range(700):
        own = list(words)
        own[rng.randrange(200)] = f"edit{i}"
        rows.append((1000 - i, " ".join(own), None, None))
    found = near_duplicates(frame(spark, rows)).collect()
    assert {r.component_id for r in found} == {301} and sum(r.kept for r in found) == 1


def test_odd_rows(spark):
    rows = [(i, t, None, None) for i, t in enumerate(ODD_TEXTS)] + [(None, "one", None, None), (3, "one", None, None)]
    found = near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == r.doc_id and r.kept for r in found)
    assert all(r.n_shingles <= 1 for r in found)
    assert [r.n_shingles for r in found if r.doc_id in (0, 1, 2, 6)] == [0] * 4
    assert near_duplicates(frame(spark, [])).collect() == []


def test_connected_components(spark):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(10, 60)] + [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)]
    least = {i: i for link in links for i in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links + [(5, 5)], "a long, b long")).collect()
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert {r.id: r.component for r in found} == {i: least[i] for i in linked}
