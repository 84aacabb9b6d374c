import math
import random
import re
from collections import Counter

import pytest

from courtside.llm.rules import STEPS, binomial_tail, certified_steps, judge, text_counts
from pyspark.sql import functions as F
from tests.llm.documents import ODD_TEXTS, frame, prose

WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), text.count("!"), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["a b c a b c a b", "a a a", "a a a a", "x\n\nx\n x\nx", "a|b <c> é%\r\n!"]
    texts += ["".join(rng.choices("ab \n#é", k=rng.randint(0, 80))) for _ in range(200)]
    found = text_counts(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: brute_force(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 100), (3, 500), (40, 3000), (5, 5), (99, 10_000)]
    df = spark.createDataFrame(cases, "k int, n int").withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.02))
    for k, n, p in df.collect():
        exact = sum(math.comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(exact if k < 0.02 * n else 1.0, rel=1e-6)


def test_steps_stop_at_the_first_that_costs_too_much(spark):
    # step 5 and later lose a tenth of stratum 0; stratum 1 has too few labels
    rows = [(0, 5)] * 100 + [(0, STEPS + 1)] * 900 + [(1, STEPS + 1)] * 20
    found = certified_steps(spark.createDataFrame(rows, "stratum int, rejected_at int"), 2)
    assert {r.stratum: r.step for r in found.collect()} == {0: 4, 1: 0}


def test_junk_goes_and_good_documents_stay(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(w + "%%%" for w in prose(rng, "aa", 90).split()) if i % 10 == 0 else prose(rng, "aa", 90),
             None, None) for i in range(500)] + [(900, "too short", None, None)]
    docs = frame(spark, rows)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 10 <> 0 AS int) AS quality")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge(text_counts(docs), labels).collect()}
    assert kept.pop(900) == (True, False)
    assert all(v == (False, i % 10 != 0) for i, v in kept.items())
    # without labels nothing is certified, and only the base rules apply
    assert all(r.kept != r.base_failed for r in judge(text_counts(docs), labels.limit(0)).collect())
    assert judge(text_counts(docs.limit(0)), labels).collect() == []
