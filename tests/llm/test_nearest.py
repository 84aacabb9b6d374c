import random

import numpy as np
import pytest

from courtside.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, k):
    usable = {}
    for i, x in rows:
        if i is not None and x and all(v is not None and np.isfinite(v) for v in x) and any(x):
            usable.setdefault(i, np.array(x, np.float32).astype(float))
    return {q: sorted(((-float(np.dot(usable[q], x)), i) for i, x in usable.items()
                       if i != q and len(x) == len(usable[q])))[:k]
            for q in usable if q % 5 == 0}


@pytest.mark.parametrize("dims", [1, 7, 64])
def test_matches_brute_force(spark, dims):
    rng = random.Random(dims)
    # whole numbers make ties, which go to the smaller id
    draw = (lambda: float(rng.randint(-2, 2))) if dims < 64 else (lambda: rng.gauss(0, 1))
    rows = [(i, [draw() for _ in range(dims)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    found = nearest_vectors(df.where("vec_id % 5 = 0"), df, k=6, query_rows=40, block_rows=90).collect()
    want = brute_force(rows, 6)
    got = {q: {} for q in want}
    for r in found:
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    for q, nearest in want.items():
        assert [got[q][n + 1][0] for n in range(len(nearest))] == [i for _, i in nearest]
        assert [got[q][n + 1][1] for n in range(len(nearest))] == pytest.approx([-s for s, _ in nearest], abs=1e-12)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [1.0, inf]), (6, [None, 1.0]),
            (None, [1.0, 1.0]), (7, [1.0, 1.0]), (7, [1.0, 1.0]), (10, [3.0]), (11, [2.0])]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    found = nearest_vectors(df.where("vec_id % 5 = 0"), df).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 7, 3.0), (10, 1, 11, 6.0)]
    assert nearest_vectors(df.limit(0), df).collect() == nearest_vectors(df, df.limit(0)).collect() == []
