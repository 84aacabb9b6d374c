"""Nearest vectors by inner product, as a block matrix join.

Queries and candidates are dealt to blocks, and each pair of blocks is one
task. Within it, vectors are rounded to int8 and multiplied tile by tile. The
rounding error of each product has a bound, so a tile shows which pairs can
still be among a query's nearest; only those are computed again from the
original vectors, in double precision, and pushed onto the query's heap. The
result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 2048


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``vector`` of the rows that can be compared: neither may be
    null, and the vector needs finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(key, vector)
            .where(F.col(key).isNotNull() & F.col(vector).isNotNull())
            .where(finite & F.exists(vector, lambda x: x != 0)))


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of each row (kept as floats, which multiply faster and are
    exact for whole numbers), their scale, the norm of what they stand for and
    the norm of the rounding error."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None])
    stands_for = codes * scale[:, None]
    exact = np.float32 if x.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    return (codes.astype(exact), scale, np.sqrt((stands_for ** 2).sum(1)),
            np.sqrt(((x - stands_for) ** 2).sum(1)))


def _one_row_per_id(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((*x.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    first = np.ones(len(ids), bool)
    first[1:] = ids[order][1:] != ids[order][:-1]
    return ids[order][first], x[order][first]


def _without_spare_copies(ids: np.ndarray, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors, only the ``most`` smallest ids can be among the
    nearest of any query; the others are left out. ``ids`` ascend."""
    packed = np.ascontiguousarray(x + 0.0).view(np.dtype((np.void, x.itemsize * x.shape[1]))).ravel()
    _, group = np.unique(packed, return_inverse=True)
    order = np.argsort(group, kind="stable")
    begins = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    kept = np.sort(order[rank < most])
    return ids[kept], x[kept]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest of each query as heaps of (score, negated id), so
    that the root is the worst kept and equal scores prefer smaller ids."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    q_codes, q_scale, q_norm, q_error = _rounded(queries)
    for at in range(0, len(ids), TILE_ROWS):
        tile_ids, tile = ids[at:at + TILE_ROWS], vectors[at:at + TILE_ROWS]
        codes, scale, norm, error = _rounded(tile)
        length = norm + error
        for start in range(0, len(query_ids), TILE_ROWS):
            own = slice(start, start + TILE_ROWS)
            product = (q_codes[own] @ codes.T) * q_scale[own, None] * scale
            # |qx - q'x'| <= |q - q'| |x| + |q'| |x - x'|, and room for float rounding
            bound = ((q_error[own, None] * length + q_norm[own, None] * error) * (1 + 1e-6)
                     + 1e-12 * q_norm[own, None] * length)
            least = product - bound
            least[query_ids[own, None] == tile_ids] = -np.inf
            if least.shape[1] > k:
                needed = np.partition(least, -k, axis=1)[:, -k]
            else:
                needed = np.full(len(least), -np.inf)
            worst = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[own]])
            rows, columns = np.nonzero((product + bound >= np.maximum(needed, worst)[:, None])
                                       & (query_ids[own, None] != tile_ids))
            for part in range(0, len(rows), 1 << 16):
                r, c = rows[part:part + (1 << 16)] + start, columns[part:part + (1 << 16)]
                scores = np.einsum("ij,ij->i", queries[r], tile[c])
                for query, score, other in zip(r.tolist(), scores.tolist(), tile_ids[c].tolist()):
                    heap = heaps[query]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -other))
                    elif (score, -other) > heap[0]:
                        heapq.heapreplace(heap, (score, -other))
    return heaps


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return _one_row_per_id(table["id"].to_numpy(), x.astype(np.float64))


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding", query_rows: int = 8192,
                    block_rows: int = 32768) -> DataFrame:
    """The ``k`` nearest candidates of every query, by largest inner product.

    Returns ``query_id, rank`` (from 1)``, <key>, score``, or fewer than ``k``
    rows if there are not so many candidates. Equal scores go to the smaller
    id, and a query is no candidate of its own. Rows that ``usable_vectors``
    leaves out take no part, and vectors are compared only with vectors of
    their length. Of rows that repeat an id one counts, the first in order of
    components. ``query_rows`` and ``block_rows`` are the rows that a task
    holds of either side, on average.
    """
    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        rows = usable_vectors(df, key, vector).select(F.col(key).cast("long").alias("id"),
                                                      F.col(vector).alias("vector"))
        return (rows.withColumns({"length": F.size("vector"),
                                  own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")})
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            query_ids, x = _read(left)
            heaps = search_block(query_ids, x, *_without_spare_copies(*_read(right), k + 1), k)
            found = [(query, -other, score) for query, heap in zip(query_ids.tolist(), heaps)
                     for score, other in heap]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "other": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    query_blocks = max(1, math.ceil(queries.count() / query_rows))
    blocks = max(1, math.ceil(candidates.count() / block_rows))
    pair = ["length", "query_block", "block"]
    found = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*pair)
             .cogroup(dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*pair))
             .applyInArrow(search, "query_id long, other long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "other")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias(key), "score"))
