"""Drawing documents that resemble a target text collection.

Word n-grams are hashed to buckets and counted in the documents and in the
target. A document weighs the mean log-ratio of its n-grams' bucket shares,
and documents are drawn by weight without replacement: each weight gets seeded
Gumbel noise, and the highest sums win.

Every batch of text interns its n-grams in an open-addressed table, so that a
distinct n-gram is hashed to its bucket once and all its occurrences refer to
its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.frames import batch_columns, map_text, stored
from courtside.llm.text_arrays import SIGNS, TextChunk, text_chunks
from courtside.llm.word_runs import joined_words, word_runs, xxh64


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the spans of ``sizes`` bytes (1 at least) from ``a`` and from
    ``b`` hold the same bytes."""
    first = np.cumsum(sizes) - sizes
    step = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    equal = data[np.repeat(a, sizes) + step] == data[np.repeat(b, sizes) + step]
    return np.logical_and.reduceat(equal, first) if len(first) else np.zeros(0, bool)


@dataclass
class NgramTable:
    """Distinct n-grams of a chunk of text. A slot has the ``bucket`` of its
    n-gram and how often it occurs (``count``); unused slots count 0.
    ``slots`` and ``rows`` have the slot and the row of every occurrence, and
    ``words`` the number of words of every row."""

    bucket: np.ndarray
    count: np.ndarray
    slots: np.ndarray
    rows: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, chunk: TextChunk, max_words: int, buckets: int) -> NgramTable:
        data, words = joined_words(chunk, SIGNS)
        starts, ends, rows = (np.concatenate(part) for part in zip(
            *(word_runs(words, n) for n in range(1, max_words + 1))))
        hashes, sizes = xxh64(data, starts, ends, 0), ends - starts
        slots, owner = cls._intern(data, starts, sizes, hashes)
        used = np.flatnonzero(owner >= 0)
        raw = data.tobytes()
        bucket = np.zeros(len(owner), np.int64)
        bucket[used] = [zlib.crc32(raw[a:b]) % buckets for a, b in zip(starts[owner[used]].tolist(),
                                                                       ends[owner[used]].tolist())]
        return cls(bucket, np.bincount(slots, minlength=len(owner)), slots, rows, words.counts)

    @staticmethod
    def _intern(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every occurrence, and the occurrence that took each
        slot (-1 if free). Those that meet another n-gram move on by one slot,
        all together, until each has found its own."""
        owner = np.full(2 << len(starts).bit_length(), -1)
        slots = (hashes & np.uint64(len(owner) - 1)).astype(np.int64)
        open_ = np.arange(len(starts))
        while len(open_):
            at = slots[open_]
            free = owner[at] < 0
            owner[at[free]] = open_[free]
            there = owner[at]
            same = (hashes[open_] == hashes[there]) & (sizes[open_] == sizes[there])
            likely = np.flatnonzero(same & (there != open_))
            same[likely] = _same_bytes(data, starts[open_[likely]], starts[there[likely]], sizes[open_[likely]])
            open_ = open_[~same]
            slots[open_] = (slots[open_] + 1) & (len(owner) - 1)
        return slots, owner


def bucket_counts(docs: DataFrame, text: str = "text", max_words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket. Each task adds up
    its own counts, so one row per bucket and task is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                table = NgramTable.of(chunk, max_words, buckets)
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield batch_columns({"bucket": used, "n": total[used]})

    found = np.zeros(buckets, np.int64)
    for row in (docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        found[row.bucket] = row.n
    return found


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to
    that in the source, both smoothed by one, rounded down."""
    t, s = int(target.sum()) + len(target), int(source.sum()) + len(source)
    return np.array([math.floor(1000 * math.log(float((a + 1) * s) / float((b + 1) * t)))
                     for a, b in zip(target.tolist(), source.tolist())], np.int64)


def in_order(df: DataFrame, order: list, label: str) -> DataFrame:
    """``df`` with ``place``, from 1: where each row stands in this order.

    Rows are dealt over tasks by ranges of the order and sorted there. The
    places follow from the number of rows in each range, so no task sees more
    than its own range and ties cost nothing as long as the order is total.
    """
    place = F.monotonically_increasing_id()
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", place), label)
    part = F.shiftright("_id", 33)
    counts = sorted(rows.groupBy(part.alias("part")).count().collect())
    before, parts = 0, []
    for row in counts:
        parts.append((row.part, before))
        before += row["count"]
    starts = df.sparkSession.createDataFrame(parts, "_part long, _before long")
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("place", F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_id", "_part", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text",
             target_text: str = "text", max_words: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble ``target``.

    Returns for every document ``key, n_features`` (its n-grams, repeats
    included), ``weight, score`` and ``rank``, from 1 for the highest score,
    null if it is not drawn. Only documents of ``least_words`` words can be
    drawn. Equal scores go by the smaller key. Null and empty texts have no
    n-grams and weight 0. A null key draws its noise from an empty text and
    comes last among equals; rows that repeat a key are documents of their own
    with the same noise.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(target, target_text, max_words, buckets), bucket_counts(docs, text, max_words, buckets)))

    def weigh(chunk: TextChunk) -> dict[str, np.ndarray]:
        table = NgramTable.of(chunk, max_words, buckets)
        slot_gains = gains.value[table.bucket]
        total = np.zeros(chunk.rows, np.int64)
        np.add.at(total, table.rows, slot_gains[table.slots])
        n = np.bincount(table.rows, minlength=chunk.rows)
        return {"n_features": n, "weight": total // np.maximum(n, 1), "n_words": table.words}

    # stored, since dealing rows by ranges reads them once more to find the ranges
    weighed = stored(map_text(docs, key, text, "n_features long, weight long, n_words long", weigh), "weights")
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("fits", F.col("n_words") >= least_words)
    order = [F.desc("fits"), F.desc("score"), F.asc_nulls_last(key)]
    placed = in_order(scored, order, "scores")
    drawn = placed.where("fits").count() * percent // 100
    return placed.select(key, "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
