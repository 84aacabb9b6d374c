"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A document's fingerprint has a bit set where most of its word shingles have
it set in their hash, so similar documents differ in few bits. Distinct
fingerprints are sorted by their rank in the reflected Gray code, in which
neighbours tend to share bits, and indexed by a hierarchy: a node holds the
bits that all fingerprints below it have in common and that no node above it
holds. A search adds up differences on the way down and leaves out a whole
group as soon as there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.frames import batch_columns, map_text, stored
from courtside.llm.text_arrays import TextChunk
from courtside.llm.word_runs import joined_words, word_runs, xxh64
from courtside.operators.lookups import broadcast_lookup

SHINGLE_WORDS = 3
HASH_SEED = 42
# Shingles whose bits are counted at once
COUNTED = 1 << 17
# Children of an index node
FAN = 8
# Fingerprints that are indexed together: small groups are gathered up to this
# number, larger ones are split into blocks
BLOCK = 8192
# Fingerprints that search the index at once
SEARCHED = 512


def fingerprints(chunk: TextChunk) -> np.ndarray:
    """Each text's fingerprint: bits set in over half the hashes of its runs
    of three words, repeats included. A shorter text is one run, and one
    without words has fingerprint 0."""
    data, words = joined_words(chunk)
    starts, ends, rows = word_runs(words, SHINGLE_WORDS, whole=True)
    hashes = xxh64(data, starts, ends, HASH_SEED)
    votes = np.zeros((chunk.rows, 64), np.int64)
    for a in range(0, len(hashes), COUNTED):
        part, row = hashes[a:a + COUNTED], rows[a:a + COUNTED]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes[row[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    total = np.bincount(rows, minlength=chunk.rows)
    return np.packbits(2 * votes > total[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def gray_code(rank: np.ndarray) -> np.ndarray:
    """The code words at these places of the Gray order."""
    return rank ^ (rank >> np.uint64(1))


@dataclass
class GrayIndex:
    """Levels of nodes from the leaves up: the bits that a node holds
    (``masks``) and their values (``patterns``). Node ``i`` has the children
    ``FAN * i`` to ``FAN * i + FAN - 1`` one level below."""

    masks: list[np.ndarray]
    patterns: list[np.ndarray]

    @classmethod
    def of(cls, codes: np.ndarray) -> GrayIndex:
        """Index ``codes``, which are in Gray order."""
        masks, patterns = [np.full(len(codes), np.uint64(0xFFFFFFFFFFFFFFFF))], [codes]
        while len(patterns[-1]) > FAN:
            first = np.arange(0, len(patterns[-1]), FAN)
            ones = np.bitwise_and.reduceat(patterns[-1], first)
            alike = ~(np.bitwise_or.reduceat(patterns[-1], first) ^ ones)
            shared = np.bitwise_and.reduceat(masks[-1], first) & alike
            masks[-1] = masks[-1] & ~np.repeat(shared, FAN)[:len(masks[-1])]
            masks.append(shared)
            patterns.append(ones & shared)
        return cls(masks, patterns)

    def search(self, codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a place in ``codes`` and a leaf with at most ``most``
        differing bits."""
        top = len(self.patterns[-1])
        query = np.repeat(np.arange(len(codes), dtype=np.int32), top)
        node = np.tile(np.arange(top, dtype=np.int32), len(codes))
        spent = np.zeros(len(node), np.uint8)
        for level in range(len(self.patterns) - 1, -1, -1):
            spent = spent + np.bitwise_count((codes[query] ^ self.patterns[level][node]) & self.masks[level][node])
            near = spent <= most
            query, node, spent = query[near], node[near], spent[near]
            if level:
                node = (node[:, None] * FAN + np.arange(FAN, dtype=np.int32)).ravel()
                there = node < len(self.patterns[level - 1])
                node, query, spent = node[there], np.repeat(query, FAN)[there], np.repeat(spent, FAN)[there]
        return query, node


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of ``a[i]`` and ``b[i]``; ``root`` names each element's
    set by its least member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tolist() != root.tolist():
            root = further


def _linked(ranks: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what is connected among these fingerprints."""
    order = np.argsort(ranks, kind="stable")
    codes, ids = gray_code(ranks[order]), ids[order]
    index, root = GrayIndex.of(codes), np.arange(len(codes))
    for a in range(0, len(codes), SEARCHED):
        query, leaf = index.search(codes[a:a + SEARCHED], most)
        root = join_roots(root, query + a, leaf)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return ids[moved], ids[root[moved]]


def near_fingerprints(classes: DataFrame, most: int = 2) -> DataFrame:
    """Links ``a, b`` that connect the rows of ``classes`` (``code``, all
    distinct, and ``id``) whose codes differ in at most ``most`` bits.

    Two such codes agree in one of ``most + 1`` equal parts at least. Each code
    is therefore turned so that each part leads once, and codes that lead alike
    are neighbours in Gray order and are indexed together. A group larger than
    a block is dealt over blocks, and every two blocks are indexed together.
    Links that earlier ones imply are left out, so that a dense group gives no
    more links than it has members.
    """
    bits = 64 // (most + 1)
    turns = F.explode(F.array(*(F.struct(F.lit(n).alias("turn"), F.shiftleft("code", bits * n).bitwiseOR(
        F.shiftrightunsigned("code", 64 - bits * n) if n else F.lit(0)).alias("code")) for n in range(most + 1))))
    rank = F.expr("aggregate(array(1, 2, 4, 8, 16, 32), code, (r, s) -> r ^ shiftrightunsigned(r, s))")
    turned = (classes.select("id", turns.alias("t")).select("id", "t.turn", F.col("t.code").alias("code"))
              .select("id", "turn", rank.alias("rank"))
              .withColumn("head", F.shiftrightunsigned("rank", 64 - bits)))
    sizes = turned.groupBy("turn", "head").count()
    large = sizes.where(F.col("count") > BLOCK).select(
        "turn", "head", F.ceil(F.col("count") / (BLOCK // 2)).cast("int").alias("blocks"))
    dealt = (turned.join(broadcast_lookup(stored(large, "large-groups")), ["turn", "head"], "left")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .select("turn", "head", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "rank", "id"))
    group = ["turn", "low", "high", "head"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")

        def found(rows: np.ndarray) -> pa.RecordBatch:
            a, b = _linked(rows[4].view(np.uint64), rows[5], most)
            return batch_columns({"a": a, "b": b})

        waiting = np.zeros((6, 0), np.int64)
        for batch in batches:
            waiting = np.hstack([waiting, np.array([c.to_numpy() for c in batch.columns], np.int64)])
            # whole groups only, and never those of two turns together
            while True:
                size = waiting.shape[1]
                ends = np.flatnonzero((waiting[:4, 1:] != waiting[:4, :-1]).any(0)) + 1
                turn = np.searchsorted(waiting[0], waiting[0, 0], side="right") if size else 0
                if turn < size:
                    ready = turn
                elif size >= BLOCK and len(ends):
                    ready = ends[-1]
                else:
                    break
                yield found(waiting[:, :ready])
                waiting = waiting[:, ready:]
        if waiting.shape[1]:
            yield found(waiting)

    return (dealt.repartition(*group).sortWithinPartitions(*group, "rank").select(*group, "rank", "id")
            .mapInArrow(link, "a long, b long"))


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most`` bits.

    Returns ``key, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links. ``key`` must be a whole number. Texts
    without words, and null texts, have fingerprint 0 and are linked like any
    other. Rows that repeat a key are one document for the links, each with a
    fingerprint of its own. Rows with a null key take no part and have no
    component.
    """
    def compute(chunk: TextChunk) -> dict[str, np.ndarray]:
        return {"code": fingerprints(chunk).view(np.int64)}

    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = stored(map_text(slim, "id", "text", "code long", compute), "fingerprints")
    named = rows.where("id IS NOT NULL")
    classes = stored(named.groupBy("code").agg(F.min("id").alias("id")), "classes")
    links = near_fingerprints(classes, most)
    # a repeated key may have several fingerprints: it holds them together
    repeated = (named.join(named.groupBy("id").count().where("count > 1"), "id", "left_semi")
                .join(classes.withColumnRenamed("id", "first"), "code").select(F.col("id").alias("a"), F.col("first").alias("b")))
    components = connected_components(stored(links.unionByName(repeated), "links"))
    component = (classes.join(components, "id", "left")
                 .select("code", F.coalesce("component", "id").alias("component_id")))
    return (rows.join(component, "code", "left")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))
