"""Ranked lexical search: the best documents for each text of a query set.

Terms are dealt to owners by how many documents hold them, the rarest first.
Bundles of items travel from owner to owner with the scores that documents
have gathered so far; each owner adds what its own terms contribute. As rare
terms weigh most, few documents can still reach an item's best when the
common terms come, and only those travel on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.frames import batch_columns, stored
from courtside.llm.text_arrays import SIGNS, find_words, lower_ascii, span_hashes, text_chunks

# Distinct terms of the items that are searched in one pass over the documents
PASS_TERMS = 1_000_000
# Items that travel together, and documents that they meet in one place
BUNDLE_ITEMS, SHARD_DOCS = 256, 8192
# Owners by the share of documents that hold a term, up to these limits
OWNERS = (1 / 256, 1 / 16, 1.0)
# No term contributes more than its weight times this
MOST = 1_000_000


def text_terms(df: DataFrame, text: str, vocabulary: np.ndarray | None = None) -> DataFrame:
    """The columns of ``df`` but ``text``, with ``n`` (terms, repeats
    included), the distinct ``terms`` and how ``often`` each occurs.

    Terms are hashes, or with a sorted ``vocabulary`` places in it; terms
    outside it are left out, though ``n`` counts them.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in df.columns if c != text]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        known = shared.value
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                words = find_words(chunk, SIGNS)
                terms = span_hashes(lower_ascii(chunk.data), words.starts, words.ends).view(np.int64)
                rows = words.rows
                if known is not None:
                    at = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
                    held = known[at] == terms if len(known) else np.zeros(len(terms), bool)
                    terms, rows = at[held], rows[held]
                order = np.lexsort((terms, rows))
                terms, rows = terms[order], rows[order]
                first = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
                often = np.diff(first, append=len(terms)).astype(np.int32)
                ends = pa.array(np.searchsorted(rows[first], np.arange(chunk.rows + 1)).astype(np.int32))
                yield batch_columns({
                    **{c: batch.column(i + 1).slice(chunk.first, chunk.rows) for i, c in enumerate(others)},
                    "n": words.counts,
                    "terms": pa.ListArray.from_arrays(ends, pa.array(terms[first].astype(np.int64))),
                    "often": pa.ListArray.from_arrays(ends, pa.array(often))})

    kept = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others)
    return df.select(F.col(text).cast("string").alias("_text"), *others).mapInArrow(
        find, f"{kept}, n long, terms array<long>, often array<int>")


@dataclass
class Search:
    """What the owners know about the ``size`` items of one pass. ``items``,
    ``terms`` and ``times`` say how often an item has a term, in order of
    terms; ``weights`` and ``owners`` go by term. The corpus has ``count``
    documents with ``total`` terms."""

    size: int
    items: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    total: int
    count: int

    def still_to_come(self, owner: int) -> np.ndarray:
        """By item, no less than later owners can add to any document."""
        later = self.owners[self.terms] > owner
        most = (self.times * self.weights[self.terms])[later] * float(MOST)
        return np.bincount(self.items[later], most, self.size)

    def add(self, scores: np.ndarray, first: int, n: np.ndarray, doc: np.ndarray, terms: np.ndarray,
            often: np.ndarray) -> None:
        """Add postings to ``scores``, which has a row for each item from
        ``first`` on and a column for each document, of ``n`` terms."""
        length = 25 + 75 * n * self.count // self.total
        gain = 1_000_000_000 * often // (1000 * often + 8 * length[doc])
        order = np.argsort(terms, kind="stable")
        terms, doc, gain = terms[order], doc[order], gain[order]
        borders = np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            own = slice(*np.searchsorted(self.terms, [terms[a], terms[a] + 1]))
            items, times = self.items[own] - first, self.times[own]
            here = (items >= 0) & (items < len(scores))
            scores[items[here][:, None], doc[a:b]] += (times[here] * self.weights[terms[a]])[:, None] * gain[a:b]


def _owned(postings: DataFrame, search, owner: int) -> DataFrame:
    """``postings`` with the terms of one owner only. Documents without any
    stay, so that a shard numbers its documents alike for all owners."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            terms, often = columns["terms"], columns["often"]
            own = search.value.owners[terms.flatten().to_numpy()] == owner
            before = np.concatenate([[0], np.cumsum(own)])
            ends = pa.array(before[np.cumsum(np.concatenate([[0], terms.value_lengths().to_numpy()]))].astype(np.int32))
            yield batch_columns(columns | {"terms": pa.ListArray.from_arrays(ends, terms.flatten().filter(pa.array(own))),
                                           "often": pa.ListArray.from_arrays(ends, often.flatten().filter(pa.array(own)))})

    return postings.mapInArrow(keep, postings.schema)


def _visit(search, owner: int, k: int):
    """One owner's work on a bundle of items and a shard of documents: add its
    terms to the scores gathered so far and send on those that can still be
    among an item's ``k`` best. The last owner sends the best themselves, with
    their keys in place of their numbers within the shard."""
    last = owner == len(OWNERS) - 1

    def visit(key: tuple, bundle: pa.Table, shard: pa.Table) -> pa.Table:
        plan, number = search.value, key[0].as_py()
        first = number * BUNDLE_ITEMS
        shard = shard.sort_by("row_id").combine_chunks()
        terms, often = (shard[c].combine_chunks() for c in ("terms", "often"))
        doc = np.repeat(np.arange(len(shard)), terms.value_lengths().to_numpy())
        scores = np.zeros((min(BUNDLE_ITEMS, plan.size - first), len(shard)), np.int64)
        for item, docs, gathered in zip(*(bundle[c] for c in ("item", "docs", "scores"))):
            scores[item.as_py() - first, docs.values.to_numpy()] = gathered.values.to_numpy()
        plan.add(scores, first, shard["n"].to_numpy(), doc, terms.flatten().to_numpy(),
                 often.flatten().to_numpy().astype(np.int64))
        coming = plan.still_to_come(owner)[first:]
        keys = shard["key"].combine_chunks()
        by_key = np.lexsort((keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(zero_copy_only=False)))
        found = []
        for item, own in enumerate(scores):
            if last:
                docs = by_key[np.argsort(-own[by_key], kind="stable")[:k]]
                docs = docs[own[docs] > 0]
            else:
                least = np.partition(own, -k)[-k] if len(own) > k else 0
                docs = np.flatnonzero((own > 0) & (own + coming[item] >= least))
            if len(docs):
                found.append((first + item, keys.take(pa.array(docs)) if last else docs, own[docs]))
        return pa.table({
            "bundle": pa.array([number] * len(found), pa.int32()),
            "shard": pa.array([key[1].as_py()] * len(found), pa.int32()),
            "item": pa.array([item for item, _, _ in found], pa.int32()),
            "docs": pa.array([docs for _, docs, _ in found], pa.list_(pa.int64())),
            "scores": pa.array([own for _, _, own in found], pa.list_(pa.int64()))})

    return visit


def _plan(items: list, vocabulary: np.ndarray, postings: DataFrame) -> Search:
    """Weigh the terms of ``items`` (rows with ``terms`` and ``often``)."""
    count, total = postings.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row.term] = row["count"]
    terms = np.searchsorted(vocabulary, np.concatenate([np.array(i.terms, np.int64) for i in items]))
    owner_items = np.repeat(np.arange(len(items)), [len(i.terms) for i in items])
    times = np.concatenate([np.array(i.often, np.int64) for i in items])
    order = np.argsort(terms, kind="stable")
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    owners = np.searchsorted(np.array(OWNERS[:-1]) * count, held)
    return Search(len(items), owner_items[order], terms[order], times[order], weights, owners, total, count)


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10, item_key: str = "item_id",
                   item_text: str = "text", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each item.

    Returns ``item_key, rank`` (from 1)``, key`` and ``score``; documents
    without a common term are left out, and equal scores go by the smaller
    key. ``key`` must be a whole number. Terms are runs of digits, letters and
    all characters beyond ASCII, A-Z taken as a-z; null texts have none. A
    term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and contributes
    ``w * (10^9 tf div (1000 tf + 8 m))`` each time that the item has it, where
    ``m = 25 + 75 n N div L`` for a document of ``n`` terms, and ``N`` documents
    hold ``L`` terms in all. Rows that repeat a key are documents, or items, of
    their own; rows without a key come last among equals.
    """
    spark = docs.sparkSession
    asked = stored(text_terms(items.select(F.col(item_text).alias("text"), F.col(item_key).alias("item_key")), "text")
                   .withColumn("row_id", F.monotonically_increasing_id()), "items")
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    names = f"`{item_key}` {items.schema[item_key].dataType.simpleString()}"
    found = spark.createDataFrame([], f"{names}, rank int, `{key}` long, score long")
    for turn in range(passes):
        rows = asked.where((F.pmod(F.xxhash64("row_id"), F.lit(passes)) == turn) & (F.size("terms") > 0)).collect()
        if rows:
            best = _search_pass(rows, docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("key")), k)
            named = spark.createDataFrame([(i, r.item_key) for i, r in enumerate(rows)], f"item int, {names}")
            found = found.unionByName(best.join(F.broadcast(named), "item").select(
                item_key, "rank", F.col("key").alias(key), "score"))
    return found


def _search_pass(items: list, docs: DataFrame, k: int) -> DataFrame:
    """``item`` (its place in ``items``)``, rank, key, score``."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([np.array(i.terms, np.int64) for i in items]))
    postings = stored(text_terms(docs, "text", vocabulary).withColumn("row_id", F.monotonically_increasing_id()),
                      "postings")
    plan = _plan(items, vocabulary, postings)
    search = spark.sparkContext.broadcast(plan)
    bundles, shards = -(-len(items) // BUNDLE_ITEMS), max(-(-plan.count // SHARD_DOCS), 1)
    schema = "bundle int, shard int, item int, docs array<long>, scores array<long>"
    gathered = spark.createDataFrame([], schema)
    for owner in range(len(OWNERS)):
        shard = (_owned(postings.where("n > 0"), search, owner)
                 .withColumn("shard", F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int"))
                 .withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))))
        gathered = (gathered.groupBy("bundle", "shard").cogroup(shard.groupBy("bundle", "shard"))
                    .applyInArrow(_visit(search, owner, k), schema))
    pairs = gathered.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("p")).select(
        "item", F.col("p.docs").alias("key"), F.col("p.scores").alias("score"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key")))
    return pairs.withColumn("rank", place).where(F.col("rank") <= k)
