"""Near-duplicate documents by word shingles, found with similarity sketches.

A document is the set of its runs of five words. A fast similarity sketch
summarises the set: in each round every element is thrown into one of the
sketch's bins, and a bin keeps the least value that reached it first. Rounds
end when no bin is empty, after at most twice as many rounds as bins, since
the later rounds visit every bin in turn. Two sketches agree in a bin as often
as the sets overlap, with the concentration of independent samples.

Sketches are cut into bands. Documents that agree in a band are candidates,
and candidates are compared on their full sets before they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.frames import batch_columns, map_text, stored
from courtside.llm.text_arrays import (TextChunk, find_words, lower_ascii, mix, row_shingles,
                                       span_hashes, text_chunks)
from courtside.operators.lookups import broadcast_lookup

SHINGLE_WORDS = 5
# 32 bands of 4 bins: of the pairs with a similarity of 0.75, one in 190,000
# shares no band.
BANDS, BAND_BINS = 32, 4
BINS = BANDS * BAND_BINS
# Documents that are compared together in one place, on average
BLOCK = 256
# Shingles that one side of such a comparison holds, on average; long texts
# make for smaller blocks
BLOCK_SHINGLES = 1 << 18
# Ids of candidate documents that are broadcast to pick their texts; beyond
# this number the texts are shuffled to them
MAX_FILTER_IDS = 1_000_000
_ROUND = np.uint64(0xA0761D6478BD642F)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(chunk: TextChunk) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes, A-Z taken as a-z."""
    words = find_words(chunk)
    return row_shingles(span_hashes(lower_ascii(chunk.data), words.starts, words.ends), words.row_ends,
                        SHINGLE_WORDS)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set, one row of ``BINS`` values. Sets may be empty;
    their rows hold one fixed value."""
    table = np.full((len(sets), BINS), _EMPTY)
    sizes = np.array([len(s) for s in sets])
    items = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * BINS):
        if not len(items):
            break
        value = mix(items + np.uint64(turn + 1) * _ROUND)
        bins = (value % np.uint64(BINS)).astype(np.int64) if turn < BINS else turn - BINS
        # earlier rounds always win: the round leads the value
        np.minimum.at(table.reshape(-1), owner * BINS + bins,
                      (np.uint64(turn) << np.uint64(54)) | (value >> np.uint64(10)))
        open_rows = (table == _EMPTY).any(1)
        held = open_rows[owner]
        if not held.all():
            items, owner = items[held], owner[held]
    return table


def sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: ``n_shingles``, two checksums that tell its set from all
    others, and its ``bands``."""
    def compute(chunk: TextChunk) -> dict[str, np.ndarray | pa.Array]:
        sets = shingle_sets(chunk)
        table = sketches(sets)
        bands = np.full((len(sets), BANDS), np.uint64(0)) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_BINS):
            bands = mix(bands * _ROUND + table[:, k::BAND_BINS])
        full = np.array([len(s) > 0 for s in sets])
        ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
        return {"n_shingles": np.array([len(s) for s in sets], np.int64),
                "sum_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "sum_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[full].ravel().view(np.int64)))}

    return map_text(docs, key, text, "n_shingles long, sum_a long, sum_b long, bands array<long>", compute)


def confirmed_links(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents (``id``, ``text``) whose full sets
    overlap by at least ``percent`` of their union.

    Pairs are gathered around their first document, at most about ``BLOCK`` in
    one place, and sorted so that it comes first; a task then reads its text
    once and streams the others past it.
    """
    stars = pairs.groupBy("a").agg(F.ceil(F.count("b") / BLOCK).cast("int").alias("parts"))
    members = pairs.join(stars, "a").select(
        F.col("b").alias("id"), "a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"))
    centres = stars.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    roles = members.unionByName(centres)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        centre, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            first, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            linked = np.zeros(len(ids), bool)
            for chunk in text_chunks(batch.column(2)):
                for row, items in enumerate(shingle_sets(chunk), chunk.first):
                    if ids[row] == first[row]:
                        centre, own = ids[row], items
                    elif centre == first[row] and len(own) and len(items):
                        at = np.minimum(np.searchsorted(own, items), len(own) - 1)
                        both = int((own[at] == items).sum())
                        linked[row] = 100 * both >= percent * (len(own) + len(items) - both)
            yield batch_columns({"a": first[linked], "b": ids[linked]})

    return (docs.join(roles, "id").repartition("a", "part")
            .sortWithinPartitions("a", "part", F.col("id") != F.col("a"))
            .select("a", "id", "text").mapInArrow(compare, "a long, b long"))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, as products of
    membership matrices over the items that more than one set has."""
    items = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    _, which, count = np.unique(items, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    held = count[which] > 1
    owner, column = owner[held], column[which[held]]
    total = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [first, first + 8192])
        table = np.zeros((len(left) + len(right), 8192), np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        total += table[:len(left)] @ table[len(left):].T
    return total


def _links_of_tile(percent: int):
    """Compares all documents of one block with all of another and returns a
    link for each two components that turn out to be one."""
    def find(table: pa.Table) -> pa.Table:
        ids, component, block = (table[c].to_numpy() for c in ("id", "component", "block"))
        texts = table["text"].combine_chunks()
        sets = [items for chunk in text_chunks(texts) for items in shingle_sets(chunk)]
        rows, columns = (np.flatnonzero(block == table[side][0].as_py()) for side in ("low", "high"))
        overlap = _overlaps([sets[i] for i in rows], [sets[i] for i in columns])
        sizes = np.array([len(s) for s in sets])
        union = sizes[rows][:, None] + sizes[columns] - overlap
        alike = (100 * overlap >= percent * union) & (component[rows][:, None] != component[columns])
        joined: dict[int, int] = {}

        def root(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        links = []
        for i, j in np.argwhere(alike).tolist():
            x, y = root(int(component[rows[i]])), root(int(component[columns[j]]))
            if x != y:
                joined[x] = y
                links.append((int(ids[rows[i]]), int(ids[columns[j]])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    def quietly(table: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            return find(table)

    return quietly


def _tiles(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Deal the members of buckets that hold several components to tiles, the
    pairs of blocks that have to be compared.

    Members of the centre's component form blocks of their own, which are only
    compared with the other members: in a large group with few strangers, the
    work grows with its size and not with the square. Buckets with the same
    members count once.
    """
    named = components.withColumnRenamed("component", "found")
    of_centre = named.select(F.col("id").alias("a"), F.col("found").alias("main"))
    members = (crowded.where("members > 2").join(named, "id", "left").join(of_centre, "a", "left")
               .select("bucket", "id", "n_shingles", F.coalesce("found", "id").alias("component"),
                       F.coalesce("main", "a").alias("main"))
               .withColumn("stranger", (F.col("component") != F.col("main")).cast("int")))
    def blocks(own: Column) -> Column:
        """How many blocks the members take for which ``own`` is 1."""
        size = F.greatest(F.sum(own) / BLOCK, F.sum(own * F.col("n_shingles")) / BLOCK_SHINGLES)
        return F.ceil(size).cast("int")

    split = (members.groupBy("bucket").agg(
        blocks(F.col("stranger")).alias("few"), blocks(1 - F.col("stranger")).alias("many"),
        F.sum(F.xxhash64("id") % (1 << 40)).alias("same"), F.sum(F.xxhash64("id", F.lit(1)) % (1 << 40)).alias("members"))
        .where("few > 0").dropDuplicates(["same", "members"]).select("bucket", "few", "many"))
    draw = F.xxhash64("id")
    return (members.join(split, "bucket")
            .withColumn("block", F.when(F.col("stranger") == 1, F.pmod(draw, "few"))
                        .otherwise(F.col("few") + F.pmod(draw, "many")).cast("int"))
            .withColumn("other", F.explode(F.sequence(
                F.lit(0), F.col("few") - 1 + F.when(F.col("stranger") == 1, F.col("many")).otherwise(0))))
            .select("bucket", "id", "component", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Returns ``key, n_shingles, component_id`` (the smallest id reachable over
    links) and ``kept`` (true for that document). ``key`` must be a whole
    number; rows that repeat one share its result.

    Documents with equal sets form one class, and only a representative goes
    on. Every bucket (a band value) has a centre, its smallest id. A document
    is first compared with the centre that it shares most buckets with, then
    with those centres that are still in other components. Buckets that hold
    several components even then are compared throughout, block by block, and
    only links between components are returned. So no group is expanded into
    pairs, yet no link between components is missed but by
    the odds of the sketches. Documents without words, or with a null text,
    stay alone. Rows with a null key take no part: they have no component and
    are kept.
    """
    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    whole = ["n_shingles", "sum_a", "sum_b"]
    rows = stored(sketched(slim, "id", "text"), "sketches")
    full = rows.where("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(full.groupBy(*whole).agg(F.min("id").alias("first")), "classes")
    firsts = (rows.select("id", "n_shingles", "bands").join(classes.select(F.col("first").alias("id")), "id", "left_semi")
              .dropDuplicates(["id"]))
    banded = firsts.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    centres = (banded.groupBy("bucket").agg(F.min("id").alias("a"), F.count("id").alias("members"))
               .where("members > 1"))
    crowded = stored(banded.join(centres, "bucket"), "buckets")
    taking_part = crowded.select("id").distinct()
    texts = stored(slim.join(broadcast_lookup(taking_part, MAX_FILTER_IDS), "id", "left_semi"), "candidates")

    stars = stored(crowded.where("id <> a").groupBy("a", F.col("id").alias("b")).agg(F.count("bucket").alias("shared")),
                   "stars")
    nearest = stars.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a")).select("a", "b")
    links = stored(confirmed_links(stored(nearest, "pairs"), texts, percent), "links")
    components = connected_components(links)

    def component_of(df: DataFrame, column: str, name: str) -> DataFrame:
        own = components.select(F.col("id").alias(column), F.col("component").alias(name))
        return df.join(own, column, "left").withColumn(name, F.coalesce(name, column))

    apart = component_of(component_of(stars, "a", "x"), "b", "y").where("x <> y").select("a", "b")
    links = links.unionByName(stored(confirmed_links(stored(apart, "pairs"), texts, percent), "links"))
    components = connected_components(links)

    more = (_tiles(crowded, components).join(texts, "id").groupBy("bucket", "low", "high")
            .applyInArrow(_links_of_tile(percent), "a long, b long"))
    components = connected_components(links.unionByName(stored(more, "links")))

    named = classes.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        *whole, F.coalesce("component", "first").alias("component_id"))
    grouped = rows.select("id", *whole).join(named, whole, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return grouped.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                          F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
