"""Mixing document sources to target weights with a min-cost flow.

Documents may belong to several sources at once. They are aggregated by
membership pattern, and a flow routes the words of each pattern to the quotas
of its sources. Repeating a pattern's documents costs more with every epoch,
so repetition is spread as evenly as the quotas allow. Documents are then
selected in a seeded order until each pattern has given its share.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.frames import stored
from courtside.llm.running import running_total
from courtside.operators.lookups import broadcast_lookup

# Membership patterns whose sources overlap with others. The flow over them runs
# on the driver and is refused beyond this number; sources whose documents
# belong to no other need no flow and may be many more.
MAX_OVERLAPPING = 20_000

Source = str | None


def share_by_weight(sizes: dict[Source, int], weights: dict[Source, float], total: float,
                    max_repeats: int) -> dict[Source, float]:
    """Share ``total`` words among the sources by weight. No source gets more
    than ``max_repeats`` times its size; the others share the excess."""
    targets = {}
    active, rest = dict(weights), float(total)
    while active:
        unit = rest / sum(active.values())
        full = [s for s, w in active.items() if w * unit > max_repeats * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in active.items()}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            rest -= targets[s]
            del active[s]
    return targets


def route(patterns: dict[tuple[Source, ...], int], quotas: dict[Source, int],
          max_repeats: int) -> dict[tuple[Source, ...], int]:
    """Words to take from each pattern: a min-cost flow from patterns to the
    quotas of their sources, in which the n-th epoch of a pattern costs n."""
    nodes = {("in",): 0, ("out",): 1}
    edges: list[list[int]] = []  # to, capacity left, cost; the reverse edge follows
    leaving: list[list[int]] = [[], []]

    def node(name: tuple) -> int:
        if name not in nodes:
            nodes[name] = len(nodes)
            leaving.append([])
        return nodes[name]

    def connect(a: int, b: int, capacity: int, cost: int) -> int:
        leaving[a].append(len(edges))
        edges.append([b, capacity, cost])
        leaving[b].append(len(edges))
        edges.append([a, 0, -cost])
        return len(edges) - 2

    for source, quota in quotas.items():
        connect(node(("source", source)), 1, quota, 0)
    epochs: dict[tuple[Source, ...], list[int]] = {}
    for pattern, size in patterns.items():
        at = node(("pattern", pattern))
        epochs[pattern] = [connect(0, at, size, n) for n in range(1, max_repeats + 1)]
        for source in set(pattern):
            connect(at, node(("source", source)), max_repeats * size, 0)
    height = [0] * len(nodes)
    while True:  # shortest augmenting paths, with node heights keeping costs positive
        cost, via = {0: 0}, {}
        queue, done = [(0, 0)], set()
        while queue:
            far, a = heapq.heappop(queue)
            if a in done:
                continue
            done.add(a)
            for e in leaving[a]:
                b, capacity, price = edges[e]
                new = far + price + height[a] - height[b]
                if capacity and new < cost.get(b, new + 1):
                    cost[b], via[b] = new, e
                    heapq.heappush(queue, (new, b))
        if 1 not in cost:
            return {p: sum(edges[e ^ 1][1] for e in own) for p, own in epochs.items()}
        most = max(cost.values())
        height = [h + cost.get(i, most) for i, h in enumerate(height)]
        path, at = [], 1
        while at:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount


def words_to_take(patterns: dict[tuple[Source, ...], int], targets: dict[Source, float],
                  max_repeats: int) -> dict[tuple[Source, ...], int]:
    """Words to take from each pattern so that sources reach their targets.

    A source whose documents belong to it alone gives its target. Only the
    others go through the flow.
    """
    overlapping = {s for p in patterns if len(p) > 1 for s in p}
    shared = {p: size for p, size in patterns.items() if overlapping.intersection(p)}
    if len(shared) > MAX_OVERLAPPING:
        raise ValueError(f"more than {MAX_OVERLAPPING} patterns of overlapping sources; group small sources first")
    taken = {p: min(round(targets.get(p[0], 0)), max_repeats * size) if p else 0
             for p, size in patterns.items() if p not in shared}
    if shared:
        taken |= route(shared, {s: round(t) for s, t in targets.items() if s in overlapping}, max_repeats)
    return taken


def _fill_gaps(table: pa.Table) -> pa.Table:
    """Of one pattern's next documents, the larger first, take what fits into
    the words still missing. One more may run over if that ends nearer."""
    rows = sorted(table.to_pylist(), key=lambda r: (-r["size_class"], r["position"], r["row_id"]))
    left, taken, spare = rows[0]["missing"], [], []
    for row in rows:
        if row["size"] <= left:
            left -= row["size"]
            taken.append(row["row_id"])
        else:
            spare.append(row)
    taken += [row["row_id"] for row in spare[-1:] if row["size"] - left < left]
    return pa.table({"row_id": pa.array(taken, pa.int64())})


def _gaps(drawn: DataFrame) -> DataFrame:
    """Words still ``missing`` per pattern, and for each of its size classes
    the words of spare documents within ``reach`` of filling that gap.

    Larger classes fill it first. One that runs out of spare documents leaves
    the rest of the gap to the next; any other leaves less than one of its
    documents. A gap is less than one document of each class, so the documents
    in reach have no more words than a few of the pattern's longest."""
    words = lambda which: F.sum(F.when(which & (F.col("size") > 0), F.col("size")).otherwise(0))
    classes = drawn.groupBy("pattern", "size_class").agg(
        F.max("rest").alias("rest"), words(F.col("extra")).alias("given"), words(~F.col("extra")).alias("spare"))
    whole = Window.partitionBy("pattern")
    larger = whole.orderBy(F.desc("size_class")).rowsBetween(Window.unboundedPreceding, -1)
    document = lambda n: F.pow(F.lit(2), F.greatest("size_class", F.lit(0)) + n).cast("long")
    left = F.greatest(F.col("missing") - F.col("before"), F.least(
        "missing", F.coalesce(F.max("after").over(larger), F.lit(0)) - F.col("before")), F.lit(0))
    return (classes.withColumns({"missing": F.col("rest") - F.sum("given").over(whole),
                                 "before": F.coalesce(F.sum("spare").over(larger), F.lit(0))})
            .where("missing > 0")
            .withColumn("after", F.when(F.col("spare") > 0, F.col("before") + F.col("spare") + document(1)))
            .select("pattern", "size_class", "missing", (left + document(2)).alias("reach")))


def mix_sources(docs: DataFrame, weights: dict[Source, float] | None = None, key: str = "doc_id",
                sources: str = "sources", size: str = "size", budget: float = 1.0,
                max_repeats: int = 3, seed: int = 17, order: str | None = None) -> DataFrame:
    """How often to take each document so that sources reach their weights.

    ``docs`` has a ``key``, the ``sources`` of each document (an array; a null
    element is a source of its own) and its ``size`` in words. The mix takes
    ``budget`` times the words of all documents. ``weights`` maps sources to
    weights; without it, sources weigh 5, 2 and 1 in turn, by code point with
    null last.

    Returns ``key, sources, size, copies, taken`` (copies times size) and per
    document ``source_size`` and ``target`` of its first source. Documents are
    taken whole, at most ``max_repeats`` times, and those of one pattern
    differ by one copy at most; a seeded order, drawn from the column ``order``
    (by default the key), decides who gets the extra one, alike in all sizes. Each source ends nearer to its target than half
    its smallest spare documents. Documents of size 0 or null, or without
    sources, are not taken. A repeated row counts as a document of its own.
    Reruns on the same rows give the same result.
    """
    columns = docs.select(F.col(key).alias("key"), F.coalesce(F.sort_array(F.array_distinct(sources)),
                                                              F.array().cast("array<string>")).alias("pattern"),
                          F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"), F.xxhash64(F.lit(seed), order or key).alias("draw"))
    rows = stored(columns.withColumns({
        "row_id": F.monotonically_increasing_id(),
        "size_class": F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1).cast("int")}), "mix")
    sums = stored(rows.groupBy("pattern", "size_class").agg(F.sum("size").alias("words")), "mix-sums")
    patterns = {tuple(row.pattern): row.words for row in sums.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[Source, int] = {}
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets = share_by_weight(sizes, {s: weights.get(s, 0) for s in names if weights.get(s, 0) > 0},
                              budget * sum(w for p, w in patterns.items() if p), max_repeats)
    taken = words_to_take(patterns, targets, max_repeats)
    plan = pa.table({
        "pattern": pa.array([list(p) for p in patterns], pa.list_(pa.string())),
        "of_pattern": pa.array(patterns.values(), pa.int64()),
        "wanted": pa.array([taken[p] for p in patterns], pa.int64()),
        "source_size": pa.array([sizes[p[0]] if p else 0 for p in patterns], pa.int64()),
        "target": pa.array([float(targets.get(p[0], 0.0)) if p else 0.0 for p in patterns], pa.float64())})
    shares = (sums.join(docs.sparkSession.createDataFrame(plan), "pattern")
              .withColumn("every", F.greatest("of_pattern", F.lit(1)))
              .withColumns({"base": F.expr("wanted div every"), "rest": F.col("wanted") % F.col("every")})
              .select("pattern", "size_class", "base", "rest",
                      F.expr("(cast(rest as decimal(19)) * cast(words as decimal(19))) div every").alias("quota"),
                      "source_size", "target"))
    counted = running_total(rows, ["pattern", "size_class"], "draw", "row_id", "size", "position")
    drawn = stored(counted.join(broadcast_lookup(stored(shares, "mix-shares")), ["pattern", "size_class"]).withColumn(
        "extra", (F.col("position") <= F.col("quota")) & (F.col("size") > 0)), "mix-drawn")
    spare = drawn.where(~F.col("extra") & (F.col("size") > 0))
    fillers = (spare.join(broadcast_lookup(stored(_gaps(drawn), "mix-gaps")), ["pattern", "size_class"])
               .where(F.col("position") - F.col("size") < F.col("quota") + F.col("reach"))
               .select("pattern", "size_class", "position", "row_id", "size", "missing")
               .groupBy("pattern").applyInArrow(_fill_gaps, "row_id long")
               .withColumn("fills", F.lit(1)))
    copies = F.when(F.col("size") > 0, F.col("base") + F.col("extra").cast("int") + F.coalesce("fills", F.lit(0)))
    return (drawn.join(fillers, "row_id", "left")
            .withColumn("copies", F.coalesce(copies, F.lit(0)))
            .select(F.col("key").alias(key), F.col("pattern").alias(sources), F.col("size").alias(size),
                    "copies", (F.col("copies") * F.col("size")).alias("taken"), "source_size", "target"))
