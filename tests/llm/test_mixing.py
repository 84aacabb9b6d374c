import random

import pytest
from pyspark.sql import functions as F

from courtside.llm.mixing import mix_sources, route, share_by_weight, words_to_take
from courtside.llm.running import running_total

SCHEMA = "doc_id long, sources array<string>, size long, pattern string, copies int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA)


def test_targets_stop_at_the_cap_and_the_excess_is_shared():
    targets = share_by_weight({"a": 10, "b": 100, None: 90}, {"a": 5, "b": 2, None: 1}, 200, 3)
    assert targets == {"a": 30, "b": pytest.approx(170 * 2 / 3), None: pytest.approx(170 / 3)}


def test_flow_meets_quotas_through_shared_patterns_before_repeating():
    patterns = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    taken = route(patterns, {"a": 100, "b": 110}, 3)
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert sum(route(patterns, {"a": 250, "b": 250}, 3).values()) == 500


def test_sources_reach_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, [None if i % 7 == 0 else f"s{i % 4}"], rng.randint(1, 400)) for i in range(800)]
    rows += [(900, ["s1"], 9000)]
    found = mix_sources(frame(spark, rows)).collect()
    assert len(found) == len(rows) and all(r.taken == r.copies * r["size"] and r.copies <= 3 for r in found)
    for source in ("s0", "s1", "s2", "s3", None):
        own = [r for r in found if r.sources == [source]]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.005)
    again = mix_sources(frame(spark, rows).repartition(3)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_very_many_sources(spark):
    """Sources of their own need no flow, and a few may overlap all the same."""
    rows = spark.range(50_000).selectExpr("id AS doc_id", "array(concat('s', id % 25000)) AS sources", "10 + id % 7 AS size")
    both = spark.createDataFrame([(-1, ["s1", "s2"], 40)], "doc_id long, sources array<string>, size long")
    found = mix_sources(rows.unionByName(both)).groupBy(F.element_at("sources", 1).alias("s")).agg(
        F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect()
    assert len(found) == 25_000 and all(abs(r.taken - r.target) <= r.largest for r in found if r.s not in ("s1", "s2"))


def test_sources_without_overlap_take_their_targets_as_in_the_flow():
    patterns = {("a",): 100, ("b",): 50, ("b", "c"): 30, ("d",): 7, (): 5}
    targets = {"a": 260.4, "b": 60.0, "c": 10.0, "d": 30.0}
    assert words_to_take(patterns, targets, 3) == route(patterns, {s: round(t) for s, t in targets.items()}, 3)


def test_odd_rows(spark):
    rows = [(1, ["a"], None), (2, None, 10), (3, [], 10), (4, ["a"], 0), (5, ["a", "a", None], 10), (5, ["a"], 10)]
    found = mix_sources(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert all(r.taken == 0 for r in found if r.doc_id < 5)
    assert mix_sources(frame(spark, [])).collect() == []


def test_running_total_over_buckets(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.getrandbits(64) - (1 << 63), i, rng.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, h long, i long, v long")
    found = {r.i: r.total for r in running_total(df, ["k"], "h", "i", "v", "total", buckets=8).collect()}
    for key in "ab":
        total = 0
        for _, _, i, v in sorted(r for r in rows if r[0] == key):
            total += v
            assert found[i] == total


def test_short_documents_fill_the_gap_of_a_long_one(spark):
    """The long document is too long to take, and those of the next smaller
    size are too few to stand in for it."""
    sizes = [30_000] + [150] * 20 + [90] * 300
    rows = [(i, ["a"], size) for i, size in enumerate(sizes)] + [(1000 + i, ["b"], 100) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    found = mix_sources(docs, {"a": 1, "b": 3}, budget=0.5).where("sources[0] = 'a'").collect()
    assert 0 < found[0].target < 30_000
    assert abs(sum(r.taken for r in found) - found[0].target) <= 75
