"""Generic cleaning steps on hand-made rows."""

from pyspark.sql import types as T

from courtside.operators import cleaning


def test_strip_embedded_commas(spark):
    df = spark.createDataFrame([("Smith, John",), ("a,b, c",), (None,)], "n string")
    assert [r.n for r in cleaning.strip_embedded_commas(df, ["n"]).collect()] == ["Smith John", "a,b, c", None]
    assert [r.n for r in cleaning.strip_embedded_commas(df, ["n"], "all").collect()] == \
        ["Smith  John", "a b  c", None]


def test_dedupe_by_key_first_and_last(spark):
    # made-up rows: key 1 reported three times, key 2 once
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "x")], "k int, pos int, v string")
    last = {r.k: r.v for r in cleaning.dedupe_by_key(df, ["k"], ["pos"]).collect()}
    first = {r.k: r.v for r in cleaning.dedupe_by_key(df, ["k"], ["pos"], keep="first").collect()}
    assert last == {1: "c", 2: "x"} and first == {1: "a", 2: "x"}
    # idempotent and independent of partitioning
    again = cleaning.dedupe_by_key(cleaning.dedupe_by_key(df.repartition(3), ["k"], ["pos"]), ["k"], ["pos"])
    assert {r.k: r.v for r in again.collect()} == last


def test_durations_numeric_and_retype(spark):
    df = spark.createDataFrame([("2:47", "79.0", "12"), ("x", "6-7", "b")], "t string, h string, n string")
    out = cleaning.coerce_numeric(cleaning.normalize_durations(df, ["t"]), ["h"])
    assert [(r.t, None if r.h is None else float(r.h)) for r in out.collect()] == [(167, 79.0), (None, None)]
    typed = cleaning.retype_columns(df, {"n": "int", "t": "int"}, reset=["t"])
    assert [(r.n, r.t) for r in typed.collect()] == [(12, None), (None, None)]


def test_duplicate_keys_and_sample(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (2, 3), (3, 4)], "k int, v int")
    assert [(r.k, r["count"]) for r in cleaning.duplicate_keys(df, ["k"]).collect()] == [(1, 2)]
    assert [r.k for r in cleaning.non_null_sample(df, "v", ["k", "v"], 2).collect()] == [1, 2]


def test_schema_violations(spark):
    raw = spark.createDataFrame([("1", "18729.0", "abc"), (None, "6-7", "toolongtext"), ("x", "", "ok")],
                                "id string, weight string, code string")
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("weight", T.IntegerType()),
        T.StructField("code", T.StringType(), metadata={"max_length": 5})])
    got = {(r.column_name, r.rule): r.violations for r in
           cleaning.schema_violations(raw, schema, key=["id"]).collect()}
    assert got == {("id", "wrong_type"): 1, ("weight", "wrong_type"): 2, ("code", "too_long"): 1,
                   ("id", "null_key"): 1}
