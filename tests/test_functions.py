"""Column expressions on hand-made values, including odd ones."""

import datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions import (
    duration_seconds, game_date, name_key, numeric_text, round_ratio, season_slug,
    season_start, strip_name_comma,
)


def test_season_start(spark):
    rows = [(22019, "2019"), (None, "2019-20"), (42021, None), (None, None), (None, "x"), (12012, "2013")]
    df = spark.createDataFrame(rows, "season_id int, season string")
    got = [r[0] for r in df.select(season_start()).collect()]
    assert got == [2019, 2019, 2021, None, None, 2012]


def test_game_date(spark):
    rows = [("2019-10-22 00:00:00", None), ("", "2019-10-23T00:00:00"), (None, "2019-10-24T00:00:00"),
            ("  2019-10-25", None), ("2019-02-30", "2019-03-01T00:00:00"), ("junk", None), (None, None)]
    df = spark.createDataFrame(rows, "game_date string, game_date_est string")
    got = [r[0] for r in df.select(game_date()).collect()]
    d = datetime.date
    assert got == [d(2019, 10, 22), d(2019, 10, 23), d(2019, 10, 24), d(2019, 10, 25), None, None, None]


def test_duration_seconds(spark):
    rows = [("2:47",), ("1:60",), ("208:71",), ("",), (None,), ("Q3 7:45",), ("12",)]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(duration_seconds("t")).collect()] == [167, 120, 12551, None, None, None, None]


def test_name_key_and_comma(spark):
    rows = [("AB Cd-e",), ("ab cde",), ("José Núñez Jr.",), (None,), ("Smith, John",), ("A,B, C",)]
    df = spark.createDataFrame(rows, "n string")
    got = df.select(name_key("n"), strip_name_comma("n")).collect()
    assert [r[0] for r in got] == ["abcde", "abcde", "josnezjr", "", "smithjohn", "abc"]
    assert [r[1] for r in got] == ["AB Cd-e", "ab cde", "José Núñez Jr.", None, "Smith John", "A,B, C"]


def test_numeric_text_and_slug(spark):
    rows = [("79.0",), ("6-7",), ("",), (None,), (" 80 in",), ("-.5",)]
    df = spark.createDataFrame(rows, "h string")
    got = [r[0] for r in df.select(numeric_text("h")).collect()]
    assert got == [Decimal("79.0000"), None, None, None, Decimal("80.0000"), Decimal("-0.5000")]
    years = spark.createDataFrame([(1999,), (2021,), (2009,)], "y int")
    assert [r[0] for r in years.select(season_slug("y")).collect()] == ["1999-00", "2021-22", "2009-10"]


def _half_away(n, d, places):
    q = Fraction(n, d) * 10 ** places
    whole = abs(q.numerator) * 2 + q.denominator
    mag = whole // (2 * q.denominator)
    return (mag if q >= 0 else -mag) / Fraction(10 ** places)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=30),
       st.integers(0, 4))
def test_round_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), places)).collect()]
    for (n, d), g in zip(pairs, got):
        assert Fraction(g) == _half_away(n, d, places), (n, d, places, g)
