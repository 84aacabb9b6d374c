"""The all-answers report: answers over the loaded tables equal the same
questions asked of the raw tables with repeated rows removed (the load keeps
one report per game and the distinct rows of every other table)."""

import tempfile

import pytest

from courtside.plans import report
from courtside.sources.tables import LEAGUE_TABLES, read_league
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def answers(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="answers-")
    return {r.answer: r for r in report.league_answers_report(spark, odd_dir, out).collect()}


@pytest.fixture(scope="module")
def raw_distinct(spark, odd_dir):
    raw = read_league(spark, odd_dir, LEAGUE_TABLES)
    return {name: (df if name == "game" else df.distinct()) for name, df in raw.items()}


def test_every_question_answered(answers):
    assert set(answers) == set(report.ANSWERS)


@pytest.mark.parametrize("name", sorted(report.ANSWERS))
def test_answer_matches_raw_tables(spark, answers, raw_distinct, name):
    stored = spark.read.parquet(answers[name].path)
    direct = report.ANSWERS[name](raw_distinct)
    assert stored.columns == direct.columns
    assert_same_rows(stored.collect(), direct.collect())
