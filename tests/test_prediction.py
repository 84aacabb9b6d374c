"""Win models: coefficients against a brute-force Newton solve, saved-model
reuse, and scores consistent with the coefficients."""

import math
import os
import tempfile

import numpy as np

from courtside.operators import prediction
from courtside.plans import jobs
from courtside.sources.tables import read_table


def newton_logistic(x, y, steps=50):
    """Maximum-likelihood logistic regression by plain Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(hess, grad)
    return beta


def test_win_model_matches_newton(spark, sf_dir):
    coef = {r.term: r.coefficient for r in jobs.fit_win_model(spark, sf_dir).collect()}
    rows = jobs.scoring_features(spark, sf_dir).select("home_avg", "visitor_avg", "home_win").collect()
    x = np.array([[r.home_avg, r.visitor_avg] for r in rows])
    y = np.array([r.home_win for r in rows], dtype=float)
    beta = newton_logistic(x, y)
    for term, want in zip(("intercept", "home_avg", "visitor_avg"), beta):
        assert math.isclose(coef[term], want, rel_tol=1e-6, abs_tol=1e-8), (term, coef[term], want)


def test_roster_model_matches_newton(spark, sf_dir):
    coef = {r.term: r.coefficient for r in jobs.fit_roster_model(spark, sf_dir).collect()}
    game = read_table(spark, sf_dir, "game")
    rows = prediction.roster_training_rows(
        game, read_table(spark, sf_dir, "player_attributes"),
        read_table(spark, sf_dir, "game_inactive_players")).collect()
    x = np.array([[getattr(r, f) for f in prediction.ROSTER_FEATURES] for r in rows])
    y = np.array([r.home_win for r in rows], dtype=float)
    beta = newton_logistic(x, y)
    for term, want in zip(("intercept",) + prediction.ROSTER_FEATURES, beta):
        assert math.isclose(coef[term], want, rel_tol=1e-5, abs_tol=1e-7), (term, coef[term], want)


def test_saved_model_is_reused_and_refit_replaces_it(spark, sf_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-model-"), "win")
    game = read_table(spark, sf_dir, "game")
    features = prediction.scoring_features(game)
    first = prediction.load_or_fit_win_model(spark, features, path)
    # a second call must load, not fit: give it no features at all
    again = prediction.load_or_fit_win_model(spark, None, path)
    assert list(again.stages[-1].coefficients) == list(first.stages[-1].coefficients)
    assert spark.read.parquet(f"{path}/_commits").count() == 1
    # refit writes a new version, which then takes precedence
    prediction.load_or_fit_win_model(spark, features, path, refit=True)
    versions = spark.read.parquet(f"{path}/_commits").orderBy("version").collect()
    assert len(versions) == 2
    latest = prediction.latest_saved_model(spark, path)
    assert latest.uid == prediction.PipelineModel.load(versions[-1].path).uid


def test_matchup_scores_follow_coefficients(spark, sf_dir):
    coef = {r.term: r.coefficient for r in jobs.fit_win_model(spark, sf_dir).collect()}
    profile = {r.team: r for r in jobs.team_scoring_profile(spark, sf_dir).collect()}
    rows = jobs.predict_matchups(spark, sf_dir).collect()
    teams = {r.abbreviation for r in read_table(spark, sf_dir, "team_attributes").collect()}
    assert len(rows) == len(teams) * (len(teams) - 1)
    for r in rows:
        h = profile[r.home_team].home_avg if r.home_team in profile else 0.0
        v = profile[r.visitor_team].visitor_avg if r.visitor_team in profile else 0.0
        p = 1 / (1 + math.exp(-(coef["intercept"] + coef["home_avg"] * h + coef["visitor_avg"] * v)))
        assert abs(r.home_pct - round(100 * p, 1)) <= 0.1 + 1e-9
        assert abs(r.home_pct + r.visitor_pct - 100) <= 0.1 + 1e-9
        assert r.winner == (r.home_team if p > 0.5 else r.visitor_team)


def test_home_winner_uses_conceded_at_home_and_zero_for_unknown(spark, sf_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="courtside-model-"), "win")
    # "ZZZ" is a made-up abbreviation that never hosted a game
    row = jobs.predict_home_winner(spark, sf_dir, "ZZZ", "ZZZ", path).collect()[0]
    coef = {r.term: r.coefficient for r in jobs.fit_win_model(spark, sf_dir).collect()}
    p = 1 / (1 + math.exp(-coef["intercept"]))
    assert abs(row.home_pct - round(100 * p, 1)) <= 0.1 + 1e-9


def test_impact_shares_sum_to_one(spark, sf_dir):
    df = jobs.impact_estimate(spark, sf_dir)
    sums = (df.groupBy("game_id").agg({"impact": "sum", "*": "count"})
            .withColumnRenamed("sum(impact)", "s").where("s is not null").collect())
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_roster_scores_follow_coefficients(spark, sf_dir):
    coef = {r.term: r.coefficient for r in jobs.fit_roster_model(spark, sf_dir).collect()}
    scores = {r.game_id: r for r in jobs.score_roster_model(spark, sf_dir).collect()}
    rows = prediction.roster_training_rows(
        read_table(spark, sf_dir, "game"), read_table(spark, sf_dir, "player_attributes"),
        read_table(spark, sf_dir, "game_inactive_players"), with_label=False).collect()
    assert len(rows) == len(scores)
    for r in rows:
        z = coef["intercept"] + sum(coef[f] * getattr(r, f) for f in prediction.ROSTER_FEATURES)
        p = 1 / (1 + math.exp(-z))
        got = scores[r.game_id]
        assert abs(got.home_win_prob - p) < 1e-6
        assert got.predicted_home_win == int(p > 0.5) or abs(p - 0.5) < 1e-6
