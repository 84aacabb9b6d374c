"""Home-win prediction: scoring profiles, training features, logistic models
fitted with Spark MLlib, saved-model reuse, and roster-based features.

Models are unregularised logistic regressions fitted by iteratively
reweighted least squares (``GeneralizedLinearRegression`` with the binomial
family), each iteration one distributed aggregate over the feature rows, so
the training table never leaves the cluster.
"""

from __future__ import annotations

import time
import uuid

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import result_code
from courtside.sources.current import commit_folder, current_folder
from courtside.operators.games import latest_reports, season_of, split_sides
from courtside.operators.lookups import broadcast_lookup, computed_lookup

SCORING_FEATURES = ("home_avg", "visitor_avg")
ROSTER_FEATURES = ("home_avg_pts", "home_avg_ast", "home_avg_reb",
                   "away_avg_pts", "away_avg_ast", "away_avg_reb")
_STATS = ("pts", "ast", "reb", "pie")


def _scored_games(game: DataFrame) -> DataFrame:
    return (latest_reports(game)
            .select("game_id", "team_abbreviation_home", "team_abbreviation_away",
                    "pts_home", "pts_away")
            .where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()))


def team_scoring_profile(game: DataFrame) -> DataFrame:
    """Per team abbreviation, over games with both scores: mean points scored
    at home, scored away and conceded at home; a side without games is 0.

    One conditional aggregate over the per-side log, so each game is read
    once and a team's home and away means come from the same group.
    """
    log = split_sides(_scored_games(game))
    home = F.col("side") == "home"
    away = F.col("side") == "away"
    return (log.groupBy(F.col("team_abbr").alias("team"))
            .agg(F.avg(F.when(home, F.col("pts_for"))).alias("home_avg"),
                 F.avg(F.when(away, F.col("pts_for"))).alias("visitor_avg"),
                 F.avg(F.when(home, F.col("pts_against"))).alias("home_conceded_avg"))
            .fillna(0.0, ["home_avg", "visitor_avg", "home_conceded_avg"]))


def scoring_features(game: DataFrame) -> DataFrame:
    """One training row per game with both scores: the home-win label (a tie
    is 0) and the whole-history means of both teams (which include the
    labelled game itself)."""
    games = _scored_games(game)
    profile = computed_lookup(team_scoring_profile(game))
    home = profile.select(F.col("team").alias("home_team"), "home_avg")
    visitor = profile.select(F.col("team").alias("visitor_team"), "visitor_avg")
    return (games.select("game_id", F.col("team_abbreviation_home").alias("home_team"),
                         F.col("team_abbreviation_away").alias("visitor_team"),
                         (F.col("pts_home") > F.col("pts_away")).cast("int").alias("home_win"))
            .join(home, "home_team", "left").join(visitor, "visitor_team", "left")
            .fillna(0.0, ["home_avg", "visitor_avg"])
            .select("game_id", "home_team", "visitor_team", "home_win", "home_avg",
                    "visitor_avg"))


def logistic_pipeline(features: tuple[str, ...], label: str) -> Pipeline:
    """Assemble the feature columns and fit an unregularised logistic model
    with an intercept by maximum likelihood."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_features", labelCol=label,
        predictionCol="probability", fitIntercept=True, regParam=0.0,
        maxIter=25, tol=1e-8)
    return Pipeline(stages=[assembler, glm])


def coefficients(spark, model: PipelineModel, features: tuple[str, ...]) -> DataFrame:
    """``term, coefficient`` rows of a fitted pipeline: the intercept first.
    A model has a handful of coefficients, held by the driver anyway."""
    glm = model.stages[-1]
    rows = [("intercept", float(glm.intercept))]
    rows += [(name, float(c)) for name, c in zip(features, glm.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_win_model(features: DataFrame, cols: tuple[str, ...] = SCORING_FEATURES,
                  label: str = "home_win") -> PipelineModel:
    """Fit the home-win model on a feature table."""
    train = features.select(*cols, F.col(label).cast("double").alias(label))
    # Each solver iteration is one pass over the rows: keep the narrow
    # training frame in executor memory (spilling to disk) rather than
    # recomputing its joins every pass. Lost blocks are recomputed.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return logistic_pipeline(tuple(cols), label).fit(train)
    finally:
        train.unpersist()


def home_win_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``home_win_prob``, the modelled probability of a home
    win (the model's feature columns must be present)."""
    return (model.transform(rows).withColumnRenamed("probability", "home_win_prob")
            .drop("_features"))


# --- saved models ----------------------------------------------------------

def latest_saved_model(spark, path: str) -> PipelineModel | None:
    """The most recently saved model below ``path``, or None.

    Every save writes a new version folder and commits it in a small version
    table, so a save never deletes an earlier model and a failed save never
    leaves a half-written current model behind.
    """
    model_path = current_folder(spark, path)
    return PipelineModel.load(model_path) if model_path else None


def save_model(spark, model: PipelineModel, path: str) -> str:
    """Save ``model`` as a new version below ``path``; returns its folder."""
    model_path = f"{path.rstrip('/')}/model-{uuid.uuid4().hex}"
    model.write().save(model_path)
    commit_folder(spark, path, time.time_ns(), model_path)
    return model_path


def load_or_fit_win_model(spark, features: DataFrame | None, path: str, refit: bool = False,
                          cols: tuple[str, ...] = SCORING_FEATURES) -> PipelineModel:
    """Reuse the saved model at ``path`` unless ``refit``; otherwise fit on
    ``features`` and save the new model there (it then takes precedence).
    ``features`` is only read when a fit is needed."""
    if not refit:
        saved = latest_saved_model(spark, path)
        if saved is not None:
            return saved
    model = fit_win_model(features, cols)
    save_model(spark, model, path)
    return model


# --- scoring pairs -----------------------------------------------------------

def franchise_matchups(team_attributes: DataFrame) -> DataFrame:
    """Every ordered pair of distinct franchise abbreviations.

    The franchise table is a fixed list (one row per franchise, a few dozen),
    so the pairs are a few hundred rows whatever the size of the game data;
    one copy is broadcast once its size is checked.
    """
    teams = team_attributes.select("abbreviation").where(F.col("abbreviation").isNotNull()).distinct()
    home = teams.select(F.col("abbreviation").alias("home_team"))
    visitor = broadcast_lookup(teams.select(F.col("abbreviation").alias("visitor_team")))
    return home.join(visitor, F.col("home_team") != F.col("visitor_team"))


def predict_matchups(model: PipelineModel, matchups: DataFrame, profile: DataFrame) -> DataFrame:
    """Score a table of ``home_team, visitor_team`` pairs: the home team's
    ``home_avg`` and the visitor's ``visitor_avg`` (0 for an unknown team),
    the home and visitor win percentages and the probable winner (home only
    when p > 0.5)."""
    home = profile.select(F.col("team").alias("home_team"), "home_avg")
    visitor = profile.select(F.col("team").alias("visitor_team"), "visitor_avg")
    rows = (matchups.select("home_team", "visitor_team")
            .join(home, "home_team", "left").join(visitor, "visitor_team", "left")
            .fillna(0.0, ["home_avg", "visitor_avg"]))
    return _winner(home_win_probability(model, rows))


def _winner(scored: DataFrame) -> DataFrame:
    p = F.col("home_win_prob")
    return scored.select(
        "home_team", "visitor_team",
        F.round(p * 100, 1).alias("home_pct"), F.round((1 - p) * 100, 1).alias("visitor_pct"),
        F.when(p > 0.5, F.col("home_team")).otherwise(F.col("visitor_team")).alias("winner"))


def predict_home_winner(model: PipelineModel, game: DataFrame, home: str,
                        visitor: str) -> DataFrame:
    """Which of two teams probably wins at home.

    Follows the original prediction step: the home team's mean points scored
    at home and the visitor's mean points conceded at home, each 0 for a team
    that never hosted a game with both scores.
    """
    hosted = (_scored_games(game).groupBy(F.col("team_abbreviation_home").alias("team"))
              .agg(F.avg("pts_home").alias("h"), F.avg("pts_away").alias("c")))
    spark = game.sparkSession
    pair = spark.createDataFrame([(home, visitor)], "home_team string, visitor_team string")
    rows = (pair.join(hosted.select(F.col("team").alias("home_team"),
                                    F.col("h").alias("home_avg")), "home_team", "left")
            .join(hosted.select(F.col("team").alias("visitor_team"),
                                F.col("c").alias("visitor_avg")), "visitor_team", "left")
            .fillna(0.0, ["home_avg", "visitor_avg"]))
    return _winner(home_win_probability(model, rows))


def _backtest_season(games: pd.DataFrame) -> pd.DataFrame:
    """Fit on a season's earlier games and score its own. ``games`` has one
    row per season and pair of teams, with sums of its games."""
    target = games["target"].iloc[0]
    past, own = games[games["season_start"] < target], games[games["season_start"] == target]
    played = past.groupby("home")[["points_home", "games"]].sum(), past.groupby("away")[["points_away", "games"]].sum()
    home_avg = played[0]["points_home"] / played[0]["games"]
    away_avg = played[1]["points_away"] / played[1]["games"]

    def features(rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(rows)), rows["home"].map(home_avg).fillna(0.0),
                                rows["away"].map(away_avg).fillna(0.0)])

    x, n, wins = features(past), past["games"].to_numpy(float), past["home_wins"].to_numpy(float)
    centre = np.append(0.0, np.average(x[:, 1:], axis=0, weights=n))
    beta = np.zeros(3)
    for _ in range(50):  # Newton steps on centred features
        p = 1 / (1 + np.exp(-np.clip((x - centre) @ beta, -700, 700)))
        step = np.linalg.lstsq(((x - centre) * (n * p * (1 - p))[:, None]).T @ (x - centre),
                               (x - centre).T @ (wins - n * p), rcond=None)[0]
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-np.clip((features(own) - centre) @ beta, -700, 700)))
    n, wins = own["games"].to_numpy(), own["home_wins"].to_numpy()
    return pd.DataFrame({
        "season_start": [target], "training_games": [past["games"].sum()], "games": [n.sum()], "home_wins": [wins.sum()],
        "accuracy": [np.where(p > 0.5, wins, n - wins).sum() / n.sum()],
        "brier": [(wins * (1 - p) ** 2 + (n - wins) * p ** 2).sum() / n.sum()]})


def backtest_win_model(game: DataFrame) -> DataFrame:
    """How well the home-win model predicts each season from the seasons
    before it: ``season_start, training_games, games, home_wins, accuracy,
    brier``, for every season but the first.

    Team means and coefficients come from earlier games only. Both depend on
    games through sums per pair of teams, so games are added up per season and
    pair, and each season's fit works on a table of the league's size.
    """
    games = (latest_reports(game)
             .select("game_id", season_of(game).alias("season_start"), F.col("team_abbreviation_home").alias("home"),
                     F.col("team_abbreviation_away").alias("away"), "pts_home", "pts_away")
             .where("season_start IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL"))
    pairs = computed_lookup(games.groupBy("season_start", "home", "away").agg(
        F.count("game_id").alias("games"), F.count_if(F.col("pts_home") > F.col("pts_away")).alias("home_wins"),
        F.sum("pts_home").alias("points_home"), F.sum("pts_away").alias("points_away")))
    seasons = pairs.select(F.col("season_start").alias("target")).distinct()
    first = pairs.agg(F.min("season_start").alias("first"))
    return (seasons.join(first, F.col("target") > F.col("first")).drop("first")
            .join(pairs, F.col("season_start") <= F.col("target")).groupBy("target")
            .applyInPandas(_backtest_season, "season_start int, training_games long, games long, home_wins long, "
                                             "accuracy double, brier double"))


def project_standings(model: PipelineModel, game: DataFrame) -> DataFrame:
    """Every season's standings, with the wins that ``model`` expects from
    games without a result yet: ``season_start, team_id, wins, losses,
    open_games, expected_wins, projected_wins``.

    A game without both scores is open. Its home side wins with the modelled
    probability, from the home team's mean score at home and the visitor's
    away, 0 for an unknown team.
    """
    profile = computed_lookup(team_scoring_profile(game))
    home = profile.select(F.col("team").alias("team_abbreviation_home"), "home_avg")
    visitor = profile.select(F.col("team").alias("team_abbreviation_away"), "visitor_avg")
    games = (latest_reports(game)
             .select(season_of(game).alias("season_start"), "team_id_home", "team_id_away", "team_abbreviation_home",
                     "team_abbreviation_away", "pts_home", "pts_away")
             .where("season_start IS NOT NULL")
             .join(home, "team_abbreviation_home", "left").join(visitor, "team_abbreviation_away", "left")
             .fillna(0.0, ["home_avg", "visitor_avg"]))
    p = F.col("home_win_prob")
    is_open = F.col("pts_home").isNull() | F.col("pts_away").isNull()
    sides = F.array(*(F.struct(F.col(f"team_id_{own}").alias("team_id"), is_open.alias("open"),
                               F.coalesce(F.col(f"pts_{own}") > F.col(f"pts_{other}"), F.lit(False)).alias("won"),
                               F.when(is_open, chance).otherwise(0.0).alias("chance"))
                      for own, other, chance in (("home", "away", p), ("away", "home", 1 - p))))
    return (home_win_probability(model, games).select("season_start", F.inline(sides)).groupBy("season_start", "team_id")
            .agg(F.count_if("won").alias("wins"), F.count_if(~F.col("open") & ~F.col("won")).alias("losses"),
                 F.count_if("open").alias("open_games"), F.sum("chance").alias("expected_wins"))
            .withColumn("projected_wins", F.col("wins") + F.col("expected_wins")))


# --- roster features ---------------------------------------------------------

def _name_part(c: str):
    return F.lower(F.trim(F.col(c)))


def roster_features(game: DataFrame, attrs: DataFrame, inactives: DataFrame,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Per game and side, the mean season stats of the side's roster
    (snapshots with that abbreviation) minus the players listed inactive for
    that game and team (names compared trimmed and case-blind).

    Joining every game to its whole roster would produce games x roster rows.
    Instead the roster totals are computed once per abbreviation, and each
    game subtracts the totals of its few distinct inactive roster players. A
    game where either side has no roster rows is left out; means are 0 when
    nobody remains.
    """
    roster = attrs.select(F.col("team_abbreviation").alias("team_abbr"),
                          _name_part("first_name").alias("_fk"),
                          _name_part("last_name").alias("_lk"), *_STATS)
    sums = [F.sum(s).alias(f"_s_{s}") for s in _STATS]
    totals = computed_lookup(roster.groupBy("team_abbr").agg(
        F.count(F.lit(1)).alias("_n"), F.count("pie").alias("_n_pie"), *sums))
    games = latest_reports(game).select("game_id", *keep, *[f"{p}_{s}" for s in ("home", "away") for p in
                                                            ("team_id", "team_abbreviation")])
    for side in ("home", "away"):
        games = games.join(totals.select(F.col("team_abbr").alias(f"team_abbreviation_{side}")),
                           f"team_abbreviation_{side}", "left_semi")
    sides = split_sides(games, keep=keep).select("game_id", "side", "team_id", "team_abbr", *keep)
    listed = (inactives.select("game_id", "team_id", _name_part("first_name").alias("_fk"),
                               _name_part("last_name").alias("_lk"))
              .distinct())
    # names are looked up in all rosters, so that games are read only once
    out = (listed.join(roster, ["_fk", "_lk"])
           .groupBy("game_id", "team_id", "team_abbr")
           .agg(F.count(F.lit(1)).alias("_x"), F.count("pie").alias("_xn_pie"),
                *[F.sum(s).alias(f"_x_{s}") for s in _STATS]))
    per_side = (sides.join(totals, "team_abbr")
                .join(out, ["game_id", "team_id", "team_abbr"], "left")
                .fillna(0, ["_x", "_xn_pie"] + [f"_x_{s}" for s in _STATS]))

    def mean(s: str, n: str, x: str):
        left = F.col(n) - F.col(x)
        value = (F.coalesce(F.col(f"_s_{s}"), F.lit(0.0)) - F.col(f"_x_{s}")) / left
        return F.when(left > 0, value).otherwise(F.lit(0.0))

    return per_side.select(
        "game_id", "side", *keep, mean("pts", "_n", "_x").alias("avg_pts"),
        mean("ast", "_n", "_x").alias("avg_ast"), mean("reb", "_n", "_x").alias("avg_reb"),
        mean("pie", "_n_pie", "_xn_pie").alias("avg_pie"))


def roster_training_rows(game: DataFrame, attrs: DataFrame, inactives: DataFrame,
                         with_label: bool = True, keep_label: bool = False) -> DataFrame:
    """One row per game with roster features on both sides: the six model
    features and, with ``with_label``, ``home_win`` from ``wl_home`` (games
    without a home result left out). ``keep_label`` keeps every game and a
    ``home_win`` that is NULL where the result is unknown.

    Home and away features are folded into one row by a single aggregate per
    game rather than a self-join, so the feature lineage runs once.
    """
    feats = roster_features(game, attrs, inactives, keep=("wl_home",))
    home, away = F.col("side") == "home", F.col("side") == "away"
    pick = [F.max(F.when(cond, F.col(f"avg_{s}"))).alias(f"{side}_avg_{s}")
            for side, cond in (("home", home), ("away", away)) for s in ("pts", "ast", "reb")]
    rows = (feats.groupBy("game_id")
            .agg(F.count_if(home).alias("_h"), F.count_if(away).alias("_a"),
                 F.max("wl_home").alias("wl_home"), *pick)
            .where((F.col("_h") > 0) & (F.col("_a") > 0)))
    label = F.when(F.col("wl_home").isNotNull(), (result_code("wl_home") == "W").cast("int"))
    if with_label:
        rows = rows.where(F.col("wl_home").isNotNull()).withColumn("home_win", label)
    elif keep_label:
        rows = rows.withColumn("home_win", label)
    return rows.drop("_h", "_a", "wl_home")


def fit_roster_model(game: DataFrame, attrs: DataFrame, inactives: DataFrame) -> PipelineModel:
    """Home-win model on both sides' available-roster points, assists and
    rebounds (impact estimate is not a feature)."""
    rows = roster_training_rows(game, attrs, inactives)
    return fit_win_model(rows, ROSTER_FEATURES)


def score_roster_model(model: PipelineModel, game: DataFrame, attrs: DataFrame,
                       inactives: DataFrame) -> DataFrame:
    """Every game with roster features on both sides: the modelled home-win
    probability and the predicted result (1 when above one half)."""
    return scored_games(model, roster_training_rows(game, attrs, inactives, with_label=False))


def scored_games(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``game_id, home_win_prob, predicted_home_win`` for feature rows."""
    scored = home_win_probability(model, rows)
    return scored.select("game_id", "home_win_prob",
                         (F.col("home_win_prob") > 0.5).cast("int").alias("predicted_home_win"))


# --- box-score impact --------------------------------------------------------

def _impact_total(side: str):
    def c(name: str):
        return F.col(f"{name}_{side}")
    return (c("pts") + c("fgm") + c("ftm") - c("fga") - c("fta") + c("dreb") + c("oreb") / 2
            + c("ast") + c("stl") + c("blk") / 2 - c("pf") - c("tov"))


def impact_estimate(game: DataFrame) -> DataFrame:
    """Each side's share of its game's combined impact,
    ``pts + fgm + ftm - fga - fta + dreb + oreb/2 + ast + stl + blk/2 - pf - tov``;
    NULL when a count is missing or the game total is 0."""
    games = latest_reports(game).select(
        "game_id", "team_id_home", "team_id_away",
        _impact_total("home").alias("_xh"), _impact_total("away").alias("_xa"))
    total = F.col("_xh") + F.col("_xa")
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("team_id_home").alias("team_id"),
                 F.when(total != 0, F.col("_xh") / total).alias("impact")),
        F.struct(F.lit("away").alias("side"), F.col("team_id_away").alias("team_id"),
                 F.when(total != 0, F.col("_xa") / total).alias("impact")))
    return games.select("game_id", F.inline(sides))
