"""League tables: standings per season and head-to-head records."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import round_ratio
from courtside.operators.games import SIDES, latest_reports, season_of, split_sides, team_schedule


def _decided_sides(game: DataFrame) -> DataFrame:
    """Side rows (team name and scores) of the games with both scores."""
    games = (latest_reports(game)
             .select("game_id", season_of(game).alias("season_start"),
                     *[f"{p}_{s}" for s in SIDES for p in ("team_name", "pts")])
             .where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()))
    return split_sides(games, keep=("season_start",))


def season_standings(game: DataFrame) -> DataFrame:
    """Per season start year and team (full name), over games with both
    scores: games, wins (own score greater), losses, the win rate rounded
    half away from zero to four places, and the rank within the season by
    win rate (ties share a rank, with a gap after).

    The rank window is partitioned by season and runs over one row per team
    and season.
    """
    per_team = (_decided_sides(game)
                .groupBy("season_start", F.col("team_name").alias("team"))
                .agg(F.count(F.lit(1)).alias("games"),
                     F.count_if(F.col("diff") > 0).alias("wins")))
    pct = round_ratio(F.col("wins"), F.col("games"), 4).cast("double")
    rank = F.rank().over(Window.partitionBy("season_start").orderBy(F.desc("win_pct")))
    return (per_team.withColumn("win_pct", pct)
            .withColumn("losses", F.col("games") - F.col("wins"))
            .withColumn("season_rank", rank.cast("int"))
            .select("season_start", "team", "games", "wins", "losses", "win_pct", "season_rank")
            .orderBy(F.asc_nulls_last("season_start"), "season_rank", "team"))


def head_to_head(game: DataFrame) -> DataFrame:
    """Every pair of teams (full names, ``team_a`` before ``team_b``) that
    met in a game with both scores: games, wins of each and the mean margin
    of ``team_a``. Pairs come from the games themselves, so their number is
    bounded by the games played."""
    games = (latest_reports(game)
             .select("team_name_home", "team_name_away", "pts_home", "pts_away")
             .where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()))
    home_first = F.col("team_name_home") <= F.col("team_name_away")
    margin = F.col("pts_home") - F.col("pts_away")
    oriented = games.select(
        F.when(home_first, F.col("team_name_home")).otherwise(F.col("team_name_away")).alias("team_a"),
        F.when(home_first, F.col("team_name_away")).otherwise(F.col("team_name_home")).alias("team_b"),
        F.when(home_first, margin).otherwise(-margin).alias("margin_a"))
    return (oriented.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("margin_a") > 0).alias("team_a_wins"),
                 F.count_if(F.col("margin_a") < 0).alias("team_b_wins"),
                 F.avg("margin_a").alias("avg_margin_a"))
            .orderBy("team_a", "team_b"))


def inactive_impact(game: DataFrame, inactives: DataFrame, attrs: DataFrame,
                    k: int = 50) -> DataFrame:
    """Per team id, over games with both scores: the record in games where
    one of the league's ``k`` highest-impact players (by ``pie``, ties by
    player id) was listed inactive for that team, beside the record in the
    team's other games, and the gap between the two win rates.

    A win is the own score being greater. Rates are exact ratios rounded half
    away from zero to four places; a rate is NULL without games, and so is
    the gap unless both kinds of game occurred.

    The top-``k`` list is a bounded top-k (``k`` rows) and is broadcast, so
    the listings are filtered inside each scan task; only the matching
    (game, team) pairs, deduplicated map-side, meet the game log in a join.
    """
    top = F.broadcast(attrs.where(F.col("pie").isNotNull())
                      .orderBy(F.desc("pie"), F.asc("id")).limit(k)
                      .select(F.col("id").alias("player_id")))
    star_out = (inactives.select("game_id", "team_id", "player_id")
                .join(top, "player_id", "left_semi")
                .select("game_id", "team_id").distinct()
                .withColumn("_out", F.lit(True)))
    # only the ids and scores are read: wider side rows would pull the name
    # and result columns through the scan and the shuffle for nothing
    games = (latest_reports(game)
             .select("game_id", "team_id_home", "team_id_away", "pts_home", "pts_away")
             .where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()))
    pair = F.array(*[F.struct(F.col(f"team_id_{own}").alias("team_id"),
                              (F.col(f"pts_{own}") - F.col(f"pts_{other}")).alias("diff"))
                     for own, other in (("home", "away"), ("away", "home"))])
    sides = (games.select("game_id", F.inline(pair))
             .join(star_out, ["game_id", "team_id"], "left"))
    out, win = F.col("_out").isNotNull(), F.col("diff") > 0
    per_team = (sides.groupBy("team_id")
                .agg(F.count_if(out).alias("games_star_out"),
                     F.count_if(out & win).alias("wins_star_out"),
                     F.count_if(~out).alias("games_without"),
                     F.count_if(~out & win).alias("wins_without")))
    go, wo = F.col("games_star_out"), F.col("wins_star_out")
    gw, ww = F.col("games_without"), F.col("wins_without")
    return (per_team.select(
                "team_id", "games_star_out", "wins_star_out",
                round_ratio(wo, go, 4).cast("double").alias("win_pct_star_out"),
                "games_without", "wins_without",
                round_ratio(ww, gw, 4).cast("double").alias("win_pct_without"),
                round_ratio(ww * go - wo * gw, gw * go, 4).cast("double").alias("gap"))
            .orderBy(F.desc_nulls_last("gap"), "team_id"))


def home_advantage_by_season(game: DataFrame) -> DataFrame:
    """Per season start year, over final reports with both scores: games,
    home wins (home score greater), the home win rate and the mean home
    margin, both exact ratios rounded half away from zero (four and two
    places). A NULL season is its own row.

    One grouping on the season with a map-side partial aggregate, so a
    season holding most of the games costs no more than any other.
    """
    games = (latest_reports(game)
             .select(season_of(game).alias("season_start"), "pts_home", "pts_away")
             .where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()))
    per_season = (games.groupBy("season_start")
                  .agg(F.count(F.lit(1)).alias("games"),
                       F.count_if(F.col("pts_home") > F.col("pts_away")).alias("home_wins"),
                       F.sum(F.col("pts_home") - F.col("pts_away")).alias("_margin")))
    return (per_season.select(
                "season_start", "games", "home_wins",
                round_ratio(F.col("home_wins"), F.col("games"), 4).cast("double")
                .alias("home_win_pct"),
                round_ratio(F.col("_margin"), F.col("games"), 2).cast("double")
                .alias("avg_home_margin"))
            .orderBy(F.asc_nulls_last("season_start")))


def absence_spells(game: DataFrame, inactives: DataFrame) -> DataFrame:
    """Runs of consecutive games that a player missed for a team.

    A team's games of a season are numbered by date, then id. Of the games a
    player is listed for, those whose number minus their place in the player's
    own list agree belong to one spell. Games without a season or a date are
    left out, and repeated listings count once.
    """
    order = Window.partitionBy("team_id", "season_start").orderBy("game_date", "game_id")
    schedule = team_schedule(game).withColumn("n", F.row_number().over(order))
    missed = inactives.select("game_id", "team_id", "player_id").distinct().join(schedule, ["game_id", "team_id"])
    whose = ["player_id", "team_id", "season_start"]
    spell = F.col("n") - F.row_number().over(Window.partitionBy(*whose).orderBy("n"))
    return (missed.withColumn("spell", spell).groupBy(*whose, "spell")
            .agg(F.min_by("game_id", "n").alias("first_game_id"), F.min("game_date").alias("first_date"),
                 F.max("game_date").alias("last_date"), F.count("n").alias("games_missed"))
            .drop("spell"))


def _solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pairs of teams: for each team, rating
    equals mean margin plus the mean rating of its opponents."""
    teams, place = np.unique(pairs["team_id"], return_inverse=True)
    opponent = np.searchsorted(teams, pairs["opponent"])
    meetings = np.zeros((len(teams), len(teams)))
    np.add.at(meetings, (place, opponent), pairs["games"])
    games = meetings.sum(1)
    margin = np.bincount(place, pairs["margin"], len(teams))
    rating = np.linalg.lstsq(np.diag(games) - meetings, margin, rcond=None)[0]
    group = np.arange(len(teams))
    for _ in teams:  # the smallest linked team names the group
        least = np.where(meetings > 0, group, len(teams)).min(1)
        if (least >= group).all():
            break
        group = np.minimum(group, least)
    rating -= (np.bincount(group, rating, len(teams)) / np.maximum(np.bincount(group, minlength=len(teams)), 1))[group]
    return pd.DataFrame({"season_start": pairs["season_start"].iloc[0], "team_id": teams,
                         "games": games.astype("int64"), "avg_margin": margin / games,
                         "schedule_strength": meetings @ rating / games, "rating": rating})


def season_team_ratings(game: DataFrame) -> DataFrame:
    """Each season's teams rated by margin and strength of schedule.

    A rating is the team's mean margin plus the mean rating of its opponents,
    one entry per game; within each group of teams linked by games, ratings
    average 0. Only games with both scores and a season count. Games are added
    up per pair of teams first, so what is solved per season has the size of
    the league and not of its games.
    """
    games = (latest_reports(game)
             .select("game_id", season_of(game).alias("season_start"), "team_id_home", "team_id_away",
                     "pts_home", "pts_away")
             .where("season_start IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL"))
    sides = F.array(
        F.struct(F.col("team_id_home").alias("team_id"), F.col("team_id_away").alias("opponent"),
                 (F.col("pts_home") - F.col("pts_away")).alias("margin")),
        F.struct(F.col("team_id_away").alias("team_id"), F.col("team_id_home").alias("opponent"),
                 (F.col("pts_away") - F.col("pts_home")).alias("margin")))
    pairs = (games.select("season_start", F.inline(sides)).groupBy("season_start", "team_id", "opponent")
             .agg(F.count("margin").alias("games"), F.sum("margin").alias("margin")))
    return pairs.groupBy("season_start").applyInPandas(
        _solve_ratings, "season_start int, team_id long, games long, avg_margin double, "
                        "schedule_strength double, rating double")
