"""Scoring by season: means of points scored and conceded, best margins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import round_ratio
from courtside.operators.games import latest_reports, split_sides

def _side_cols(*prefixes: str) -> list[str]:
    return [f"{p}_{s}" for s in ("home", "away") for p in prefixes]


_BY_NAME = ("team_abbreviation", "team_name", "pts")


def _scored_sides(game: DataFrame, both_scores: bool,
                  prefixes: tuple[str, ...] = _BY_NAME) -> DataFrame:
    """Side rows with the season text, built from the ``prefixes`` per-side
    columns only."""
    games = latest_reports(game).select("game_id", "season", *_side_cols(*prefixes))
    if both_scores:
        games = games.where(F.col("pts_home").isNotNull()
                            & F.col("pts_away").isNotNull())
    return split_sides(games, keep=("season",))


def season_scoring_by_name(game: DataFrame) -> DataFrame:
    """Mean points for and against per season text, abbreviation and name.

    Each mean skips its own NULL scores; the season is the text as read, so
    ``2019`` and ``2019-20`` are separate groups and NULL is a group.
    """
    return (_scored_sides(game, both_scores=False)
            .groupBy("season", "team_abbr", "team_name")
            .agg(F.avg("pts_for").alias("avg_pts_for"),
                 F.avg("pts_against").alias("avg_pts_against"))
            .orderBy(F.asc_nulls_last("season"), F.asc_nulls_last("team_abbr"),
                     F.asc_nulls_last("team_name")))


def season_scoring_by_franchise(game: DataFrame,
                                team_attributes: DataFrame) -> DataFrame:
    """Mean points scored and allowed per season and franchise id.

    Only games with both scores count. Means are rounded half away from zero
    to one place; the nickname comes from the franchise table (NULL for an
    unknown id). The join is left to adaptive execution, which broadcasts the
    franchise table once it has measured it to be small.
    """
    per_team = (_scored_sides(game, both_scores=True, prefixes=("team_id", "pts"))
                .groupBy("season", "team_id")
                .agg(F.sum("pts_for").alias("_for"),
                     F.sum("pts_against").alias("_against"),
                     F.count(F.lit(1)).alias("games_played")))
    names = team_attributes.select(
        F.col("id").alias("team_id"), "nickname").dropDuplicates(["team_id"])
    return (per_team.join(names, "team_id", "left")
            .select("season", "team_id", "nickname",
                    round_ratio(F.col("_for"), F.col("games_played"), 1)
                    .cast("double").alias("avg_points_scored"),
                    round_ratio(F.col("_against"), F.col("games_played"), 1)
                    .cast("double").alias("avg_points_allowed"),
                    "games_played")
            .orderBy(F.asc_nulls_last("season"), F.asc_nulls_last("team_id")))


def best_differential_by_name(game: DataFrame,
                              seasons: Iterable[int | str] = (2017, 2018)) -> DataFrame:
    """For each given season, the team with the best unrounded mean margin.

    A game belongs to a season when the first four characters of its season
    text equal it. Ties break on abbreviation, then name; NULL means last.
    """
    wanted = [str(s) for s in seasons]
    sides = (_scored_sides(game, both_scores=False)
             .withColumn("season", F.substring("season", 1, 4))
             .where(F.col("season").isin(wanted)))
    means = (sides.groupBy("season", "team_abbr", "team_name")
             .agg(F.avg("diff").alias("avg_diff")))
    w = Window.partitionBy("season").orderBy(
        F.desc_nulls_last("avg_diff"), F.asc_nulls_last("team_abbr"),
        F.asc_nulls_last("team_name"))
    return (means.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1")
            .select("season", "team_abbr", "team_name", "avg_diff")
            .orderBy("season"))


def best_differential_by_franchise(game: DataFrame, season: str = "2017") -> DataFrame:
    """The franchise (id and name) with the best mean margin in one season,
    the season text matched exactly; mean rounded to two places."""
    games = (latest_reports(game)
             .where((F.col("season") == season) & F.col("pts_home").isNotNull()
                    & F.col("pts_away").isNotNull())
             .select("game_id", *_side_cols("team_id", "team_name", "pts")))
    per_team = (split_sides(games).groupBy("team_id", "team_name")
                .agg(F.sum("diff").alias("_diff"),
                     F.count(F.lit(1)).alias("games_played")))
    rounded = round_ratio(F.col("_diff"), F.col("games_played"), 2).cast("double")
    return (per_team.select(F.lit(season).alias("season"), "team_id", "team_name",
                            rounded.alias("avg_point_differential"), "games_played")
            .orderBy(F.desc_nulls_last("avg_point_differential"),
                     F.asc_nulls_last("team_id"), F.asc_nulls_last("team_name"))
            .limit(1))
