"""Season calendars: games per season and the span of their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import game_date
from courtside.operators.games import latest_reports


def _calendar(game: DataFrame) -> DataFrame:
    games = latest_reports(game).select(
        "season", "team_id_home", game_date().alias("game_date"))
    return (games.groupBy("season")
            .agg(F.count(F.lit(1)).alias("total_games"),
                 F.count_distinct("team_id_home").alias("unique_teams"),
                 F.min("game_date").alias("first_date"),
                 F.max("game_date").alias("last_date"))
            .withColumn("duration_days",
                        F.datediff("last_date", "first_date").cast("int")))


def busiest_season(game: DataFrame) -> DataFrame:
    """The season text with the most games, its number of host teams and its
    first and last dates; ties go to the smaller season, NULL last."""
    return (_calendar(game)
            .orderBy(F.desc("total_games"), F.asc_nulls_last("season"))
            .select("season", "total_games", "unique_teams", "first_date",
                    "last_date", "duration_days")
            .limit(1))


def longest_season(game: DataFrame) -> DataFrame:
    """The season whose dated games span the most days (last minus first,
    without adding one); NULL durations and seasons sort last."""
    return (_calendar(game)
            .orderBy(F.desc_nulls_last("duration_days"), F.asc_nulls_last("season"))
            .select("season", "first_date", "last_date", "duration_days",
                    "total_games")
            .limit(1))


def season_calendar(game: DataFrame) -> DataFrame:
    """Every season with its games and date span, busiest first."""
    return (_calendar(game)
            .orderBy(F.desc("total_games"), F.desc_nulls_last("duration_days"),
                     F.asc_nulls_last("season"))
            .select("season", "total_games", "first_date", "last_date",
                    "duration_days"))
