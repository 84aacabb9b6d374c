"""Game officials and the away team's results in their games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import result_code, round_ratio
from courtside.operators.games import latest_reports


def official_name() -> Column:
    """``first_name last_name``, a NULL part counting as empty text."""
    return F.concat(F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("last_name"), F.lit("")))


def away_loss_games(game: DataFrame) -> DataFrame:
    """``game_id`` of every game whose final report is an away loss."""
    return (latest_reports(game).select("game_id", "wl_away")
            .where(result_code("wl_away") == "L").select("game_id"))


def officials_by_away_losses(officials: DataFrame, game: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` official names with the most away losses.

    Officials are grouped by full name as text, so different officials who
    share a name are merged; each (official, game) assignment counts once.
    Repeated assignments are dropped before the join (a map-side partial
    aggregate collapses copies before any shuffle), and the final count uses
    a map-side partial aggregate too, so a very busy official or a game with
    many copied assignment rows costs no more than any other.
    """
    assignments = officials.select(official_name().alias("official"),
                                   "official_id", "game_id").distinct()
    losses = assignments.join(away_loss_games(game), "game_id", "left_semi")
    return (losses.groupBy("official")
            .agg(F.count(F.lit(1)).alias("away_losses"))
            .orderBy(F.desc("away_losses"), F.asc_nulls_last("official"))
            .limit(k))


def officials_by_away_loss_rate(officials: DataFrame, game: DataFrame,
                                min_games: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` officials with at least ``min_games`` decided games and the
    highest share of away losses.

    Groups are (id, first name, last name) exactly as read; only games with a
    known away result count, and a loss is a result of exactly ``L``.
    """
    decided = (latest_reports(game).select("game_id", "wl_away")
               .where(F.col("wl_away").isNotNull())
               .select("game_id", (F.col("wl_away") == "L").alias("_loss")))
    # Each game has one decided row, so dropping repeated assignments before
    # the join gives the same rows and keeps copies out of the join shuffle.
    worked = (officials.select("official_id", "first_name", "last_name", "game_id")
              .distinct().join(decided, "game_id"))
    per_official = (worked.groupBy("official_id", "first_name", "last_name")
                    .agg(F.count(F.lit(1)).alias("total_games_officiated"),
                         F.count_if("_loss").alias("away_team_losses"))
                    .where(F.col("total_games_officiated") >= min_games))
    pct = round_ratio(F.col("away_team_losses") * 100,
                      F.col("total_games_officiated"), 2).cast("double")
    return (per_official.select("official_id", official_name().alias("referee_name"),
                                "total_games_officiated", "away_team_losses",
                                pct.alias("away_loss_percentage"))
            .orderBy(F.desc_nulls_last("away_loss_percentage"),
                     F.asc_nulls_last("official_id"), F.asc_nulls_last("referee_name"))
            .limit(k))


def official_home_bias(officials: DataFrame, game: DataFrame, min_games: int = 50) -> DataFrame:
    """Per official id with at least ``min_games`` decided games: the home
    team's win rate in their games beside the league-wide home win rate and
    the gap between the two, to flag unusual officiating.

    A game is decided when its final report's home result, trimmed and
    upper-cased, is ``W`` or ``L``; each (official, game) assignment counts
    once. The league rate is a one-row aggregate and is broadcast. Rates are
    exact ratios rounded half away from zero to four places; ordered by the
    absolute gap, largest first, then official id.
    """
    decided = (latest_reports(game).select("game_id", result_code("wl_home").alias("_wl"))
               .where(F.col("_wl").isin("W", "L"))
               .select("game_id", (F.col("_wl") == "W").cast("int").alias("_home_win")))
    league = F.broadcast(decided.agg(F.sum("_home_win").alias("_lw"),
                                     F.count(F.lit(1)).alias("_ln")))
    per_official = (officials.select("official_id", "game_id").distinct()
                    .join(decided, "game_id")
                    .groupBy("official_id")
                    .agg(F.count(F.lit(1)).alias("games"),
                         F.sum("_home_win").cast("bigint").alias("home_wins"))
                    .where(F.col("games") >= min_games))
    gap_num = F.col("home_wins") * F.col("_ln") - F.col("_lw") * F.col("games")
    gap_den = F.col("games") * F.col("_ln")
    return (per_official.join(league, how="inner")
            .select("official_id", "games", "home_wins",
                    round_ratio(F.col("home_wins"), F.col("games"), 4).cast("double")
                    .alias("home_win_pct"),
                    round_ratio(F.col("_lw"), F.col("_ln"), 4).cast("double")
                    .alias("league_home_win_pct"),
                    round_ratio(gap_num, gap_den, 4).cast("double").alias("gap"))
            .orderBy(F.desc(F.abs("gap")), "official_id"))


def official_crews(officials: DataFrame, game: DataFrame) -> DataFrame:
    """Every two officials who worked games together, with the home win rate
    and the mean points and fouls of these games, each beside the gap to the
    same measure over all games of the league.

    Officials are gathered per game, a handful, and paired there, so that
    assignments are not joined with themselves. Repeated assignments count
    once. Fouls skip games where a side's are unknown.
    """
    games = latest_reports(game).where("pts_home IS NOT NULL AND pts_away IS NOT NULL").select(
        "game_id", (F.col("pts_home") > F.col("pts_away")).cast("int").alias("home_win"),
        (F.col("pts_home") + F.col("pts_away")).alias("points"), (F.col("pf_home") + F.col("pf_away")).alias("fouls"))
    measures = {"home_win_rate": F.avg("home_win"), "avg_points": F.avg("points"), "avg_fouls": F.avg("fouls")}
    league = F.broadcast(games.agg(*(m.alias(f"league_{name}") for name, m in measures.items())))
    crew = F.array_sort("crew")
    pairs = F.flatten(F.transform(crew, lambda a, i: F.transform(
        F.slice(crew, i + 2, F.size(crew)), lambda b: F.struct(a.alias("official_id_1"), b.alias("official_id_2")))))
    crews = officials.groupBy("game_id").agg(F.collect_set("official_id").alias("crew")).where(F.size("crew") > 1)
    together = (games.join(crews, "game_id").select(F.inline(pairs), "home_win", "points", "fouls")
                .groupBy("official_id_1", "official_id_2")
                .agg(F.count("home_win").alias("games"), *(m.alias(name) for name, m in measures.items())))
    gaps = {"home_win_gap": "home_win_rate", "points_gap": "avg_points", "fouls_gap": "avg_fouls"}
    return together.join(league).select(
        "official_id_1", "official_id_2", "games", *measures,
        *((F.col(name) - F.col(f"league_{name}")).alias(gap) for gap, name in gaps.items()))
