"""Teams' schedules: rest before a game, form before it, and what absences
cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import name_key
from courtside.operators.games import dated_games, split_sides, team_schedule

SEASON = ("team_id", "season_start")


def _scored_sides(game: DataFrame) -> DataFrame:
    """Both sides of all games with a season, a date, both scores and two
    different teams: ``game_id, side, season_start, game_date, team_id`` and
    the own score less the other, ``diff``."""
    games = dated_games(game, ("team_id", "pts")).where(
        "pts_home IS NOT NULL AND pts_away IS NOT NULL AND team_id_home <> team_id_away")
    return split_sides(games, keep=("season_start", "game_date")).select(
        "game_id", "side", "season_start", "game_date", "team_id", "diff")


def rest_and_results(game: DataFrame) -> DataFrame:
    """Each team's results by days of rest before the game, per season.

    ``rest_days`` counts the days between a game and the team's previous one,
    neither included; it is 0 on the same and the next day, and NULL for the
    first game of a season. Games of a day follow in order of their ids.

    Of a day's games only the first can have had rest, so games are added up
    per team and day before days are put in order. The windows thereby hold a
    season's days and not its games.
    """
    days = (_scored_sides(game).groupBy(*SEASON, "game_date")
            .agg(F.count("diff").alias("games"), F.count_if(F.col("diff") > 0).alias("wins"),
                 F.sum("diff").alias("margin"), F.min_by("diff", "game_id").alias("first")))
    before = F.lag("game_date").over(Window.partitionBy(*SEASON).orderBy("game_date"))
    first_won = (F.col("first") > 0).cast("long")
    kinds = F.array(
        F.struct(F.datediff("game_date", before).alias("gap"), F.lit(1).cast("long").alias("games"),
                 first_won.alias("wins"), F.col("first").cast("long").alias("margin")),
        F.struct(F.lit(1).alias("gap"), (F.col("games") - 1).alias("games"), (F.col("wins") - first_won).alias("wins"),
                 (F.col("margin") - F.col("first")).alias("margin")))
    return (days.withColumn("kinds", kinds).select(*SEASON, F.inline("kinds")).where("games > 0")
            .groupBy("season_start", "team_id", (F.col("gap") - 1).alias("rest_days"))
            .agg(F.sum("games").alias("games"), (F.sum("wins") / F.sum("games")).alias("win_rate"),
                 (F.sum("margin") / F.sum("games")).alias("avg_margin")))


def form_before_game(game: DataFrame, n: int = 10) -> DataFrame:
    """Every game's two sides with their form before it: ``games_before`` (up
    to ``n``), ``wins_before`` and ``avg_margin_before`` over the team's last
    games of the season, never the game itself, beside ``won``.

    A team's season is cut into months. Each month starts from the last ``n``
    games before it, which are carried over, so that months are put in order
    apart from each other.
    """
    sides = _scored_sides(game).withColumn("month", F.trunc("game_date", "month"))
    month, in_order = [*SEASON, "month"], ["game_date", "game_id"]
    newest = F.row_number().over(Window.partitionBy(*month).orderBy(*[F.desc(c) for c in in_order]))
    last = (sides.withColumn("age", newest).where(F.col("age") <= n).groupBy(*month)
            .agg(F.array_sort(F.collect_list(F.struct(*in_order, "diff"))).alias("last")))
    earlier = Window.partitionBy(*SEASON).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.flatten(F.collect_list("last").over(earlier))
    carried = last.withColumn("carried", carried).select(*month, F.inline(F.slice(
        "carried", F.greatest(F.size("carried") - n + 1, F.lit(1)), F.lit(n))))
    before = Window.partitionBy(*month).orderBy(*in_order).rowsBetween(-n, -1)
    return (sides.unionByName(carried, allowMissingColumns=True)
            .withColumns({"games_before": F.count("diff").over(before),
                          "wins_before": F.count_if(F.col("diff") > 0).over(before),
                          "avg_margin_before": F.avg("diff").over(before)})
            .where("side IS NOT NULL")
            .select("game_id", "side", "season_start", "team_id", "games_before", "wins_before",
                    "avg_margin_before", (F.col("diff") > 0).cast("int").alias("won")))


def player_contracts(player: DataFrame, salary: DataFrame) -> DataFrame:
    """What each player earns per contract year, over all teams: ``player_id,
    year, salary``.

    Contracts carry names only and belong to the player with the same name
    key, if there is exactly one. Repeated rows count once; contracts without
    a value or a year are left out.
    """
    year = F.regexp_substr("slug_season", F.lit("[0-9]{4}")).cast("int")
    contracts = (salary.where("value IS NOT NULL").distinct()
                 .groupBy(name_key("name_player").alias("name_key"), year.alias("year"))
                 .agg(F.sum("value").cast("decimal(22,2)").alias("salary")).where("name_key <> '' AND year IS NOT NULL"))
    bearers = (player.groupBy(name_key("full_name").alias("name_key"))
               .agg(F.count("id").alias("players"), F.max("id").alias("player_id")).where("players = 1"))
    return contracts.join(bearers, "name_key").select("player_id", "year", "salary")


def absence_cost(game: DataFrame, inactives: DataFrame, player: DataFrame, salary: DataFrame) -> DataFrame:
    """What each team paid a player for the games missed in a season.

    The salary is that of the contract year in force: the latest one that is
    not after the season's start year; a player with later contracts only has
    none (NULL). The cost is the missed share of the team's games. Absences
    are counted before they meet the contracts.
    """
    schedule = team_schedule(game)
    played = schedule.groupBy(*SEASON).agg(F.count("game_id").alias("games"))
    whose = ["player_id", *SEASON]
    missed = (inactives.select("game_id", "team_id", "player_id").distinct().join(schedule, ["game_id", "team_id"])
              .groupBy(*whose).agg(F.count("game_id").alias("games_missed")))
    contracts = player_contracts(player, salary).withColumnRenamed("player_id", "bearer")
    in_force = (missed.join(contracts, (F.col("player_id") == F.col("bearer")) & (F.col("year") <= F.col("season_start")), "left")
                .groupBy(*whose, "games_missed").agg(F.max_by("salary", "year").alias("salary")))
    cost = F.col("salary").cast("double") * F.col("games_missed") / F.col("games")
    return in_force.join(played, [*SEASON]).select(*whose, "games_missed", "salary", cost.alias("absence_cost"))
