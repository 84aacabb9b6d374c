"""League totals with every subtotal, and draft returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import latest_reports, season_of


def league_totals(game: DataFrame) -> DataFrame:
    """Games, wins and points over every choice of season, team and side, from
    all three to none; ``level`` names the choice.

    A NULL ``season_start`` in a level with ``season`` means games of unknown
    season. A game counts once, also where both its sides are added up. Sides
    are summed per season, team and side first, so the subtotals are made from
    a table of the league's size.
    """
    other = F.col("team_id_home") != F.col("team_id_away")
    sides = F.array(*(F.struct(
        F.col(f"team_id_{own}").alias("team_id"), F.lit(own).alias("side"), F.col(f"pts_{own}").alias("points"),
        (F.col(f"pts_{own}") > F.col(f"pts_{opponent}")).alias("won"),
        # of the two sides of a game, those that count it for the league and for their team
        F.lit(own == "home").alias("for_league"), (F.lit(True) if own == "home" else other).alias("for_team"))
        for own, opponent in (("home", "away"), ("away", "home"))))
    games = latest_reports(game).where("pts_home IS NOT NULL AND pts_away IS NOT NULL")
    small = (games.select(season_of(game).alias("season_start"), F.inline(sides))
             .groupBy("season_start", "team_id", "side")
             .agg(F.count("side").alias("sides"), F.count_if("for_league").alias("for_league"),
                  F.count_if("for_team").alias("for_team"), F.count_if("won").alias("wins"), F.sum("points").alias("points")))
    total = small.cube("season_start", "team_id", "side").agg(
        *(F.grouping(c).alias(f"no_{c}") for c in ("season_start", "team_id", "side")),
        *(F.sum(c).alias(c) for c in ("sides", "for_league", "for_team", "wins", "points")))
    chosen = F.concat_ws("+", *(F.when(F.col(f"no_{c}") == 0, name) for c, name in (
        ("season_start", "season"), ("team_id", "team"), ("side", "side"))))
    counted = (F.when(F.col("no_side") == 0, F.col("sides")).when(F.col("no_team_id") == 0, F.col("for_team"))
               .otherwise(F.col("for_league")))
    return total.where("sides IS NOT NULL").select(
        F.coalesce(F.nullif(chosen, F.lit("")), F.lit("league")).alias("level"), "season_start", "team_id", "side",
        counted.alias("games"), "wins", "points")


def draft_return_by_team(draft: DataFrame, attrs: DataFrame) -> DataFrame:
    """How each franchise's picks turned out beside what their positions let
    expect: mean impact of its players today, the mean over all teams at the
    same positions, and the ``surplus``.

    Repeated picks count once; picks without a known impact do not count.
    Picks are added up per team and position first.
    """
    impact = attrs.where("pie IS NOT NULL").select(F.col("id").alias("id_player"), "pie")
    counted = (draft.distinct().join(impact, "id_player").groupBy("id_team", "number_pick_overall")
               .agg(F.count("pie").alias("n"), F.sum("pie").alias("sum")))
    expected = counted.groupBy("number_pick_overall").agg((F.sum("sum") / F.sum("n")).alias("mean"))
    return (counted.join(expected, "number_pick_overall").groupBy(F.col("id_team").alias("team_id"))
            .agg(F.sum("n").alias("picks"), (F.sum("sum") / F.sum("n")).alias("avg_impact"),
                 (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("expected_impact"))
            .withColumn("surplus", F.col("avg_impact") - F.col("expected_impact")))
