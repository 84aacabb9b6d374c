"""Team spellings: which franchise each name in the league's files means."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import SIDES, latest_reports, season_of, split_sides
from courtside.operators.lookups import broadcast_lookup

# Columns that spell a team beside the column with its franchise id
SPELLINGS = {
    "game": [(f"{name}_{side}", f"team_id_{side}") for side in ("home", "away")
             for name in ("team_name", "team_abbreviation")],
    "game_inactive_players": [("team_name", "team_id"), ("team_abbreviation", "team_id")],
    "player_attributes": [("team_name", "team_id"), ("team_abbreviation", "team_id")],
    "draft": [("name_team", "id_team"), ("team_name", "id_team"), ("slug_team", "id_team")],
    "team_attributes": [("abbreviation", "id"), ("nickname", "id")],
    "team_history": [("nickname", "id")],
}


def _pairs(df: DataFrame, columns: list[tuple[Column, str]]) -> DataFrame:
    """Distinct ``spelling, team_id`` of one table, in one pass over it."""
    entries = [F.struct(spelling.alias("spelling"), F.col(team).alias("team_id")) for spelling, team in columns]
    return df.select(F.inline(F.array(*entries))).where("spelling IS NOT NULL").distinct()


def resolve_team_names(tables: dict[str, DataFrame]) -> DataFrame:
    """``spelling, team_id, match`` for every spelling of a team in the league.

    A spelling found beside one franchise id is that franchise's (``exact``),
    and beside several it is ``shared``. Contracts carry names only; a name
    found nowhere else takes the franchise of the longest nickname that stands
    in it as whole words (``nickname``, or ``shared`` if that belongs to
    several), else ``none``. Names are reduced to distinct ones before they
    meet the nicknames.
    """
    full_name = F.concat_ws(" ", "city", "nickname")
    known = reduce(DataFrame.unionByName, [
        _pairs(tables[name], [(F.col(spelling), team) for spelling, team in columns]
               + ([(full_name, "id")] if name in ("team_attributes", "team_history") else []))
        for name, columns in SPELLINGS.items()]).distinct()
    nicknames = broadcast_lookup(reduce(DataFrame.unionByName, [
        tables[name].select("nickname", F.col("id").alias("owner")) for name in ("team_attributes", "team_history")])
        .where("nickname IS NOT NULL").distinct())
    contracts = tables["player_salary"].select(F.col("name_team").alias("spelling")).where("spelling IS NOT NULL").distinct()
    spaced = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    found = (contracts.join(known, "spelling", "left_anti")
             .join(nicknames, spaced(F.col("spelling")).contains(spaced(F.col("nickname"))), "left")
             .groupBy("spelling", F.length("nickname").alias("size")).agg(F.collect_set("owner").alias("owners"))
             .groupBy("spelling").agg(F.max_by("owners", F.coalesce("size", F.lit(-1))).alias("owners")))
    one = F.size("owners") == 1
    by_id = known.groupBy("spelling").agg(F.collect_set("team_id").alias("owners"))
    return (by_id.withColumn("match", F.when(one, "exact").otherwise("shared"))
            .unionByName(found.withColumn("match", F.when(one, "nickname").when(F.size("owners") == 0, "none")
                                          .otherwise("shared")))
            .select("spelling", F.when(one, F.col("owners")[0]).alias("team_id"), "match"))


def team_names_by_era(game: DataFrame, draft: DataFrame, history: DataFrame) -> DataFrame:
    """Whether each team name in games and drafts was the franchise's name in
    that year: ``source, year, team_id, team_name, uses, verdict``.

    An era gives a franchise the name ``city nickname`` for its years, both
    ends included; the greatest closing year of the table means that the era is
    still open. Where eras overlap, each of their names is right. ``other_era``
    is a name that the franchise had in other years, ``unknown`` one that it
    never had. Names are counted per year before they meet the eras.
    """
    games = latest_reports(game).select("game_id", season_of(game).alias("year"),
                                        *[f"{p}_{s}" for s in SIDES for p in ("team_id", "team_name")])
    names = (split_sides(games.where("year IS NOT NULL"), keep=("year",))
             .select(F.lit("game").alias("source"), "year", "team_id", "team_name")
             .unionByName(draft.select(F.lit("draft").alias("source"), F.col("year_draft").alias("year"),
                                       F.col("id_team").alias("team_id"), F.col("name_team").alias("team_name"))))
    used = names.groupBy("source", "year", "team_id", "team_name").agg(F.count(F.lit(1)).alias("uses"))
    still_open = F.col("yearactivetill") == history.agg(F.max("yearactivetill")).scalar()
    eras = (history.select(F.col("id").alias("team_id"), F.concat("city", F.lit(" "), "nickname").alias("team_name"),
                           F.struct("yearfounded", F.when(~still_open, F.col("yearactivetill")).alias("until")).alias("era"))
            .groupBy("team_id", "team_name").agg(F.collect_set("era").alias("eras")))
    covers = F.exists("eras", lambda e: (e.yearfounded <= F.col("year")) & (e.until.isNull() | (F.col("year") <= e.until)))
    return used.join(eras, ["team_id", "team_name"], "left").select(
        "source", "year", "team_id", "team_name", "uses",
        F.when(F.col("eras").isNull(), "unknown").when(covers, "right").otherwise("other_era").alias("verdict"))
