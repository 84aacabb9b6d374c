"""Players: heights, impact estimates, name keys and draft classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import name_key, numeric_text, round_ratio
from courtside.operators.lookups import broadcast_lookup
from courtside.operators.payroll import apply_aliases, on_roster_payroll


def height_inches(attrs: DataFrame) -> DataFrame:
    """Each snapshot's free-text height as a number (``79.0`` gives 79.0,
    ``6-7`` and empty text give NULL)."""
    return attrs.select("id", numeric_text("height").alias("height_in"))


def _active_heights(player: DataFrame, attrs: DataFrame) -> DataFrame:
    heights = attrs.select("id", numeric_text("height").alias("height"))
    return (player.where(F.col("is_active") == F.lit(True))
            .select("id", "full_name").join(heights, "id")
            .where(F.col("height").isNotNull()))


def tallest_active_player(player: DataFrame, attrs: DataFrame) -> DataFrame:
    """The tallest active player (ties by full name, then id)."""
    return (_active_heights(player, attrs)
            .orderBy(F.desc("height"), F.asc_nulls_last("full_name"), "id")
            .select("full_name", F.col("height").cast("double").alias("height"))
            .limit(1))


def shortest_active_player(player: DataFrame, attrs: DataFrame) -> DataFrame:
    """The shortest active player (ties by full name, then id)."""
    return (_active_heights(player, attrs)
            .orderBy(F.asc("height"), F.asc_nulls_last("full_name"), "id")
            .select("full_name", F.col("height").cast("double").alias("height"))
            .limit(1))


def _active_pie(attrs: DataFrame) -> DataFrame:
    # PIE is a fraction with three places; summing it as a decimal keeps the
    # team totals and means exact.
    return (attrs.where((F.col("rosterstatus") == "Active") & F.col("pie").isNotNull())
            .groupBy("team_name")
            .agg(F.sum(F.col("pie").cast("decimal(12,3)")).alias("_pie"),
                 F.count(F.lit(1)).alias("_players")))


def team_player_value(attrs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` teams (nicknames) whose active players have the greatest
    summed impact estimate, with the mean and the player count."""
    return (_active_pie(attrs)
            .select("team_name",
                    round_ratio(F.col("_pie"), F.col("_players"), 3).cast("double")
                    .alias("avg_player_value"),
                    F.round("_pie", 3).cast("double").alias("total_player_value"),
                    F.col("_players").alias("active_players"))
            .orderBy(F.desc_nulls_last("total_player_value"), F.asc_nulls_last("team_name"))
            .limit(k))


def salary_to_value(salary: DataFrame, attrs: DataFrame, team_attributes: DataFrame,
                    k: int = 10, aliases=None, season: int | None = None) -> DataFrame:
    """Teams by on-roster payroll per unit of mean player impact, cheapest
    first, for the latest contract season or the one that starts in
    ``season``.

    Salary team names are full names and snapshot teams are nicknames; they
    meet through the franchise table (``city + ' ' + nickname``). Unmatched
    teams drop out.
    """
    payroll = apply_aliases(on_roster_payroll(salary, season), "name_team", aliases)
    names = team_attributes.select(
        F.concat("city", F.lit(" "), "nickname").alias("name_team"),
        F.col("nickname").alias("team_name")).distinct()
    joined = payroll.join(names, "name_team").join(_active_pie(attrs), "team_name")
    # payroll / (pie_sum / players) == payroll * players / pie_sum, in
    # thousandths so that both sides are whole numbers
    ratio = round_ratio(F.col("_sum") * F.col("_players") * 1000,
                        (F.col("_pie") * 1000).cast("decimal(38,0)"), 0)
    return (joined.select(
                "name_team",
                F.round("_sum", 0).cast("decimal(23,0)").alias("total_salary"),
                round_ratio(F.col("_pie"), F.col("_players"), 3).cast("double")
                .alias("avg_player_value"),
                F.when(F.col("_pie") > 0, ratio).cast("double")
                .alias("salary_to_value_ratio"))
            .orderBy(F.asc_nulls_last("salary_to_value_ratio"), F.asc_nulls_last("name_team"))
            .limit(k))


def player_name_keys(salary: DataFrame, draft: DataFrame) -> DataFrame:
    """Every distinct player name of salaries and draft picks with its key."""
    names = (salary.select(F.col("name_player").alias("name"))
             .unionByName(draft.select(F.col("name_player").alias("name")))
             .distinct())
    return names.select("name", name_key("name").alias("name_key"))


def latest_salary_per_player(salary: DataFrame) -> DataFrame:
    """Per name key, the most recent non-NULL salary row: greatest slug, then
    higher value, then team name. Empty keys are skipped.

    The top-1 filter on ``row_number`` lets Spark keep one row per key in
    each map task before the shuffle, so a key shared by very many rows does
    not overload the task that owns it.
    """
    keyed = (salary.where(F.col("value").isNotNull())
             .select(name_key("name_player").alias("name_key"), "name_player",
                     "name_team", "slug_season", "value")
             .where(F.col("name_key") != ""))
    w = Window.partitionBy("name_key").orderBy(
        F.desc_nulls_last("slug_season"), F.desc_nulls_last("value"),
        F.asc_nulls_last("name_team"))
    return (keyed.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank"))


def draft_class_by_salary(draft: DataFrame, salary: DataFrame, year: int = 2018,
                          draft_round: int = 1, k: int = 1) -> DataFrame:
    """The ``k`` picks of one draft year and round whose latest salary is
    highest, picks matched to salaries by name key."""
    picks = (draft.where((F.col("year_draft") == year) & (F.col("number_round") == draft_round))
             .select("name_player", name_key("name_player").alias("name_key"))
             .where(F.col("name_key") != ""))
    latest = latest_salary_per_player(salary).select("name_key", "slug_season", "value")
    return (picks.join(latest, "name_key")
            .select("name_player", "slug_season", F.col("value").alias("salary"))
            .orderBy(F.desc_nulls_last("salary"), F.asc_nulls_last("name_player"))
            .limit(k))


def draft_class_by_impact(draft: DataFrame, attrs: DataFrame, year: int = 2018,
                          k: int = 5) -> DataFrame:
    """The ``k`` picks of a draft year with the highest current impact
    estimate, matched by player id; picks without one drop out."""
    picks = draft.where(F.col("year_draft") == year).select(
        "name_player", F.col("number_pick_overall").alias("draft_position"),
        F.col("number_round").alias("draft_round"),
        F.col("name_team").alias("drafted_by_team"), "id_player")
    current = attrs.where(F.col("pie").isNotNull()).select(
        F.col("id").alias("id_player"), F.col("team_name").alias("current_team"),
        "pie", "pts", "ast", "reb", "all_star_appearances")
    return (picks.join(current, "id_player")
            .select("name_player", "draft_position", "draft_round", "drafted_by_team",
                    "current_team", "pie", "pts", "ast", "reb", "all_star_appearances")
            .orderBy(F.desc("pie"), F.asc_nulls_last("draft_position"),
                     F.asc_nulls_last("name_player"))
            .limit(k))


def player_profiles(player: DataFrame, attrs: DataFrame, draft: DataFrame,
                    salary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each player with team, draft pick and contracts, and the contracts set
    aside because they fit no player or several.

    Snapshots and picks join on the player id; of several picks the earliest
    counts. Contracts carry names only and fit the players with the same name
    key; repeated contract rows count once. A player is ``matched`` if the
    contracts fit nobody else, ``shared`` if they do, and ``none`` without
    any; only matched players get a number and a sum of contracts. Both sides
    are counted per key before they meet.

    Returns the profiles, one per player row, and the contracts with a
    ``reason``: ``no player`` or ``several players``.
    """
    key = lambda name: F.nullif(name_key(name), F.lit(""))
    contracts = salary.distinct().withColumn("name_key", key("name_player"))
    value = contracts.where("name_key IS NOT NULL").groupBy("name_key").agg(
        F.count(F.lit(1)).alias("_contracts"), F.sum("value").cast("decimal(22,2)").alias("_value"))
    named = player.select(F.col("id").alias("player_id"), "full_name", key("full_name").alias("name_key"))
    bearers = named.where("name_key IS NOT NULL").groupBy("name_key").agg(F.count(F.lit(1)).alias("_players"))
    picks = (draft.where("id_player IS NOT NULL").groupBy(F.col("id_player").alias("player_id"))
             .agg(F.min(F.struct("year_draft", "number_pick_overall")).alias("_pick")))
    snapshots = attrs.select(F.col("id").alias("player_id"), "team_id", "rosterstatus")
    match = (F.when(F.col("_contracts").isNull(), "none").when(F.col("_players") > 1, "shared").otherwise("matched"))
    matched = F.col("contract_match") == "matched"
    profiles = (named.join(snapshots, "player_id", "left").join(picks, "player_id", "left")
                .join(bearers.join(value, "name_key"), "name_key", "left").withColumn("contract_match", match)
                .select("player_id", "full_name", "team_id", "rosterstatus", "_pick.year_draft",
                        "_pick.number_pick_overall", "contract_match",
                        F.when(matched, F.col("_contracts")).otherwise(0).cast("bigint").alias("contracts"),
                        F.when(matched, F.col("_value")).alias("contract_value")))
    aside = (contracts.join(bearers, "name_key", "left").where("_players IS NULL OR _players > 1")
             .withColumn("reason", F.when(F.col("_players").isNull(), "no player").otherwise("several players"))
             .drop("name_key", "_players"))
    return profiles, aside


def roster_sketches(salary: DataFrame) -> DataFrame:
    """One summary per contract season of the players on a roster:
    ``slug_season, sketch``. Players are told apart by name key."""
    keyed = salary.where("is_on_roster").select("slug_season", name_key("name_player").alias("key")).where("key <> ''")
    return keyed.groupBy("slug_season").agg(F.hll_sketch_agg("key", F.lit(14)).alias("sketch"))


def roster_players_by_seasons(sketches: DataFrame) -> DataFrame:
    """How many different players were on a roster in every range of seasons,
    ``first_season`` to ``last_season``, from the seasons' summaries alone.

    Summaries merge without counting a player twice; the number is estimated
    with a standard error under one percent. ``sketches`` has a row per season
    and should be a stored table.
    """
    seasons = sketches.select("slug_season")
    first = broadcast_lookup(seasons.withColumnRenamed("slug_season", "first_season"))
    last = broadcast_lookup(seasons.withColumnRenamed("slug_season", "last_season"))
    return (sketches.join(first, F.col("first_season") <= F.col("slug_season"))
            .join(last, F.col("last_season") >= F.col("slug_season"))
            .groupBy("first_season", "last_season")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players")))
