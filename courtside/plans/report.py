"""The all-answers report: load the league, then answer every analysis
question over the stored tables and keep each answer as its own table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import (
    form, games, officials, payroll, players, scoring, seasons, states, team_rating,
)
from courtside.session import new_run_folder
from courtside.sources import loading
from courtside.sources.tables import LEAGUE_TABLES, read_league

Tables = dict[str, DataFrame]


def franchise_cities(team_attributes: DataFrame) -> DataFrame:
    """A team lookup from the franchise table: each full team name stands for
    its city, where no list of states is at hand."""
    return team_attributes.select(F.concat_ws(" ", "city", "nickname").alias("team"), F.col("city").alias("state"))


def nickname_rules(team_attributes: DataFrame) -> DataFrame:
    """Name rules from the franchise table: a team whose name contains a
    nickname belongs to that franchise's city, smaller franchise ids first."""
    return team_attributes.select(F.col("id").alias("priority"), F.col("nickname").alias("substring"),
                                  F.col("city").alias("state"))


# Every analysis question, as a function of the loaded tables.
ANSWERS: dict[str, Callable[[Tables], DataFrame]] = {
    "tallest_active_player": lambda t: players.tallest_active_player(t["player"], t["player_attributes"]),
    "shortest_active_player": lambda t: players.shortest_active_player(t["player"], t["player_attributes"]),
    "season_scoring_by_name": lambda t: scoring.season_scoring_by_name(t["game"]),
    "season_scoring_by_franchise": lambda t: scoring.season_scoring_by_franchise(t["game"], t["team_attributes"]),
    "officials_by_away_losses": lambda t: officials.officials_by_away_losses(t["game_officials"], t["game"]),
    "officials_by_away_loss_rate": lambda t: officials.officials_by_away_loss_rate(t["game_officials"], t["game"]),
    "top_payroll": lambda t: payroll.top_payroll(t["player_salary"]),
    "top_paid_players": lambda t: payroll.top_paid_players(t["player_salary"]),
    "payroll_vs_top_paid": lambda t: payroll.payroll_vs_top_paid(t["player_salary"]),
    "roster_payroll": lambda t: payroll.roster_payroll(t["player_salary"]),
    "team_player_value": lambda t: players.team_player_value(t["player_attributes"]),
    "salary_to_value": lambda t: players.salary_to_value(t["player_salary"], t["player_attributes"], t["team_attributes"]),
    "busiest_season": lambda t: seasons.busiest_season(t["game"]),
    "longest_season": lambda t: seasons.longest_season(t["game"]),
    "season_calendar": lambda t: seasons.season_calendar(t["game"]),
    "best_differential_by_name": lambda t: scoring.best_differential_by_name(t["game"]),
    "best_differential_by_franchise": lambda t: scoring.best_differential_by_franchise(t["game"]),
    "draft_class_by_salary": lambda t: players.draft_class_by_salary(t["draft"], t["player_salary"]),
    "draft_class_by_impact": lambda t: players.draft_class_by_impact(t["draft"], t["player_attributes"]),
    "state_payroll_by_lookup": lambda t: states.state_payroll_by_lookup(
        t["player_salary"], franchise_cities(t["team_attributes"])),
    "state_payroll_by_city": lambda t: states.state_payroll_by_city(t["player_salary"], t["team_attributes"]),
    "state_payroll_by_rules": lambda t: states.state_payroll_by_rules(
        t["player_salary"], nickname_rules(t["team_attributes"])),
    "home_away_split": lambda t: form.home_away_split(t["game"]),
    "close_game_record": lambda t: form.close_game_record(t["game"]),
    "blowout_share": lambda t: form.blowout_share(t["game"]),
    "offense_defense_rank": lambda t: form.offense_defense_rank(t["game"]),
    "home_away_consistency": lambda t: form.home_away_consistency(t["game"]),
    "recent_form": lambda t: form.recent_form(t["game"]),
    "payroll_efficiency": lambda t: team_rating.payroll_efficiency(t["game"], t["player_salary"]),
    "composite_team_score": lambda t: team_rating.composite_team_score(
        t["game"], t["player_salary"], t["game_inactive_players"]),
    "team_directory": lambda t: games.team_directory(t["game"]),
}


def answer_all(tables: Tables, out_dir: str) -> DataFrame:
    """Write each answer as Parquet below ``out_dir``; returns one row per
    answer: ``answer, rows, path``."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, question in ANSWERS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        question(tables).write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(
            F.lit(name).alias("answer"), F.count(F.lit(1)).alias("rows"),
            F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, counts)


def league_answers_report(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Load the raw tables of ``data_dir`` (cleaned, one report per game),
    then answer every question over the stored tables. These keep distinct
    rows, so repeated salary rows count once here."""
    out_dir = out_dir or new_run_folder(spark, "league-answers")
    loading.load_league(spark, read_league(spark, data_dir, LEAGUE_TABLES), f"{out_dir}/tables")
    loaded = loading.open_league(spark, f"{out_dir}/tables", LEAGUE_TABLES)
    return answer_all(loaded, f"{out_dir}/answers")
