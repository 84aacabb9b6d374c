"""Plan shape and laws: no Python in analysis plans, no cartesian products,
one scan of the game table for the game log, pruned and pushed-down scans,
and the game log's laws."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from courtside.operators.games import clean_games, is_loaded, select_season
from courtside.plans import jobs
from courtside.sources import loading
from courtside.sources.tables import LEAGUE_TABLES, read_league, read_table

ANALYSES = ["team_games", "home_away_split", "close_game_record", "offense_defense_rank", "recent_form",
            "officials_by_away_losses", "officials_by_away_loss_rate", "season_scoring_by_franchise",
            "roster_payroll", "salary_to_value", "latest_salary_per_player", "draft_class_by_salary",
            "composite_team_score", "roster_features", "state_payroll_by_city", "busiest_season",
            "inactive_impact", "season_standings", "official_home_bias", "absence_spells",
            "payroll_by_season"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_cartesian(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_team_games_scans_game_once(spark, sf_dir):
    plan = _plan(jobs.team_games(spark, sf_dir))
    assert plan.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(jobs.duplicate_game_ids(spark, sf_dir))
    assert "ReadSchema: struct<game_id:bigint>" in plan


@pytest.mark.parametrize("name", ["home_away_split", "season_standings", "inactive_impact",
                                  "season_scoring_by_franchise", "team_payroll_history"])
def test_side_log_reads_only_the_side_columns_it_uses(spark, sf_dir, name):
    game_scans = [line for line in _plan(getattr(jobs, name)(spark, sf_dir)).splitlines()
                  if "FileScan parquet" in line and "game.parquet" in line]
    assert game_scans
    for scan in game_scans:
        assert "team_abbreviation_home" not in scan and "team_abbreviation_away" not in scan


def test_inactive_impact_filters_listings_by_a_broadcast_top_list(spark, sf_dir):
    plan = _plan(jobs.inactive_impact(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.fixture(scope="module")
def loaded(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="load-")
    loading.load_league(spark, read_league(spark, sf_dir, LEAGUE_TABLES), out)
    return loading.open_league(spark, out, LEAGUE_TABLES)


def test_clean_games_are_stored_by_season(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="clean-"), "games")
    games = jobs.clean_games(spark, sf_dir, out)
    seasons = {r.season_start for r in games.select("season_start").distinct().collect()}
    folders = {f.split("=")[1] for f in os.listdir(out) if f.startswith("season_start=")}
    assert folders == {"__HIVE_DEFAULT_PARTITION__" if s is None else str(s) for s in seasons}
    one = _plan(games.where("season_start = 2019"))
    assert "PartitionFilters: [isnotnull(season_start" in one


@pytest.mark.parametrize("name,keys", [
    ("scoring_features", ("home_team", "visitor_team")), ("roster_features", ("team_abbr", "team_abbreviation")),
    ("state_payroll_by_city", ("name_team",)), ("state_players_approx", ("name_team",))])
def test_large_tables_are_not_shuffled_on_team_keys(spark, sf_dir, name, keys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = _plan(getattr(jobs, name)(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for key in keys:
        assert not re.search(rf"hashpartitioning\({key}\w*#\d+, \d+\)", plan)


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(jobs.draft_class_by_impact(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(year_draft), EqualTo(year_draft,2018)" in plan


def test_dedupe_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(clean_games(read_table(spark, sf_dir, "game")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_team_games_laws(spark, odd_dir):
    log = jobs.team_games(spark, odd_dir)
    games = read_table(spark, odd_dir, "game").select("game_id").distinct().count()
    assert log.count() == 2 * games
    sums = log.groupBy("game_id").agg(F.sum("diff").alias("s"), F.count("*").alias("n"))
    assert sums.where("n != 2 or (s is not null and s != 0)").count() == 0


def test_select_season_prefers_2021_else_latest(spark, odd_dir):
    chosen = {r.season_start for r in jobs.select_season(spark, odd_dir).collect()}
    assert chosen == {2021}
    # the same reports without any of season 2021
    game = read_table(spark, odd_dir, "game").where(
        "coalesce(right(cast(season_id as string), 4), '') != '2021' "
        "and not coalesce(season like '2021%', false)")
    without = {r.season_start for r in select_season(game).collect()}
    assert without == {2020}


def test_standardized_columns_have_mean_zero_and_unit_deviation(spark, odd_dir):
    z = jobs.standardize_team_stats(spark, odd_dir)
    stats = z.agg(F.avg("z_win").alias("m"), F.stddev_samp("z_win").alias("s"),
                  F.avg("z_diff").alias("md"), F.stddev_samp("z_diff").alias("sd")).first()
    assert abs(stats.m) < 1e-9 and abs(stats.s - 1) < 1e-9
    assert abs(stats.md) < 1e-9 and abs(stats.sd - 1) < 1e-9


def test_lookup_broadcast_only_under_its_size_bound(spark):
    from courtside.operators.lookups import broadcast_lookup

    names = spark.createDataFrame([("North City Owls",), ("South Bay Hawks",)], "name string")
    cities = spark.createDataFrame([("North City",), ("South Bay",), ("East Port",)], "city string")
    cond = F.col("name").contains(F.col("city"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = names.join(broadcast_lookup(cities, max_rows=3), cond)
        large = names.join(broadcast_lookup(cities, max_rows=2), cond)
        assert "BroadcastNestedLoopJoin" in _plan(small)
        assert "BroadcastNestedLoopJoin" not in _plan(large)
        # both plans give the same rows
        assert sorted(small.collect()) == sorted(large.collect())
        assert len(small.collect()) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_raw_reports_with_a_season_column_are_still_deduplicated(spark, sf_dir, loaded):
    """Only tables marked as final skip the search for final reports."""
    raw = read_table(spark, sf_dir, "game")
    odd = raw.withColumn("season_start", F.lit(1999))
    assert clean_games(odd).count() == raw.select("game_id").distinct().count()
    assert clean_games(odd).where("season_start = 1999").count() == 0
    assert is_loaded(loaded["game"]) and is_loaded(clean_games(raw)) and not is_loaded(odd)
