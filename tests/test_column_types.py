"""Names and types of the columns that each job returns."""

import pytest

from courtside.plans import jobs

COLUMNS = {
    "absence_spells": (
        "player_id bigint, team_id bigint, season_start int, first_game_id bigint, first_date date, "
        "last_date date, games_missed bigint"),
    "backtest_win_model": (
        "season_start int, training_games bigint, games bigint, home_wins bigint, accuracy double, "
        "brier double"),
    "best_differential_by_franchise": (
        "season string, team_id bigint, team_name string, avg_point_differential double, "
        "games_played bigint"),
    "best_differential_by_name": "season string, team_abbr string, team_name string, avg_diff double",
    "blowout_share": "team string, blowout_wins bigint, total_games bigint, blowout_win_share double",
    "busiest_season": (
        "season string, total_games bigint, unique_teams bigint, first_date date, last_date date, "
        "duration_days int"),
    "check_league_references": (
        "table_name string, column_name string, parent_table string, rows_checked bigint, "
        "orphan_rows bigint, orphan_ids bigint"),
    "clean_games": (
        "game_id bigint, file_row bigint, season_start int, game_date date, team_id_home bigint, "
        "team_abbreviation_home string, team_name_home string, team_id_away bigint, "
        "team_abbreviation_away string, team_name_away string, pts_home int, pts_away int, wl_home string, "
        "wl_away string, game_seconds bigint, status string"),
    "close_game_record": "team string, close_wins bigint, close_games bigint, close_win_pct double",
    "composite_team_score":
        "team string, z_win double, z_diff double, z_eff double, z_inact double, composite_score double",
    "draft_class_by_impact": (
        "name_player string, draft_position int, draft_round int, drafted_by_team string, "
        "current_team string, pie double, pts double, ast double, reb double, all_star_appearances int"),
    "draft_class_by_salary": "name_player string, slug_season string, salary decimal(12,2)",
    "duplicate_game_ids": "game_id bigint, reports bigint",
    "duration_spot_check": "game_id bigint, game_time string, game_seconds bigint",
    "export_player_names_csv": "id bigint, display_first_last string, display_last_comma_first string",
    "fit_roster_model": "term string, coefficient double",
    "fit_win_model": "term string, coefficient double",
    "game_dates": "game_id bigint, game_date date",
    "height_inches": "id bigint, height_in decimal(22,4)",
    "home_away_consistency": "team string, home_win_pct double, away_win_pct double, abs_gap double",
    "home_away_split": "team string, home_win_pct double, away_win_pct double, home_minus_away_gap double",
    "hosting_teams_known": "team_id bigint, known boolean",
    "impact_estimate": "game_id bigint, side string, team_id bigint, impact double",
    "inactives_per_game": "team string, inactives_per_game double",
    "latest_salary_per_player":
        "name_key string, name_player string, name_team string, slug_season string, value decimal(12,2)",
    "load_league": "table_name string, rows_read bigint, rows_written bigint",
    "load_or_fit_win_model": "term string, coefficient double",
    "longest_season": "season string, first_date date, last_date date, duration_days int, total_games bigint",
    "offense_defense_rank": (
        "team string, avg_pts_for double, avg_pts_against double, off_rank int, def_rank int, "
        "composite_rank int"),
    "officials_by_away_loss_rate": (
        "official_id bigint, referee_name string, total_games_officiated bigint, away_team_losses bigint, "
        "away_loss_percentage double"),
    "officials_by_away_losses": "official string, away_losses bigint",
    "payroll_by_season": (
        "slug_season string, name_team string, total_salary decimal(22,2), payroll_rank int, "
        "top_paid_players bigint, roster_salary decimal(22,2), roster_players bigint, "
        "avg_roster_salary decimal(13,2)"),
    "payroll_efficiency": (
        "team string, wins bigint, games bigint, win_pct double, avg_point_diff double, "
        "payroll decimal(22,2), wins_per_million double"),
    "payroll_vs_top_paid": "team string, total_salary decimal(22,2), top_paid_players_in_team bigint",
    "player_name_keys": "name string, name_key string",
    "player_profiles": (
        "player_id bigint, full_name string, team_id bigint, rosterstatus string, year_draft int, "
        "number_pick_overall int, contract_match string, contracts bigint, contract_value decimal(22,2)"),
    "post_load_row_counts": "table_name string, rows bigint",
    "predict_matchups": "home_team string, visitor_team string, home_pct double, visitor_pct double, winner string",
    "recent_form": "team string, wins bigint, games bigint, win_pct_last_30d double",
    "reset_game_durations": "game_id bigint, game_time string, game_seconds bigint",
    "resolve_team_names": "spelling string, team_id bigint, match string",
    "roster_features": "game_id bigint, side string, avg_pts double, avg_ast double, avg_reb double, avg_pie double",
    "roster_payroll": "name_team string, total_salary decimal(23,2), player_count bigint, avg_salary decimal(13,2)",
    "salary_to_value": (
        "name_team string, total_salary decimal(23,0), avg_player_value double, "
        "salary_to_value_ratio double"),
    "score_roster_model": "game_id bigint, home_win_prob double, predicted_home_win int",
    "scoring_features": (
        "game_id bigint, home_team string, visitor_team string, home_win int, home_avg double, "
        "visitor_avg double"),
    "season_calendar": "season string, total_games bigint, first_date date, last_date date, duration_days int",
    "season_salaries": (
        "slug_season string, name_team string, name_player string, is_on_roster boolean, "
        "value decimal(12,2)"),
    "season_scoring_by_franchise": (
        "season string, team_id bigint, nickname string, avg_points_scored double, "
        "avg_points_allowed double, games_played bigint"),
    "season_scoring_by_name":
        "season string, team_abbr string, team_name string, avg_pts_for double, avg_pts_against double",
    "season_start": "game_id bigint, season_id int, season string, season_start int",
    "season_team_ratings": (
        "season_start int, team_id bigint, games bigint, avg_margin double, schedule_strength double, "
        "rating double"),
    "select_season": "game_id bigint, season_start int",
    "shortest_active_player": "full_name string, height double",
    "standardize_team_stats": "team string, win_pct double, avg_diff double, z_win double, z_diff double",
    "state_payroll_by_city": (
        "state string, total_salary_paid decimal(23,0), total_players bigint, "
        "avg_salary_per_player decimal(11,0)"),
    "state_players_approx": "state string, players bigint",
    "tallest_active_player": "full_name string, height double",
    "team_directory": "team_abbr string, team_name string",
    "team_games": (
        "game_id bigint, side string, season string, season_start int, game_date date, team_id bigint, "
        "team_abbr string, team_name string, pts_for int, pts_against int, diff int, win int"),
    "team_player_value":
        "team_name string, avg_player_value double, total_player_value double, active_players bigint",
    "team_scoring_profile": "team string, home_avg double, visitor_avg double, home_conceded_avg double",
    "top_paid_players": "slug_season string, name_player string, team string, salary decimal(12,2)",
    "top_payroll": "slug_season string, team string, total_salary decimal(22,2)",
    "validate_game_reports": "column_name string, rule string, violations bigint",
    "validate_player_attributes": "column_name string, rule string, violations bigint",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert ", ".join(f"{column} {kind}" for column, kind in df.dtypes) == COLUMNS[name]
