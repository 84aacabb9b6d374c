"""Declared column types of the raw league tables, in file order."""

from __future__ import annotations

from pyspark.sql import types as T

_SIDE = ("team_id_{s} bigint, team_abbreviation_{s} string, team_name_{s} string, "
         "team_city_{s} string, pts_{s} int, fgm_{s} int, fga_{s} int, fg3m_{s} int, "
         "fg3a_{s} int, ftm_{s} int, fta_{s} int, oreb_{s} int, dreb_{s} int, ast_{s} int, "
         "stl_{s} int, blk_{s} int, tov_{s} int, pf_{s} int, reb_{s} int, fg_pct_{s} double, "
         "min_{s} int, pts_qtr1_{s} int, pts_qtr2_{s} int, pts_qtr3_{s} int, pts_qtr4_{s} int, "
         "wl_{s} string, plus_minus_{s} int")


def _shots(names: list[str]) -> str:
    """A text column per shooting drill, then made, attempted and percentage
    of each."""
    results = [f"{n}_made int, {n}_attempted int, {n}_pct decimal(5,2)" for n in names]
    return ", ".join([*(f"{n} string" for n in names), *results])


_SPOTS = ("corner_left", "break_left", "top_key", "break_right", "corner_right")

LEAGUE_DDL = {
    "game": ("game_id bigint, season_id int, " + _SIDE.format(s="home") + ", "
             + _SIDE.format(s="away") + ", matchup_home string, matchup_away string, "
             "home_team_id bigint, visitor_team_id bigint, game_date string, "
             "game_date_est string, game_status_text string, season string, game_time string, "
             "attendance int, natl_tv_broadcaster_abbreviation string, file_row bigint"),
    "game_officials": ("official_id bigint, first_name string, last_name string, "
                       "jersey_num int, game_id bigint"),
    "game_inactive_players": ("player_id bigint, first_name string, last_name string, "
                              "jersey_num int, team_id bigint, team_city string, "
                              "team_name string, team_abbreviation string, game_id bigint"),
    "player": "id bigint, full_name string, first_name string, last_name string, is_active boolean",
    "player_attributes": (
        "id bigint, first_name string, last_name string, display_first_last string, "
        "display_last_comma_first string, player_slug string, birthdate date, school string, "
        "country string, height string, weight int, season_exp int, jersey string, "
        "position string, rosterstatus string, team_id bigint, team_name string, "
        "team_abbreviation string, team_city string, from_year int, to_year int, "
        "draft_year string, draft_round int, draft_number int, pts double, ast double, "
        "reb double, all_star_appearances int, pie double"),
    "player_salary": (
        "slug_season string, name_team string, name_player string, status_player string, "
        "is_final_season boolean, is_waived boolean, is_on_roster boolean, "
        "is_non_guaranteed boolean, is_team_option boolean, is_player_option boolean, "
        "type_contract_detail string, value decimal(12,2)"),
    "draft": ("year_draft int, number_pick_overall int, number_round int, "
              "number_round_pick int, name_player string, slug_team string, "
              "name_organization_from string, type_organization_from string, "
              "id_player bigint, id_team bigint, name_team string, city_team string, "
              "team_name string"),
    "team_attributes": ("id bigint, abbreviation string, nickname string, yearfounded int, "
                        "city string, arena string, arenacapacity int, owner string, "
                        "generalmanager string, headcoach string, dleagueaffiliation string, "
                        "facebook_website_link string, instagram_website_link string, "
                        "twitter_website_link string"),
    "draft_combine": (
        "year_combine int, player_id bigint, first_name string, last_name string, player_name string, "
        "position string, height_wo_shoes_inches decimal(5,2), height_wo_shoes decimal(5,2), "
        "weight_lbs decimal(6,2), wingspan_inches decimal(5,2), wingspan decimal(5,2), "
        "reach_standing_inches decimal(5,2), reach_standing decimal(5,2), "
        "vertical_leap_standing_inches decimal(5,2), vertical_leap_max_inches decimal(5,2), "
        "time_lane_agility decimal(5,2), time_three_quarter_court_sprint decimal(5,2), "
        "reps_bench_press_135 int, pct_body_fat decimal(5,2), height_w_shoes_inches decimal(5,2), "
        "height_w_shoes decimal(5,2), length_hand_inches decimal(5,2), width_hand_inches decimal(5,2), "
        "time_modified_lane_agility decimal(5,2), "
        + _shots([f"spot_{line}_{place}" for line in ("15", "college", "pro") for place in _SPOTS]) + ", "
        + _shots(["off_dribble_15_break_left", "off_dribble_15_top_key", "off_dribble_15_break_right",
                  "on_move_15", "on_move_college"]) + ", "
        + _shots([f"off_dribble_college_{place}" for place in _SPOTS[1:4]])),
    "team_history": "id bigint, city string, nickname string, yearfounded int, yearactivetill int",
}


def league_schema(name: str) -> T.StructType:
    """The declared schema of one league table."""
    return T.StructType.fromDDL(LEAGUE_DDL[name])
