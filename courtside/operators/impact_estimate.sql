-- Each side's share of its game's box-score impact (DuckDB).
WITH g AS (
  SELECT game_id, team_id_home, team_id_away,
    pts_home + fgm_home + ftm_home - fga_home - fta_home + dreb_home + oreb_home / 2 + ast_home + stl_home + blk_home / 2 - pf_home - tov_home AS xh,
    pts_away + fgm_away + ftm_away - fga_away - fta_away + dreb_away + oreb_away / 2 + ast_away + stl_away + blk_away / 2 - pf_away - tov_away AS xa
  FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
)
SELECT game_id, 'home' AS side, team_id_home AS team_id, CASE WHEN xh + xa <> 0 THEN xh / (xh + xa) END AS impact FROM g
UNION ALL
SELECT game_id, 'away', team_id_away, CASE WHEN xh + xa <> 0 THEN xa / (xh + xa) END FROM g
