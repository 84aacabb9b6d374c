-- One typed row per game from its final report (DuckDB).
SELECT game_id, file_row,
  CAST(COALESCE(
    CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
         THEN right(CAST(season_id AS VARCHAR), 4) END,
    NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start,
  TRY_CAST(COALESCE(
    NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
    NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS game_date,
  team_id_home, team_abbreviation_home, team_name_home,
  team_id_away, team_abbreviation_away, team_name_away,
  pts_home, pts_away, upper(trim(wl_home)) AS wl_home, upper(trim(wl_away)) AS wl_away,
  CASE WHEN regexp_full_match(game_time, '[0-9]+:[0-9]+')
       THEN CAST(split_part(game_time, ':', 1) AS BIGINT) * 60 + CAST(split_part(game_time, ':', 2) AS BIGINT)
  END AS game_seconds,
  game_status_text AS status
FROM game
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
