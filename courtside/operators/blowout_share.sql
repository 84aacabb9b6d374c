-- Share of games won by fifteen or more, 2021 season or the latest (DuckDB).
WITH latest AS (
  SELECT *,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
           THEN right(CAST(season_id AS VARCHAR), 4) END,
      NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start,
    TRY_CAST(COALESCE(
      NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
      NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS gdate
  FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), target AS (
  SELECT COALESCE(max(CASE WHEN season_start = 2021 THEN season_start END), max(season_start)) AS t FROM latest
), g AS (
  SELECT latest.* FROM latest JOIN target ON latest.season_start = target.t
), log AS (
  SELECT game_id, season_start, gdate, 'home' AS side, team_name_home AS team, pts_home AS pts_for, pts_away AS pts_against,
         pts_home - pts_away AS diff, CASE WHEN upper(trim(wl_home)) = 'W' THEN 1 ELSE 0 END AS win FROM g
  UNION ALL
  SELECT game_id, season_start, gdate, 'away', team_name_away, pts_away, pts_home,
         pts_away - pts_home, CASE WHEN upper(trim(wl_away)) = 'W' THEN 1 ELSE 0 END FROM g
), c AS (
  SELECT team, count(*) FILTER (WHERE diff >= 15) AS blowout_wins, count(*) AS total_games
  FROM log GROUP BY team
)
SELECT team, blowout_wins, total_games, (sign(blowout_wins) * ((2*abs(blowout_wins)*10000 + (total_games)) // (2*(total_games))))::DOUBLE / 10000 AS blowout_win_share
FROM c ORDER BY blowout_win_share DESC, blowout_wins DESC, team
