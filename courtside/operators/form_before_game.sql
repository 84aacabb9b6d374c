WITH g AS (
  SELECT *, CAST(COALESCE(right(CAST(season_id AS VARCHAR), 4), NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INT) AS season_start,
    CAST(COALESCE(NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
                  NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS day
  FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (
  SELECT game_id, 'home' AS side, season_start, team_id_home AS team_id, day, pts_home - pts_away AS diff FROM g
  WHERE team_id_home <> team_id_away
  UNION ALL
  SELECT game_id, 'away', season_start, team_id_away, day, pts_away - pts_home FROM g WHERE team_id_home <> team_id_away
)
SELECT game_id, side, season_start, team_id, count(diff) OVER w AS games_before,
  CAST(COALESCE(sum(CASE WHEN diff > 0 THEN 1 ELSE 0 END) OVER w, 0) AS BIGINT) AS wins_before,
  avg(diff) OVER w AS avg_margin_before, CASE WHEN diff > 0 THEN 1 ELSE 0 END AS won
FROM s WHERE season_start IS NOT NULL AND day IS NOT NULL AND diff IS NOT NULL
WINDOW w AS (PARTITION BY season_start, team_id ORDER BY day, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
