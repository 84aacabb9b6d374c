WITH g AS (
  SELECT *, CAST(COALESCE(right(CAST(season_id AS VARCHAR), 4), NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INT) AS season_start,
    CAST(COALESCE(NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
                  NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS day
  FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (
  SELECT season_start, team_id_home AS team_id, day, game_id, pts_home - pts_away AS diff FROM g WHERE team_id_home <> team_id_away
  UNION ALL
  SELECT season_start, team_id_away, day, game_id, pts_away - pts_home FROM g WHERE team_id_home <> team_id_away
), r AS (
  SELECT *, greatest(day - lag(day) OVER (PARTITION BY season_start, team_id ORDER BY day, game_id) - 1, 0) AS gap,
    row_number() OVER (PARTITION BY season_start, team_id ORDER BY day, game_id) AS n
  FROM s WHERE season_start IS NOT NULL AND day IS NOT NULL AND diff IS NOT NULL
)
SELECT season_start, team_id, CAST(CASE WHEN n > 1 THEN gap END AS INT) AS rest_days, count(*) AS games,
  avg(CASE WHEN diff > 0 THEN 1.0 ELSE 0.0 END) AS win_rate, avg(diff) AS avg_margin
FROM r GROUP BY ALL
