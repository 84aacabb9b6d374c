-- Franchise with the best mean margin in season text '2017' (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), s AS (
  SELECT team_id_home AS team_id, team_name_home AS team_name, pts_home - pts_away AS d FROM g
  WHERE season = '2017' AND pts_home IS NOT NULL AND pts_away IS NOT NULL
  UNION ALL
  SELECT team_id_away, team_name_away, pts_away - pts_home FROM g
  WHERE season = '2017' AND pts_home IS NOT NULL AND pts_away IS NOT NULL
), a AS (
  SELECT team_id, team_name, sum(d) AS sd, count(*) AS n FROM s GROUP BY team_id, team_name
)
SELECT '2017' AS season, team_id, team_name,
  (sign(sd) * ((2*abs(sd)*100 + n) // (2*n)))::DOUBLE / 100 AS avg_point_differential, n AS games_played
FROM a ORDER BY avg_point_differential DESC, team_id, team_name NULLS LAST
LIMIT 1
