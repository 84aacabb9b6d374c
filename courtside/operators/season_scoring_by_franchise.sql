-- Mean points scored and allowed per season and franchise id (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), s AS (
  SELECT season, team_id_home AS team_id, pts_home AS pf, pts_away AS pa FROM g
  WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
  UNION ALL
  SELECT season, team_id_away, pts_away, pts_home FROM g
  WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
), a AS (
  SELECT season, team_id, sum(pf) AS sf, sum(pa) AS sa, count(*) AS n FROM s GROUP BY season, team_id
)
SELECT season, team_id, t.nickname,
  (sign(sf) * ((2*abs(sf)*10 + n) // (2*n)))::DOUBLE / 10 AS avg_points_scored,
  (sign(sa) * ((2*abs(sa)*10 + n) // (2*n)))::DOUBLE / 10 AS avg_points_allowed,
  n AS games_played
FROM a LEFT JOIN team_attributes t ON t.id = a.team_id
ORDER BY season NULLS LAST, team_id
