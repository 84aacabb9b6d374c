-- Record per team id with and without one of the 50 highest-impact players listed inactive (DuckDB).
WITH g AS (
  SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (
  SELECT game_id, team_id_home AS team_id, pts_home - pts_away AS d FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
  UNION ALL
  SELECT game_id, team_id_away, pts_away - pts_home FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
), top AS (
  SELECT id FROM player_attributes WHERE pie IS NOT NULL ORDER BY pie DESC, id LIMIT 50
), o AS (
  SELECT DISTINCT game_id, team_id FROM game_inactive_players WHERE player_id IN (SELECT id FROM top)
), t AS (
  SELECT s.team_id,
    count(*) FILTER (WHERE o.game_id IS NOT NULL) AS go,
    count(*) FILTER (WHERE o.game_id IS NOT NULL AND s.d > 0) AS wo,
    count(*) FILTER (WHERE o.game_id IS NULL) AS gw,
    count(*) FILTER (WHERE o.game_id IS NULL AND s.d > 0) AS ww
  FROM s LEFT JOIN o ON o.game_id = s.game_id AND o.team_id = s.team_id
  GROUP BY s.team_id
), r AS (
  SELECT *, ww * go - wo * gw AS n, gw * go AS m FROM t
)
SELECT team_id, go AS games_star_out, wo AS wins_star_out,
  CASE WHEN go > 0 THEN ((2*wo*10000 + go) // (2*go))::DOUBLE / 10000 END AS win_pct_star_out,
  gw AS games_without, ww AS wins_without,
  CASE WHEN gw > 0 THEN ((2*ww*10000 + gw) // (2*gw))::DOUBLE / 10000 END AS win_pct_without,
  CASE WHEN m > 0 THEN sign(n) * ((2*abs(n)*10000 + m) // (2*m))::DOUBLE / 10000 END AS gap
FROM r ORDER BY gap DESC NULLS LAST, team_id
