-- Head-to-head records of every pair of teams that met (DuckDB).
WITH g AS (
  SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), o AS (
  SELECT least(team_name_home, team_name_away) AS team_a, greatest(team_name_home, team_name_away) AS team_b,
    CASE WHEN team_name_home <= team_name_away THEN pts_home - pts_away ELSE pts_away - pts_home END AS m
  FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE m > 0) AS team_a_wins,
  count(*) FILTER (WHERE m < 0) AS team_b_wins, avg(m) AS avg_margin_a
FROM o GROUP BY team_a, team_b ORDER BY team_a, team_b
