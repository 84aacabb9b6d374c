-- One training row per game with both scores (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), s AS (SELECT * FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
h AS (SELECT team_abbreviation_home AS team, avg(pts_home) AS ha FROM s GROUP BY 1),
v AS (SELECT team_abbreviation_away AS team, avg(pts_away) AS va FROM s GROUP BY 1)
SELECT game_id, team_abbreviation_home AS home_team, team_abbreviation_away AS visitor_team,
  CASE WHEN pts_home > pts_away THEN 1 ELSE 0 END AS home_win,
  COALESCE(h.ha, 0.0) AS home_avg, COALESCE(v.va, 0.0) AS visitor_avg
FROM s LEFT JOIN h ON h.team = s.team_abbreviation_home LEFT JOIN v ON v.team = s.team_abbreviation_away
