-- Per abbreviation: mean scored at home, scored away and conceded at home, games with both scores (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), s AS (SELECT * FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
teams AS (SELECT team_abbreviation_home AS team FROM s UNION SELECT team_abbreviation_away FROM s),
h AS (SELECT team_abbreviation_home AS team, avg(pts_home) AS ha, avg(pts_away) AS hc FROM s GROUP BY 1),
v AS (SELECT team_abbreviation_away AS team, avg(pts_away) AS va FROM s GROUP BY 1)
SELECT teams.team, COALESCE(ha, 0.0) AS home_avg, COALESCE(va, 0.0) AS visitor_avg, COALESCE(hc, 0.0) AS home_conceded_avg
FROM teams LEFT JOIN h ON h.team IS NOT DISTINCT FROM teams.team LEFT JOIN v ON v.team IS NOT DISTINCT FROM teams.team
