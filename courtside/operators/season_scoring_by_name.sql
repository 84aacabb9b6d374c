-- Mean points for and against per season text, abbreviation and name (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), s AS (
  SELECT season, team_abbreviation_home AS team_abbr, team_name_home AS team_name, pts_home AS pf, pts_away AS pa FROM g
  UNION ALL
  SELECT season, team_abbreviation_away, team_name_away, pts_away, pts_home FROM g
)
SELECT season, team_abbr, team_name, avg(pf) AS avg_pts_for, avg(pa) AS avg_pts_against
FROM s GROUP BY season, team_abbr, team_name
ORDER BY season NULLS LAST, team_abbr NULLS LAST, team_name NULLS LAST
