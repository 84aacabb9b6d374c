-- Distinct team abbreviation and name pairs of either side (DuckDB).
SELECT DISTINCT team_abbr, team_name FROM (
  SELECT team_abbreviation_home AS team_abbr, team_name_home AS team_name FROM game
  UNION ALL
  SELECT team_abbreviation_away, team_name_away FROM game
) WHERE team_abbr IS NOT NULL AND team_name IS NOT NULL
