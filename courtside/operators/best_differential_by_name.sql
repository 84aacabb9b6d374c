-- Team with the best mean margin in each of the seasons 2017 and 2018 (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), s AS (
  SELECT left(season, 4) AS season, team_abbreviation_home AS team_abbr, team_name_home AS team_name, pts_home - pts_away AS d FROM g
  UNION ALL
  SELECT left(season, 4), team_abbreviation_away, team_name_away, pts_away - pts_home FROM g
), m AS (
  SELECT season, team_abbr, team_name, avg(d) AS avg_diff FROM s
  WHERE season IN ('2017', '2018') GROUP BY season, team_abbr, team_name
)
SELECT season, team_abbr, team_name, avg_diff FROM m
QUALIFY row_number() OVER (PARTITION BY season ORDER BY avg_diff DESC NULLS LAST, team_abbr NULLS LAST, team_name NULLS LAST) = 1
ORDER BY season
