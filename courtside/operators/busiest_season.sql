-- The season text with the most games (DuckDB).
WITH g AS (
  SELECT season, team_id_home,
    TRY_CAST(COALESCE(
      NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
      NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS d
  FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
)
SELECT season, count(*) AS total_games, count(DISTINCT team_id_home) AS unique_teams,
       min(d) AS first_date, max(d) AS last_date, CAST(max(d) - min(d) AS INTEGER) AS duration_days
FROM g GROUP BY season
ORDER BY total_games DESC, season ASC NULLS LAST
LIMIT 1
