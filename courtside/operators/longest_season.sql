-- The season text whose dated games span the most days (DuckDB).
WITH g AS (
  SELECT season,
    TRY_CAST(COALESCE(
      NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
      NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS d
  FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
)
SELECT season, min(d) AS first_date, max(d) AS last_date,
       CAST(max(d) - min(d) AS INTEGER) AS duration_days, count(*) AS total_games
FROM g GROUP BY season
ORDER BY duration_days DESC NULLS LAST, season ASC NULLS LAST
LIMIT 1
