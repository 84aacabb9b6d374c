-- Calendar date of each final game report (DuckDB).
SELECT game_id,
  TRY_CAST(COALESCE(
    NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
    NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS game_date
FROM game
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
