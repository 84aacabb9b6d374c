-- Season start year of each final game report (DuckDB).
SELECT game_id, season_id, season,
  CAST(COALESCE(
    CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
         THEN right(CAST(season_id AS VARCHAR), 4) END,
    NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start
FROM game
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
