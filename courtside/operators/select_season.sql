-- Games of season 2021, or of the latest season if 2021 has none (DuckDB).
WITH s AS (
  SELECT game_id,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
           THEN right(CAST(season_id AS VARCHAR), 4) END,
      NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start
  FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), t AS (
  SELECT COALESCE(max(CASE WHEN season_start = 2021 THEN season_start END), max(season_start)) AS target FROM s
)
SELECT game_id, season_start FROM s JOIN t ON s.season_start = t.target
