-- Five smallest game ids whose final duration converts to seconds (DuckDB).
WITH g AS (
  SELECT game_id, game_time,
    CASE WHEN regexp_full_match(game_time, '[0-9]+:[0-9]+')
         THEN CAST(split_part(game_time, ':', 1) AS BIGINT) * 60 + CAST(split_part(game_time, ':', 2) AS BIGINT)
    END AS game_seconds
  FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
)
SELECT * FROM g WHERE game_seconds IS NOT NULL ORDER BY game_id LIMIT 5
