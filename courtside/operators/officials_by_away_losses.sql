-- The five official names with the most away losses (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), l AS (SELECT game_id FROM g WHERE upper(trim(wl_away)) = 'L'), p AS (
  SELECT DISTINCT COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS official, official_id, o.game_id
  FROM game_officials o JOIN l ON l.game_id = o.game_id
)
SELECT official, count(*) AS away_losses FROM p GROUP BY official
ORDER BY away_losses DESC, official LIMIT 5
