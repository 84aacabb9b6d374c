-- The five officials with at least fifty decided games and the highest away-loss share (DuckDB).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), d AS (SELECT game_id, wl_away = 'L' AS loss FROM g WHERE wl_away IS NOT NULL), w AS (
  SELECT DISTINCT official_id, first_name, last_name, o.game_id, loss
  FROM game_officials o JOIN d ON d.game_id = o.game_id
), a AS (
  SELECT official_id, first_name, last_name, count(*) AS n, count(*) FILTER (WHERE loss) AS l
  FROM w GROUP BY official_id, first_name, last_name HAVING count(*) >= 50
)
SELECT official_id, COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS referee_name,
  n AS total_games_officiated, l AS away_team_losses,
  ((2*l*10000 + n) // (2*n))::DOUBLE / 100 AS away_loss_percentage
FROM a ORDER BY away_loss_percentage DESC, official_id, referee_name LIMIT 5
