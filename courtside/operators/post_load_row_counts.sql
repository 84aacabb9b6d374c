-- Rows per league table (DuckDB).
SELECT 'game' AS table_name, count(*) AS "rows" FROM game
UNION ALL SELECT 'game_officials', count(*) FROM game_officials
UNION ALL SELECT 'game_inactive_players', count(*) FROM game_inactive_players
UNION ALL SELECT 'player', count(*) FROM player
UNION ALL SELECT 'player_attributes', count(*) FROM player_attributes
UNION ALL SELECT 'player_salary', count(*) FROM player_salary
UNION ALL SELECT 'draft', count(*) FROM draft
UNION ALL SELECT 'team_attributes', count(*) FROM team_attributes
UNION ALL SELECT 'team_history', count(*) FROM team_history
