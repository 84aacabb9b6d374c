-- Salary rows of the latest contract season (DuckDB).
SELECT slug_season, name_team, name_player, is_on_roster, value FROM player_salary
WHERE slug_season = (SELECT max(slug_season) FROM player_salary)
