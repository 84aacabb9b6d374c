-- Ten highest salaries of the latest contract season (DuckDB).
WITH s AS (SELECT * FROM player_salary WHERE slug_season = (SELECT max(slug_season) FROM player_salary))
SELECT slug_season, name_player, name_team AS team, value AS salary
FROM s ORDER BY value DESC NULLS LAST, name_player, name_team LIMIT 10
