-- Team with the largest payroll in the latest contract season (DuckDB).
WITH s AS (SELECT * FROM player_salary WHERE slug_season = (SELECT max(slug_season) FROM player_salary))
SELECT slug_season, name_team AS team, CAST(sum(value) AS DECIMAL(22,2)) AS total_salary
FROM s GROUP BY slug_season, name_team ORDER BY total_salary DESC NULLS LAST, team LIMIT 1
