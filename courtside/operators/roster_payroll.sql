-- Five largest on-roster payrolls of the latest contract season (DuckDB).
WITH s AS (SELECT * FROM player_salary WHERE slug_season = (SELECT max(slug_season) FROM player_salary)), a AS (
  SELECT name_team, sum(value) AS total, CAST(sum(value) * 100 AS HUGEINT) AS cents, count(*) AS n
  FROM s WHERE is_on_roster AND value IS NOT NULL GROUP BY name_team
)
SELECT name_team, CAST(round(total, 2) AS DECIMAL(23,2)) AS total_salary, n AS player_count,
  CAST(((2*cents + n) // (2*n)) / 100.0 AS DECIMAL(13,2)) AS avg_salary
FROM a ORDER BY total_salary DESC, name_team LIMIT 5
