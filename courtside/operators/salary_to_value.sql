-- Teams by on-roster payroll per unit of mean player impact, cheapest first (DuckDB).
WITH s AS (SELECT * FROM player_salary WHERE slug_season = (SELECT max(slug_season) FROM player_salary)), pay AS (
  SELECT name_team, sum(value) AS total FROM s WHERE is_on_roster AND value IS NOT NULL GROUP BY name_team
), val AS (
  SELECT team_name, CAST(round(sum(CAST(pie AS DECIMAL(12,3))) * 1000) AS HUGEINT) AS milli, count(*) AS n
  FROM player_attributes WHERE rosterstatus = 'Active' AND pie IS NOT NULL GROUP BY team_name
), names AS (SELECT DISTINCT city || ' ' || nickname AS name_team, nickname FROM team_attributes),
j AS (
  SELECT pay.name_team, total, milli, n, CAST(total * 100 AS HUGEINT) AS cents
  FROM pay JOIN names ON names.name_team = pay.name_team JOIN val ON val.team_name = names.nickname
)
SELECT name_team, CAST(round(total, 0) AS DECIMAL(23,0)) AS total_salary,
  (sign(milli) * ((2*abs(milli) + n) // (2*n)))::DOUBLE / 1000 AS avg_player_value,
  CASE WHEN milli > 0 THEN ((2*cents*n*10 + milli) // (2*milli))::DOUBLE END AS salary_to_value_ratio
FROM j ORDER BY salary_to_value_ratio NULLS LAST, name_team LIMIT 10
