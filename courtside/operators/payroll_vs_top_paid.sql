-- Latest-season payroll per team and its share of the ten top salaries (DuckDB).
WITH s AS (SELECT * FROM player_salary WHERE slug_season = (SELECT max(slug_season) FROM player_salary)), top AS (
  SELECT name_team FROM s ORDER BY value DESC NULLS LAST, name_player, name_team LIMIT 10
), c AS (SELECT name_team, count(*) AS n FROM top GROUP BY name_team)
SELECT s.name_team AS team, CAST(sum(value) AS DECIMAL(22,2)) AS total_salary,
  CAST(COALESCE(max(c.n), 0) AS BIGINT) AS top_paid_players_in_team
FROM s LEFT JOIN c ON c.name_team = s.name_team GROUP BY s.name_team
ORDER BY total_salary DESC NULLS LAST, team
