-- Five teams whose active players have the greatest summed impact estimate (DuckDB).
WITH a AS (
  SELECT team_name, CAST(round(sum(CAST(pie AS DECIMAL(12,3))) * 1000) AS HUGEINT) AS milli, count(*) AS n
  FROM player_attributes WHERE rosterstatus = 'Active' AND pie IS NOT NULL GROUP BY team_name
)
SELECT team_name, (sign(milli) * ((2*abs(milli) + n) // (2*n)))::DOUBLE / 1000 AS avg_player_value,
  milli::DOUBLE / 1000 AS total_player_value, n AS active_players
FROM a ORDER BY total_player_value DESC, team_name LIMIT 5
