-- Distinct player names of salaries and draft picks with their join key (DuckDB).
SELECT name, regexp_replace(lower(COALESCE(name, '')), '[^a-z0-9]', '', 'g') AS name_key FROM (
  SELECT name_player AS name FROM player_salary UNION SELECT name_player FROM draft
)
