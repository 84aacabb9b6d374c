-- First-round pick of 2018 with the highest latest salary, matched by name key (DuckDB).
WITH k AS (
  SELECT regexp_replace(lower(COALESCE(name_player, '')), '[^a-z0-9]', '', 'g') AS name_key, name_team, slug_season, value
  FROM player_salary WHERE value IS NOT NULL
), latest AS (
  SELECT * FROM k WHERE name_key <> ''
  QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY slug_season DESC NULLS LAST, value DESC, name_team) = 1
), picks AS (
  SELECT name_player, regexp_replace(lower(COALESCE(name_player, '')), '[^a-z0-9]', '', 'g') AS name_key
  FROM draft WHERE year_draft = 2018 AND number_round = 1
)
SELECT p.name_player, l.slug_season, l.value AS salary
FROM picks p JOIN latest l ON l.name_key = p.name_key WHERE p.name_key <> ''
ORDER BY salary DESC, p.name_player LIMIT 1
