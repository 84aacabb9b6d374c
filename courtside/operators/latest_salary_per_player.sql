-- Most recent non-NULL salary row per player name key (DuckDB).
WITH k AS (
  SELECT regexp_replace(lower(COALESCE(name_player, '')), '[^a-z0-9]', '', 'g') AS name_key,
         name_player, name_team, slug_season, value
  FROM player_salary WHERE value IS NOT NULL
)
SELECT * FROM k WHERE name_key <> ''
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY slug_season DESC NULLS LAST, value DESC, name_team) = 1
