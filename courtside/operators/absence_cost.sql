WITH g AS (
  SELECT *, CAST(COALESCE(right(CAST(season_id AS VARCHAR), 4), NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INT) AS season_start,
    COALESCE(NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
             NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS day
  FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (
  SELECT game_id, season_start, unnest([team_id_home, team_id_away]) AS team_id FROM g
  WHERE season_start IS NOT NULL AND day IS NOT NULL
), played AS (
  SELECT team_id, season_start, count(DISTINCT game_id) AS games FROM s GROUP BY ALL
), missed AS (
  SELECT i.player_id, i.team_id, s.season_start, count(DISTINCT i.game_id) AS games_missed
  FROM game_inactive_players i JOIN s ON s.game_id = i.game_id AND s.team_id = i.team_id GROUP BY ALL
), named AS (
  SELECT regexp_replace(lower(full_name), '[^a-z0-9]', '', 'g') AS k, min(id) AS player_id FROM player
  GROUP BY k HAVING count(*) = 1 AND k <> ''
), contract AS (
  SELECT n.player_id, CAST(NULLIF(regexp_extract(slug_season, '[0-9]{4}'), '') AS INT) AS year, sum(value) AS salary
  FROM (SELECT DISTINCT * FROM player_salary WHERE value IS NOT NULL) c
  JOIN named n ON n.k = regexp_replace(lower(c.name_player), '[^a-z0-9]', '', 'g') GROUP BY ALL
)
SELECT m.player_id, m.team_id, m.season_start, m.games_missed, CAST(c.salary AS DECIMAL(22,2)) AS salary,
  CAST(c.salary AS DOUBLE) * m.games_missed / p.games AS absence_cost
FROM missed m JOIN played p ON p.team_id = m.team_id AND p.season_start = m.season_start
LEFT JOIN contract c ON c.player_id = m.player_id AND c.year =
  (SELECT max(year) FROM contract x WHERE x.player_id = m.player_id AND x.year <= m.season_start)
