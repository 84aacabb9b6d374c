WITH g AS (
  SELECT *, CAST(COALESCE(right(CAST(season_id AS VARCHAR), 4), NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INT) AS year
  FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), n AS (
  SELECT 'game' AS source, year, team_id_home AS team_id, team_name_home AS team_name FROM g WHERE year IS NOT NULL
  UNION ALL SELECT 'game', year, team_id_away, team_name_away FROM g WHERE year IS NOT NULL
  UNION ALL SELECT 'draft', year_draft, id_team, name_team FROM draft
), u AS (SELECT *, count(*) AS uses FROM n GROUP BY ALL)
SELECT *, CASE
  WHEN EXISTS (SELECT 1 FROM team_history h WHERE h.id = u.team_id AND h.city || ' ' || h.nickname = u.team_name
    AND u.year >= h.yearfounded
    AND (u.year <= h.yearactivetill OR h.yearactivetill = (SELECT max(yearactivetill) FROM team_history))) THEN 'right'
  WHEN EXISTS (SELECT 1 FROM team_history h WHERE h.id = u.team_id AND h.city || ' ' || h.nickname = u.team_name)
    THEN 'other_era' ELSE 'unknown' END AS verdict
FROM u
