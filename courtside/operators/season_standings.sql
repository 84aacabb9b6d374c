-- Standings per season start year and team over games with both scores (DuckDB).
WITH g AS (
  SELECT *, CAST(COALESCE(
      CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
           THEN right(CAST(season_id AS VARCHAR), 4) END,
      NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (
  SELECT season_start, team_name_home AS team, pts_home - pts_away AS d FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
  UNION ALL
  SELECT season_start, team_name_away, pts_away - pts_home FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
), t AS (
  SELECT season_start, team, count(*) AS games, count(*) FILTER (WHERE d > 0) AS wins FROM s GROUP BY season_start, team
), r AS (
  SELECT *, ((2*wins*10000 + games) // (2*games))::DOUBLE / 10000 AS win_pct FROM t
)
SELECT season_start, team, games, wins, games - wins AS losses, win_pct,
  CAST(rank() OVER (PARTITION BY season_start ORDER BY win_pct DESC) AS INTEGER) AS season_rank
FROM r ORDER BY season_start NULLS LAST, season_rank, team
