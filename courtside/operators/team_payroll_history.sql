-- Payroll per team and contract season beside the record of the season starting that year (DuckDB).
WITH g AS (
  SELECT *, CAST(COALESCE(
      CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
           THEN right(CAST(season_id AS VARCHAR), 4) END,
      NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (
  SELECT season_start, team_name_home AS team, CASE WHEN upper(trim(wl_home)) = 'W' THEN 1 ELSE 0 END AS win FROM g
  UNION ALL
  SELECT season_start, team_name_away, CASE WHEN upper(trim(wl_away)) = 'W' THEN 1 ELSE 0 END FROM g
), rec AS (
  SELECT season_start, team, count(*) AS games, CAST(sum(win) AS BIGINT) AS wins FROM s GROUP BY season_start, team
), p AS (
  SELECT slug_season, name_team, CAST(sum(value) AS DECIMAL(22,2)) AS payroll,
         TRY_CAST(left(slug_season, 4) AS INTEGER) AS season_start
  FROM player_salary GROUP BY slug_season, name_team
)
SELECT p.name_team AS team, p.slug_season, p.payroll, rec.games, rec.wins, rec.wins / rec.games AS win_pct
FROM p LEFT JOIN rec ON rec.season_start = p.season_start AND rec.team = p.name_team
ORDER BY team, slug_season
