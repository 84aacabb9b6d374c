-- League home win rate and mean home margin per season start year over games with both scores (DuckDB).
WITH g AS (
  SELECT *, CAST(COALESCE(
      CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
           THEN right(CAST(season_id AS VARCHAR), 4) END,
      NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), t AS (
  SELECT season_start, count(*) AS games, count(*) FILTER (WHERE pts_home > pts_away) AS home_wins,
    sum(pts_home - pts_away) AS m
  FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL GROUP BY season_start
)
SELECT season_start, games, home_wins,
  ((2*home_wins*10000 + games) // (2*games))::DOUBLE / 10000 AS home_win_pct,
  sign(m) * ((2*abs(m)*100 + games) // (2*games))::DOUBLE / 100 AS avg_home_margin
FROM t ORDER BY season_start NULLS LAST
