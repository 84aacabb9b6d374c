-- Home win rate in each official's decided games against the league rate (DuckDB).
WITH g AS (
  SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), d AS (
  SELECT game_id, CASE WHEN upper(trim(wl_home)) = 'W' THEN 1 ELSE 0 END AS hw
  FROM g WHERE upper(trim(wl_home)) IN ('W', 'L')
), lg AS (SELECT sum(hw) AS lw, count(*) AS ln FROM d),
a AS (
  SELECT o.official_id, count(*) AS games, CAST(sum(hw) AS BIGINT) AS home_wins
  FROM (SELECT DISTINCT official_id, game_id FROM game_officials) o JOIN d ON d.game_id = o.game_id
  GROUP BY o.official_id HAVING count(*) >= 50
), r AS (
  SELECT a.*, home_wins * ln - lw * games AS gn, games * ln AS gd, lw, ln FROM a, lg
)
SELECT official_id, games, home_wins,
  ((2*home_wins*10000 + games) // (2*games))::DOUBLE / 10000 AS home_win_pct,
  ((2*lw*10000 + ln) // (2*ln))::DOUBLE / 10000 AS league_home_win_pct,
  (sign(gn) * ((2*abs(gn)*10000 + gd) // (2*gd)))::DOUBLE / 10000 AS gap
FROM r ORDER BY abs(gap) DESC, official_id
