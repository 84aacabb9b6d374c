-- Sum of z-scores of win rate, margin, payroll efficiency and absences (DuckDB).
WITH latest AS (
  SELECT *,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
           THEN right(CAST(season_id AS VARCHAR), 4) END,
      NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start,
    TRY_CAST(COALESCE(
      NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
      NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS gdate
  FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), target AS (
  SELECT COALESCE(max(CASE WHEN season_start = 2021 THEN season_start END), max(season_start)) AS t FROM latest
), g AS (
  SELECT latest.* FROM latest JOIN target ON latest.season_start = target.t
), log AS (
  SELECT game_id, season_start, gdate, 'home' AS side, team_name_home AS team, pts_home AS pts_for, pts_away AS pts_against,
         pts_home - pts_away AS diff, CASE WHEN upper(trim(wl_home)) = 'W' THEN 1 ELSE 0 END AS win FROM g
  UNION ALL
  SELECT game_id, season_start, gdate, 'away', team_name_away, pts_away, pts_home,
         pts_away - pts_home, CASE WHEN upper(trim(wl_away)) = 'W' THEN 1 ELSE 0 END FROM g
), t AS (
  SELECT team, max(season_start) AS ss, sum(win) AS wins, count(*) AS games,
         sum(win) / count(*) AS win_pct, avg(diff) AS avg_point_diff
  FROM log GROUP BY team
), p AS (
  SELECT slug_season, name_team, sum(value) AS payroll FROM player_salary GROUP BY slug_season, name_team
), e AS (
  SELECT team, win_pct, avg_point_diff,
    CASE WHEN payroll <> 0 THEN wins * 1000000.0 / CAST(payroll AS DOUBLE) END AS eff, games
  FROM t JOIN p ON p.name_team = t.team
    AND p.slug_season = CAST(ss AS VARCHAR) || '-' || lpad(CAST((ss + 1) % 100 AS VARCHAR), 2, '0')
), l AS (
  SELECT team_name, count(*) AS listed FROM game_inactive_players
  WHERE game_id IN (SELECT game_id FROM log) GROUP BY team_name
), x AS (
  SELECT e.*, COALESCE(listed / games, 0.0) AS inact FROM e LEFT JOIN l ON l.team_name = e.team
), s AS (
  SELECT avg(win_pct) AS m1, stddev_samp(win_pct) AS s1, avg(avg_point_diff) AS m2, stddev_samp(avg_point_diff) AS s2,
         avg(eff) AS m3, stddev_samp(eff) AS s3, avg(inact) AS m4, stddev_samp(inact) AS s4 FROM x
), z AS (
  SELECT team,
    CASE WHEN s1 <> 0 THEN (win_pct - m1) / s1 END AS zw,
    CASE WHEN s2 <> 0 THEN (avg_point_diff - m2) / s2 END AS zd,
    CASE WHEN s3 <> 0 THEN (eff - m3) / s3 END AS ze,
    CASE WHEN s4 <> 0 THEN (m4 - inact) / s4 END AS zi
  FROM x, s
)
SELECT team, round(zw, 2) AS z_win, round(zd, 2) AS z_diff, round(ze, 2) AS z_eff, round(zi, 2) AS z_inact,
  round(zw + zd + ze + zi, 2) AS composite_score
FROM z ORDER BY composite_score DESC NULLS LAST, team
