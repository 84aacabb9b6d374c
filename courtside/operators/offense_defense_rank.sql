-- Offence plus defence rank of the 2021 season (or the latest) (DuckDB).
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
), m AS (
  SELECT team, avg(pts_for) AS af, avg(pts_against) AS aa,
         sum(pts_for) AS sf, count(pts_for) AS nf, sum(pts_against) AS sa, count(pts_against) AS na
  FROM log GROUP BY team
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY af DESC NULLS LAST) AS INTEGER) AS off_rank,
         CAST(rank() OVER (ORDER BY aa ASC NULLS LAST) AS INTEGER) AS def_rank FROM m
)
SELECT team,
  CASE WHEN nf > 0 THEN (sign(sf) * ((2*abs(sf)*100 + nf) // (2*nf)))::DOUBLE / 100 END AS avg_pts_for,
  CASE WHEN na > 0 THEN (sign(sa) * ((2*abs(sa)*100 + na) // (2*na)))::DOUBLE / 100 END AS avg_pts_against,
  off_rank, def_rank, off_rank + def_rank AS composite_rank
FROM r ORDER BY composite_rank, off_rank, team
