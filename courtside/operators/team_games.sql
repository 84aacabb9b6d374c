-- Two rows per final game report (DuckDB).
WITH latest AS (
  SELECT * FROM game
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), g AS (
  SELECT *,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(CAST(season_id AS VARCHAR), '[0-9]{5,}')
           THEN right(CAST(season_id AS VARCHAR), 4) END,
      NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INTEGER) AS season_start,
    TRY_CAST(COALESCE(
      NULLIF(regexp_extract(game_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''),
      NULLIF(regexp_extract(game_date_est, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')) AS DATE) AS gdate
  FROM latest
)
SELECT game_id, 'home' AS side, season, season_start, gdate AS game_date,
       team_id_home AS team_id, team_abbreviation_home AS team_abbr, team_name_home AS team_name,
       pts_home AS pts_for, pts_away AS pts_against, pts_home - pts_away AS diff,
       CASE WHEN upper(trim(wl_home)) = 'W' THEN 1 ELSE 0 END AS win
FROM g
UNION ALL
SELECT game_id, 'away', season, season_start, gdate,
       team_id_away, team_abbreviation_away, team_name_away,
       pts_away, pts_home, pts_away - pts_home,
       CASE WHEN upper(trim(wl_away)) = 'W' THEN 1 ELSE 0 END
FROM g
