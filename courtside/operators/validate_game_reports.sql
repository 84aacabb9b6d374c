-- Raw game values a typed load would reject, per column and rule (DuckDB).
WITH r AS (
  SELECT
    count(*) FILTER (WHERE game_date IS NOT NULL AND trim(game_date) <> ''
      AND TRY_CAST(NULLIF(regexp_extract(game_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) IS NULL) AS bad_date,
    count(*) FILTER (WHERE game_time IS NOT NULL AND game_time <> '' AND NOT regexp_full_match(game_time, '[0-9]+:[0-9]+')) AS bad_duration,
    count(*) FILTER (WHERE season_id IS NULL AND NOT COALESCE(regexp_matches(season, '[0-9]{4}'), false)) AS no_season,
    count(*) FILTER (WHERE wl_home IS NOT NULL AND upper(trim(wl_home)) NOT IN ('W', 'L')) AS bad_wl_home,
    count(*) FILTER (WHERE wl_away IS NOT NULL AND upper(trim(wl_away)) NOT IN ('W', 'L')) AS bad_wl_away,
    count(*) FILTER (WHERE starts_with(game_status_text, 'Final') AND pts_home IS NULL) AS miss_home,
    count(*) FILTER (WHERE starts_with(game_status_text, 'Final') AND pts_away IS NULL) AS miss_away
  FROM game
), rep AS (
  SELECT COALESCE(sum(n), 0) AS repeated FROM (SELECT count(*) AS n FROM game GROUP BY game_id HAVING count(*) > 1)
)
SELECT 'game_date' AS column_name, 'bad_date' AS rule, bad_date AS violations FROM r
UNION ALL SELECT 'game_time', 'bad_duration', bad_duration FROM r
UNION ALL SELECT 'season', 'no_season', no_season FROM r
UNION ALL SELECT 'wl_home', 'bad_result', bad_wl_home FROM r
UNION ALL SELECT 'wl_away', 'bad_result', bad_wl_away FROM r
UNION ALL SELECT 'pts_home', 'missing_final_score', miss_home FROM r
UNION ALL SELECT 'pts_away', 'missing_final_score', miss_away FROM r
UNION ALL SELECT 'game_id', 'repeated_key', CAST(repeated AS BIGINT) FROM rep
