WITH g AS (
  SELECT *, CAST(COALESCE(right(CAST(season_id AS VARCHAR), 4), NULLIF(regexp_extract(season, '[0-9]{4}'), '')) AS INT) AS season_start
  FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (
  SELECT game_id, season_start, team_id_home AS team_id, 'home' AS side, pts_home AS own, pts_away AS other FROM g
  UNION ALL SELECT game_id, season_start, team_id_away, 'away', pts_away, pts_home FROM g
)
SELECT CASE WHEN grouping(season_start) + grouping(team_id) + grouping(side) = 3 THEN 'league' ELSE concat_ws('+',
    CASE WHEN grouping(season_start) = 0 THEN 'season' END, CASE WHEN grouping(team_id) = 0 THEN 'team' END,
    CASE WHEN grouping(side) = 0 THEN 'side' END) END AS level,
  season_start, team_id, side, count(DISTINCT game_id) AS games, count_if(own > other)::BIGINT AS wins, sum(own)::BIGINT AS points
FROM s WHERE own IS NOT NULL AND other IS NOT NULL
GROUP BY CUBE (season_start, team_id, side) HAVING count(*) > 0
