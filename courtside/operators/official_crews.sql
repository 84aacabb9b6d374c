WITH g AS (
  SELECT game_id, CASE WHEN pts_home > pts_away THEN 1.0 ELSE 0.0 END AS home_win, pts_home + pts_away AS points,
    pf_home + pf_away AS fouls
  FROM (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1)
  WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
), o AS (SELECT DISTINCT official_id, game_id FROM game_officials),
league AS (SELECT avg(home_win) AS w, avg(points) AS p, avg(fouls) AS f FROM g)
SELECT a.official_id AS official_id_1, b.official_id AS official_id_2, count(*) AS games, avg(home_win) AS home_win_rate,
  avg(points) AS avg_points, avg(fouls) AS avg_fouls, avg(home_win) - any_value(w) AS home_win_gap,
  avg(points) - any_value(p) AS points_gap, avg(fouls) - any_value(f) AS fouls_gap
FROM g JOIN o a USING (game_id) JOIN o b ON b.game_id = g.game_id AND b.official_id > a.official_id, league
GROUP BY ALL
