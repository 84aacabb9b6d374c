-- Per game and side, mean stats of roster players not listed inactive (DuckDB, plain anti join).
WITH g AS (SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1), sides AS (
  SELECT game_id, 'home' AS side, team_id_home AS team_id, team_abbreviation_home AS abbr FROM g
  UNION ALL SELECT game_id, 'away', team_id_away, team_abbreviation_away FROM g
), present AS (
  SELECT s.game_id, s.side, a.pts, a.ast, a.reb, a.pie
  FROM sides s JOIN player_attributes a ON a.team_abbreviation = s.abbr
  WHERE NOT EXISTS (
    SELECT 1 FROM game_inactive_players i
    WHERE i.game_id = s.game_id AND i.team_id = s.team_id
      AND lower(trim(i.first_name)) = lower(trim(a.first_name))
      AND lower(trim(i.last_name)) = lower(trim(a.last_name)))
), rostered AS (
  SELECT DISTINCT s.game_id, s.side FROM sides s JOIN player_attributes a ON a.team_abbreviation = s.abbr
  QUALIFY count(DISTINCT s.side) OVER (PARTITION BY s.game_id) = 2
)
SELECT r.game_id, r.side, COALESCE(avg(pts), 0.0) AS avg_pts, COALESCE(avg(ast), 0.0) AS avg_ast,
  COALESCE(avg(reb), 0.0) AS avg_reb, COALESCE(avg(pie), 0.0) AS avg_pie
FROM rostered r LEFT JOIN present p ON p.game_id = r.game_id AND p.side = r.side
GROUP BY r.game_id, r.side
