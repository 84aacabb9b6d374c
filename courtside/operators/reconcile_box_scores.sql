SELECT 'points' AS rule, 'home' AS side,
  count_if(fg3m_home IS NOT NULL AND fgm_home IS NOT NULL AND ftm_home IS NOT NULL AND pts_home IS NOT NULL)::BIGINT AS reports_checked,
  count_if(fg3m_home IS NOT NULL AND fgm_home IS NOT NULL AND ftm_home IS NOT NULL AND pts_home IS NOT NULL
    AND NOT (pts_home = 2 * fgm_home + fg3m_home + ftm_home))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'rebounds' AS rule, 'home' AS side,
  count_if(dreb_home IS NOT NULL AND oreb_home IS NOT NULL AND reb_home IS NOT NULL)::BIGINT AS reports_checked,
  count_if(dreb_home IS NOT NULL AND oreb_home IS NOT NULL AND reb_home IS NOT NULL
    AND NOT (reb_home = oreb_home + dreb_home))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'shots' AS rule, 'home' AS side,
  count_if(fg3a_home IS NOT NULL AND fg3m_home IS NOT NULL AND fga_home IS NOT NULL AND fgm_home IS NOT NULL AND fta_home IS NOT NULL AND ftm_home IS NOT NULL)::BIGINT AS reports_checked,
  count_if(fg3a_home IS NOT NULL AND fg3m_home IS NOT NULL AND fga_home IS NOT NULL AND fgm_home IS NOT NULL AND fta_home IS NOT NULL AND ftm_home IS NOT NULL
    AND NOT (fgm_home <= fga_home AND fg3m_home <= fg3a_home AND ftm_home <= fta_home))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'plus_minus' AS rule, 'home' AS side,
  count_if(plus_minus_home IS NOT NULL AND pts_away IS NOT NULL AND pts_home IS NOT NULL)::BIGINT AS reports_checked,
  count_if(plus_minus_home IS NOT NULL AND pts_away IS NOT NULL AND pts_home IS NOT NULL
    AND NOT (plus_minus_home = pts_home - pts_away))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'result' AS rule, 'home' AS side,
  count_if(pts_away IS NOT NULL AND pts_home IS NOT NULL AND wl_home IS NOT NULL)::BIGINT AS reports_checked,
  count_if(pts_away IS NOT NULL AND pts_home IS NOT NULL AND wl_home IS NOT NULL
    AND NOT (upper(trim(wl_home)) = CASE WHEN pts_home > pts_away THEN 'W' WHEN pts_home < pts_away THEN 'L' ELSE '' END))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'points' AS rule, 'away' AS side,
  count_if(fg3m_away IS NOT NULL AND fgm_away IS NOT NULL AND ftm_away IS NOT NULL AND pts_away IS NOT NULL)::BIGINT AS reports_checked,
  count_if(fg3m_away IS NOT NULL AND fgm_away IS NOT NULL AND ftm_away IS NOT NULL AND pts_away IS NOT NULL
    AND NOT (pts_away = 2 * fgm_away + fg3m_away + ftm_away))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'rebounds' AS rule, 'away' AS side,
  count_if(dreb_away IS NOT NULL AND oreb_away IS NOT NULL AND reb_away IS NOT NULL)::BIGINT AS reports_checked,
  count_if(dreb_away IS NOT NULL AND oreb_away IS NOT NULL AND reb_away IS NOT NULL
    AND NOT (reb_away = oreb_away + dreb_away))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'shots' AS rule, 'away' AS side,
  count_if(fg3a_away IS NOT NULL AND fg3m_away IS NOT NULL AND fga_away IS NOT NULL AND fgm_away IS NOT NULL AND fta_away IS NOT NULL AND ftm_away IS NOT NULL)::BIGINT AS reports_checked,
  count_if(fg3a_away IS NOT NULL AND fg3m_away IS NOT NULL AND fga_away IS NOT NULL AND fgm_away IS NOT NULL AND fta_away IS NOT NULL AND ftm_away IS NOT NULL
    AND NOT (fgm_away <= fga_away AND fg3m_away <= fg3a_away AND ftm_away <= fta_away))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'plus_minus' AS rule, 'away' AS side,
  count_if(plus_minus_away IS NOT NULL AND pts_away IS NOT NULL AND pts_home IS NOT NULL)::BIGINT AS reports_checked,
  count_if(plus_minus_away IS NOT NULL AND pts_away IS NOT NULL AND pts_home IS NOT NULL
    AND NOT (plus_minus_away = pts_away - pts_home))::BIGINT AS violations
FROM game
UNION ALL
SELECT 'result' AS rule, 'away' AS side,
  count_if(pts_away IS NOT NULL AND pts_home IS NOT NULL AND wl_away IS NOT NULL)::BIGINT AS reports_checked,
  count_if(pts_away IS NOT NULL AND pts_home IS NOT NULL AND wl_away IS NOT NULL
    AND NOT (upper(trim(wl_away)) = CASE WHEN pts_away > pts_home THEN 'W' WHEN pts_away < pts_home THEN 'L' ELSE '' END))::BIGINT AS violations
FROM game
