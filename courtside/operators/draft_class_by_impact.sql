-- Five 2018 picks with the highest current impact estimate (DuckDB).
SELECT d.name_player, d.number_pick_overall AS draft_position, d.number_round AS draft_round,
  d.name_team AS drafted_by_team, a.team_name AS current_team, a.pie, a.pts, a.ast, a.reb, a.all_star_appearances
FROM draft d JOIN player_attributes a ON a.id = d.id_player
WHERE d.year_draft = 2018 AND a.pie IS NOT NULL
ORDER BY a.pie DESC, draft_position, d.name_player LIMIT 5
