WITH p AS (
  SELECT d.id_team, d.number_pick_overall AS place, a.pie, avg(a.pie) OVER (PARTITION BY d.number_pick_overall) AS mean
  FROM (SELECT DISTINCT * FROM draft) d JOIN player_attributes a ON a.id = d.id_player WHERE a.pie IS NOT NULL
)
SELECT id_team AS team_id, count(*) AS picks, avg(pie) AS avg_impact, avg(mean) AS expected_impact,
  avg(pie) - avg(mean) AS surplus
FROM p GROUP BY id_team
