-- Whether each hosting franchise is in the franchise table (DuckDB).
SELECT DISTINCT team_id_home AS team_id, team_id_home IN (SELECT id FROM team_attributes) AS known FROM game
