-- Game ids found on more than one raw report (DuckDB).
SELECT game_id, count(*) AS reports FROM game GROUP BY game_id HAVING count(*) > 1
