-- Five states paying the most on-roster salary, states found from franchise cities in team names (DuckDB).
WITH cs(city, state) AS (VALUES
  ('Los Angeles', 'California'), ('Golden State', 'California'), ('Sacramento', 'California'),
  ('San Antonio', 'Texas'), ('Dallas', 'Texas'), ('Houston', 'Texas'), ('Miami', 'Florida'),
  ('Orlando', 'Florida'), ('New York', 'New York'), ('Brooklyn', 'New York'), ('Chicago', 'Illinois'),
  ('Boston', 'Massachusetts'), ('Philadelphia', 'Pennsylvania'), ('Detroit', 'Michigan'),
  ('Atlanta', 'Georgia'), ('Washington', 'D.C.'), ('Charlotte', 'North Carolina'),
  ('Milwaukee', 'Wisconsin'), ('Indiana', 'Indiana'), ('Cleveland', 'Ohio'), ('Toronto', 'Ontario'),
  ('Denver', 'Colorado'), ('Utah', 'Utah'), ('Oklahoma City', 'Oklahoma'), ('Portland', 'Oregon'),
  ('Seattle', 'Washington'), ('Minnesota', 'Minnesota'), ('New Orleans', 'Louisiana'),
  ('Memphis', 'Tennessee'), ('Phoenix', 'Arizona')
), m AS (
  SELECT DISTINCT t.city, COALESCE(cs.state, t.city) AS state
  FROM (SELECT DISTINCT city FROM team_attributes) t LEFT JOIN cs ON cs.city = t.city
), r AS (
  SELECT m.state, ps.name_player, ps.value
  FROM player_salary ps JOIN m ON contains(ps.name_team, m.city)
  WHERE ps.slug_season IN ('2020-21', '2021-22') AND ps.is_on_roster AND ps.value IS NOT NULL
), a AS (
  SELECT state, sum(value) AS total, count(DISTINCT name_player) AS players,
         CAST(sum(value) * 100 AS HUGEINT) AS cents, count(*) AS n
  FROM r GROUP BY state
)
SELECT state, CAST(round(total, 0) AS DECIMAL(23,0)) AS total_salary_paid, players AS total_players,
  CAST((2*cents + 100*n) // (200*n) AS DECIMAL(11,0)) AS avg_salary_per_player
FROM a ORDER BY total DESC, state LIMIT 5
