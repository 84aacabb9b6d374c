-- Maximum-likelihood logistic regression of home_win on home_avg and visitor_avg with an
-- intercept: Newton steps from zero, each solving the 3x3 system by Cramer's rule (DuckDB).
WITH RECURSIVE g AS (
  SELECT * FROM game QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_row DESC) = 1
), s AS (SELECT * FROM g WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
h AS (SELECT team_abbreviation_home AS team, avg(pts_home) AS ha FROM s GROUP BY 1),
v AS (SELECT team_abbreviation_away AS team, avg(pts_away) AS va FROM s GROUP BY 1),
f AS (
  SELECT CASE WHEN pts_home > pts_away THEN 1.0 ELSE 0.0 END AS y,
         COALESCE(h.ha, 0.0) AS x1, COALESCE(v.va, 0.0) AS x2
  FROM s LEFT JOIN h ON h.team = s.team_abbreviation_home LEFT JOIN v ON v.team = s.team_abbreviation_away
),
it(i, b0, b1, b2) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT i + 1,
    b0 + (g0 * (a11 * a22 - a12 * a12) - a01 * (g1 * a22 - a12 * g2) + a02 * (g1 * a12 - a11 * g2)) / det,
    b1 + (a00 * (g1 * a22 - a12 * g2) - g0 * (a01 * a22 - a12 * a02) + a02 * (a01 * g2 - g1 * a02)) / det,
    b2 + (a00 * (a11 * g2 - g1 * a12) - a01 * (a01 * g2 - g1 * a02) + g0 * (a01 * a12 - a11 * a02)) / det
  FROM (
    SELECT i, b0, b1, b2, g0, g1, g2, a00, a01, a02, a11, a12, a22,
      a00 * (a11 * a22 - a12 * a12) - a01 * (a01 * a22 - a12 * a02) + a02 * (a01 * a12 - a11 * a02) AS det
    FROM (
      SELECT i, b0, b1, b2,
        sum(y - p) AS g0, sum(x1 * (y - p)) AS g1, sum(x2 * (y - p)) AS g2,
        sum(w) AS a00, sum(w * x1) AS a01, sum(w * x2) AS a02,
        sum(w * x1 * x1) AS a11, sum(w * x1 * x2) AS a12, sum(w * x2 * x2) AS a22
      FROM (
        SELECT it.i, it.b0, it.b1, it.b2, f.y, f.x1, f.x2,
          1 / (1 + exp(-(it.b0 + it.b1 * f.x1 + it.b2 * f.x2))) AS p,
          (1 / (1 + exp(-(it.b0 + it.b1 * f.x1 + it.b2 * f.x2)))) * (1 - 1 / (1 + exp(-(it.b0 + it.b1 * f.x1 + it.b2 * f.x2)))) AS w
        FROM it, f WHERE it.i < 12
      ) GROUP BY i, b0, b1, b2
    )
  )
), fin AS (SELECT * FROM it ORDER BY i DESC LIMIT 1)
SELECT 'intercept' AS term, b0 AS coefficient FROM fin
UNION ALL SELECT 'home_avg', b1 FROM fin
UNION ALL SELECT 'visitor_avg', b2 FROM fin
