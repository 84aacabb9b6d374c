-- The shortest active player (DuckDB).
WITH h AS (
  SELECT p.id, p.full_name,
    CASE WHEN regexp_full_match(regexp_replace(a.height, '[^0-9.\-]', '', 'g'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      THEN TRY_CAST(regexp_replace(a.height, '[^0-9.\-]', '', 'g') AS DECIMAL(22,4)) END AS height
  FROM player p JOIN player_attributes a ON a.id = p.id WHERE p.is_active
)
SELECT full_name, CAST(height AS DOUBLE) AS height FROM h WHERE height IS NOT NULL
ORDER BY h.height ASC, full_name, id LIMIT 1
