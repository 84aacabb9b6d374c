-- Free-text heights as numbers (DuckDB).
SELECT id, CASE WHEN regexp_full_match(regexp_replace(height, '[^0-9.\-]', '', 'g'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  THEN TRY_CAST(regexp_replace(height, '[^0-9.\-]', '', 'g') AS DECIMAL(22,4)) END AS height_in
FROM player_attributes
