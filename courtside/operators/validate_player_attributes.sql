-- Player snapshot values a typed load would reject or lose, per column and rule (DuckDB).
WITH r AS (
  SELECT
    count(*) FILTER (WHERE height IS NOT NULL AND NOT regexp_full_match(
      regexp_replace(height, '[^0-9.\-]', '', 'g'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS not_numeric,
    count(*) FILTER (WHERE height IS NULL) AS h_missing,
    count(*) FILTER (WHERE NOT COALESCE(regexp_full_match(draft_year, '[0-9]{4}') OR draft_year = 'Undrafted', false)) AS bad_year,
    count(*) FILTER (WHERE draft_year = 'Undrafted' AND draft_number IS NOT NULL) AS undrafted_pick,
    count(*) FILTER (WHERE pie IS NULL) AS pie_missing
  FROM player_attributes
)
SELECT 'height' AS column_name, 'not_numeric' AS rule, not_numeric AS violations FROM r
UNION ALL SELECT 'height', 'missing', h_missing FROM r
UNION ALL SELECT 'draft_year', 'bad_year', bad_year FROM r
UNION ALL SELECT 'draft_number', 'undrafted_with_pick', undrafted_pick FROM r
UNION ALL SELECT 'pie', 'missing', pie_missing FROM r
