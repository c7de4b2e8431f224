WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y, any_value(source_id) AS source_id,
         any_value(lower(regexp_replace(fleet, '^\s+|\s+$', '', 'g'))) AS fleet, any_value(observed_at) AS observed_at
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
)
SELECT id, x, y, source_id, fleet, observed_at FROM pts
