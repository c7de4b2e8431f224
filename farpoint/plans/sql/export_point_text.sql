WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y,
         any_value(lower(regexp_replace(fleet, '^\s+|\s+$', '', 'g'))) AS fleet
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
)
SELECT fleet, x, y FROM pts
