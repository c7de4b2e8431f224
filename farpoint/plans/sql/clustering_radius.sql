WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y, any_value(source_id) AS source_id,
         any_value(lower(regexp_replace(fleet, '^\s+|\s+$', '', 'g'))) AS fleet, any_value(observed_at) AS observed_at
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
near AS (
  SELECT p.id, p.x, p.y,
         arg_min(s.site_id, (sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)), s.site_id)) AS site_id,
         min(sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y))) AS dist
  FROM pts p CROSS JOIN sites s GROUP BY p.id, p.x, p.y
)
SELECT dist AS radius, id, site_id FROM near ORDER BY dist DESC, id LIMIT 1
