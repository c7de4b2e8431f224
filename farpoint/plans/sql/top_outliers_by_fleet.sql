WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y, any_value(source_id) AS source_id,
         any_value(lower(regexp_replace(fleet, '^\s+|\s+$', '', 'g'))) AS fleet, any_value(observed_at) AS observed_at
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
ball AS (
  SELECT a.id, count(*)::BIGINT AS n_neighbors
  FROM pts a JOIN pts b ON b.fleet IS NOT DISTINCT FROM a.fleet AND b.x BETWEEN a.x - 0.5::DOUBLE AND a.x + 0.5::DOUBLE
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.5::DOUBLE
  GROUP BY a.id
)
SELECT * FROM (
  SELECT p.fleet, (row_number() OVER (PARTITION BY p.fleet ORDER BY b.n_neighbors, p.id))::INTEGER AS rank,
         p.id, b.n_neighbors
  FROM pts p JOIN ball b USING (id) WHERE b.n_neighbors <= 5
) WHERE rank <= 5
