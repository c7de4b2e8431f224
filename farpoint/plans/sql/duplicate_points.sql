WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
)
SELECT x + 0.0 AS x, y + 0.0 AS y, count(*)::BIGINT AS n_points, min(id) AS min_id
FROM pts GROUP BY x + 0.0, y + 0.0 HAVING count(*) >= 2
