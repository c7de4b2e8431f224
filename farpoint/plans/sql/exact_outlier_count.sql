WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
ball AS (
  SELECT a.id, count(*)::BIGINT AS n_neighbors
  FROM pts a JOIN pts b ON b.x BETWEEN a.x - 0.5::DOUBLE AND a.x + 0.5::DOUBLE
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.5::DOUBLE
  GROUP BY a.id
)
SELECT count(*)::BIGINT AS n_exact FROM ball WHERE n_neighbors <= 5
