WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
cells AS (
  SELECT floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size
  FROM pts GROUP BY 1, 2
),
stats AS (
  SELECT c.i, c.j, c.size,
         sum(CASE WHEN abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1 THEN n.size ELSE 0 END)::BIGINT AS n3,
         sum(n.size)::BIGINT AS n7
  FROM cells c JOIN cells n ON n.i BETWEEN c.i - 3 AND c.i + 3 AND n.j BETWEEN c.j - 3 AND c.j + 3
  GROUP BY c.i, c.j, c.size
),
labelled AS (
  SELECT *, CASE WHEN n7 <= 5 THEN 'sure' WHEN n3 <= 5 THEN 'uncertain' ELSE 'inlier' END AS label FROM stats
)
SELECT coalesce(sum(CASE WHEN label = 'sure' THEN size END), 0)::BIGINT AS n_sure,
       coalesce(sum(CASE WHEN label = 'uncertain' THEN size END), 0)::BIGINT AS n_uncertain
FROM labelled
