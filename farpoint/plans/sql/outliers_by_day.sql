WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y, any_value(source_id) AS source_id,
         any_value(lower(regexp_replace(fleet, '^\s+|\s+$', '', 'g'))) AS fleet, any_value(observed_at) AS observed_at
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
cells AS (
  SELECT CAST(observed_at AS DATE) AS k, floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size
  FROM pts GROUP BY 1, 2, 3
),
stats AS (
  SELECT c.k, c.i, c.j, c.size,
         sum(CASE WHEN abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1 THEN n.size ELSE 0 END)::BIGINT AS n3,
         sum(n.size)::BIGINT AS n7
  FROM cells c JOIN cells n ON n.k IS NOT DISTINCT FROM c.k
   AND n.i BETWEEN c.i - 3 AND c.i + 3 AND n.j BETWEEN c.j - 3 AND c.j + 3
  GROUP BY c.k, c.i, c.j, c.size
)
SELECT k AS day, sum(size)::BIGINT AS n_points,
       coalesce(sum(CASE WHEN n7 <= 5 THEN size END), 0)::BIGINT AS n_sure,
       coalesce(sum(CASE WHEN n3 <= 5 AND n7 > 5 THEN size END), 0)::BIGINT AS n_uncertain
FROM stats GROUP BY k
