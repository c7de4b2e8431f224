WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y, any_value(observed_at) AS observed_at,
         any_value(received_at) AS received_at
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
tagged AS (
  SELECT *, date_trunc('hour', observed_at) AS w,
         received_at <= date_trunc('hour', observed_at) + INTERVAL 3 HOUR AS counted
  FROM pts
),
cells AS (
  SELECT w, floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size
  FROM tagged WHERE counted GROUP BY 1, 2, 3
),
stats AS (
  SELECT c.w, c.i, c.j, c.size,
         sum(CASE WHEN abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1 THEN n.size ELSE 0 END)::BIGINT AS n3,
         sum(n.size)::BIGINT AS n7
  FROM cells c JOIN cells n ON n.w = c.w AND n.i BETWEEN c.i - 3 AND c.i + 3 AND n.j BETWEEN c.j - 3 AND c.j + 3
  GROUP BY c.w, c.i, c.j, c.size
),
tot AS (
  SELECT w, sum(size)::BIGINT AS n_points,
         coalesce(sum(CASE WHEN n7 <= 5 THEN size END), 0)::BIGINT AS n_sure,
         coalesce(sum(CASE WHEN n3 <= 5 AND n7 > 5 THEN size END), 0)::BIGINT AS n_uncertain
  FROM stats GROUP BY w
),
late AS (SELECT w, count(*) FILTER (WHERE NOT counted)::BIGINT AS n_late FROM tagged GROUP BY w)
SELECT l.w AS window_start, coalesce(t.n_points, 0)::BIGINT AS n_points, l.n_late,
       coalesce(t.n_sure, 0)::BIGINT AS n_sure, coalesce(t.n_uncertain, 0)::BIGINT AS n_uncertain
FROM late l LEFT JOIN tot t USING (w)
