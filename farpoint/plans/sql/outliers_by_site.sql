WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
near AS (
  SELECT p.id, arg_min(s.site_id, (sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)), s.site_id)) AS site_id
  FROM pts p CROSS JOIN sites s GROUP BY p.id
),
cells AS (
  SELECT floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i,
         floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size
  FROM pts GROUP BY 1, 2
),
stats AS (
  SELECT c.i, c.j,
         sum(CASE WHEN abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1 THEN n.size ELSE 0 END)::BIGINT AS n3,
         sum(n.size)::BIGINT AS n7
  FROM cells c JOIN cells n ON n.i BETWEEN c.i - 3 AND c.i + 3 AND n.j BETWEEN c.j - 3 AND c.j + 3
  GROUP BY c.i, c.j
),
ball AS (
  SELECT a.id, count(*)::BIGINT AS n_neighbors
  FROM pts a JOIN pts b ON b.x BETWEEN a.x - 0.5::DOUBLE AND a.x + 0.5::DOUBLE
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.5::DOUBLE
  GROUP BY a.id
)
SELECT n.site_id, count(*)::BIGINT AS n_points,
       count(*) FILTER (WHERE b.n_neighbors <= 5)::BIGINT AS n_exact,
       count(*) FILTER (WHERE s.n7 <= 5)::BIGINT AS n_sure,
       count(*) FILTER (WHERE s.n3 <= 5 AND s.n7 > 5)::BIGINT AS n_uncertain
FROM pts p JOIN near n USING (id) JOIN ball b USING (id)
JOIN stats s ON s.i = floor(p.x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT
            AND s.j = floor(p.y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT
GROUP BY n.site_id
