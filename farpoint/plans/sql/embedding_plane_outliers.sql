WITH src AS (
  SELECT e.embedding[1]::DOUBLE AS x, e.embedding[2]::DOUBLE AS y
  FROM embeddings e
  WHERE len(e.embedding) >= 2 AND isfinite(e.embedding[1]::DOUBLE) AND isfinite(e.embedding[2]::DOUBLE)
),
pts AS (SELECT row_number() OVER () AS rid, x, y FROM src),
cells AS (
  SELECT floor(x / (0.05::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.05::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size
  FROM pts GROUP BY 1, 2
),
stats AS (
  SELECT c.i, c.j, c.size,
         sum(CASE WHEN abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1 THEN n.size ELSE 0 END)::BIGINT AS n3,
         sum(n.size)::BIGINT AS n7
  FROM cells c JOIN cells n ON n.i BETWEEN c.i - 3 AND c.i + 3 AND n.j BETWEEN c.j - 3 AND c.j + 3
  GROUP BY c.i, c.j, c.size
),
ball AS (
  SELECT a.rid, count(*)::BIGINT AS n_neighbors
  FROM pts a JOIN pts b ON b.x BETWEEN a.x - 0.05::DOUBLE AND a.x + 0.05::DOUBLE
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.05::DOUBLE
  GROUP BY a.rid
)
SELECT (SELECT count(*) FROM pts)::BIGINT AS n_points,
       (SELECT count(*) FROM ball WHERE n_neighbors <= 5)::BIGINT AS n_exact,
       (SELECT coalesce(sum(size), 0) FROM stats WHERE n7 <= 5)::BIGINT AS n_sure,
       (SELECT coalesce(sum(size), 0) FROM stats WHERE n3 <= 5 AND n7 > 5)::BIGINT AS n_uncertain
