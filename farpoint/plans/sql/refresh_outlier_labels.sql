WITH base AS (SELECT point_id, any_value(x) AS x, any_value(y) AS y FROM readings  GROUP BY point_id),
win AS (
  SELECT point_id, w.op AS op, w.x AS cx, w.y AS cy
  FROM (
    SELECT point_id, arg_max(struct_pack(op := op, x := x, y := y), (changed_at, change_id)) AS w
    FROM (SELECT DISTINCT * FROM point_changes WHERE op IN ('upsert', 'delete') ) GROUP BY point_id
  )
),
cur AS (
  SELECT coalesce(b.point_id, w.point_id) AS id,
         CASE WHEN w.op = 'upsert' THEN w.cx ELSE b.x END AS x,
         CASE WHEN w.op = 'upsert' THEN w.cy ELSE b.y END AS y,
         (w.op IS NOT NULL) AS changed
  FROM base b FULL OUTER JOIN win w ON w.point_id = b.point_id
  WHERE w.op IS NULL OR w.op = 'upsert'
),
pts AS (SELECT id, x, y FROM cur WHERE isfinite(x) AND isfinite(y)),
cells AS (
  SELECT floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size FROM pts GROUP BY 1, 2
),
stats AS (
  SELECT c.i, c.j,
         sum(CASE WHEN abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1 THEN n.size ELSE 0 END)::BIGINT AS n3,
         sum(n.size)::BIGINT AS n7
  FROM cells c JOIN cells n ON n.i BETWEEN c.i - 3 AND c.i + 3 AND n.j BETWEEN c.j - 3 AND c.j + 3
  GROUP BY c.i, c.j
)
SELECT p.id, s.i, s.j, s.n3, s.n7,
       CASE WHEN s.n7 <= 5 THEN 'sure' WHEN s.n3 <= 5 THEN 'uncertain' ELSE 'inlier' END AS label
FROM pts p JOIN stats s ON s.i = floor(p.x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AND s.j = floor(p.y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT
