WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
win AS (
  SELECT point_id, arg_max(label, (labeled_at, label_id)) AS label,
         arg_max(labeled_by, (labeled_at, label_id)) AS labeled_by, max(labeled_at) AS labeled_at
  FROM point_labels GROUP BY point_id
),
cells AS (
  SELECT floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size FROM pts GROUP BY 1, 2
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
),
judged AS (
  SELECT p.id, (w.label = 'outlier') AS truth, (b.n_neighbors <= 5) AS f_exact,
         (s.n7 <= 5) AS f_sure, (s.n3 <= 5) AS f_either
  FROM win w JOIN pts p ON p.id = w.point_id
  JOIN ball b ON b.id = p.id
  JOIN stats s ON s.i = floor(p.x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AND s.j = floor(p.y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT
  WHERE w.label IN ('outlier', 'normal')
),
flags AS (
  SELECT 'exact' AS method, truth, f_exact AS flag FROM judged
  UNION ALL SELECT 'sure', truth, f_sure FROM judged
  UNION ALL SELECT 'sure_or_uncertain', truth, f_either FROM judged
),
methods AS (SELECT * FROM (VALUES ('exact'), ('sure'), ('sure_or_uncertain')) t(method)),
conf AS (
  SELECT m.method,
         count(*) FILTER (WHERE truth AND flag)::BIGINT AS tp,
         count(*) FILTER (WHERE NOT truth AND flag)::BIGINT AS fp,
         count(*) FILTER (WHERE truth AND NOT flag)::BIGINT AS fn,
         count(*) FILTER (WHERE NOT truth AND NOT flag)::BIGINT AS tn
  FROM methods m LEFT JOIN flags f ON f.method = m.method GROUP BY m.method
)
SELECT method, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall
FROM conf
