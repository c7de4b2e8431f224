WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
win AS (
  SELECT point_id, arg_max(label, (labeled_at, label_id)) AS label,
         arg_max(labeled_by, (labeled_at, label_id)) AS labeled_by, max(labeled_at) AS labeled_at
  FROM point_labels GROUP BY point_id
),
cand AS (
  SELECT d::DOUBLE AS d, m::INTEGER AS m
  FROM (VALUES (0.1), (0.25), (0.5), (1.0), (2.0)) a(d), (VALUES (1), (3), (5), (10), (20)) b(m)
),
judged AS (
  SELECT p.id, p.x, p.y, (w.label = 'outlier') AS truth
  FROM win w JOIN pts p ON p.id = w.point_id WHERE w.label IN ('outlier', 'normal')
),
balls AS (
  SELECT j.id, dd.d, count(*)::BIGINT AS b
  FROM judged j CROSS JOIN (SELECT DISTINCT d FROM cand) dd
  JOIN pts q ON q.x BETWEEN j.x - dd.d AND j.x + dd.d
  WHERE sqrt((j.x - q.x) * (j.x - q.x) + (j.y - q.y) * (j.y - q.y)) <= dd.d
  GROUP BY j.id, dd.d
),
conf AS (
  SELECT c.d, c.m,
         count(*) FILTER (WHERE j.truth AND bb.b <= c.m)::BIGINT AS tp,
         count(*) FILTER (WHERE NOT j.truth AND bb.b <= c.m)::BIGINT AS fp,
         count(*) FILTER (WHERE j.truth AND bb.b > c.m)::BIGINT AS fn
  FROM cand c LEFT JOIN (judged j JOIN balls bb ON bb.id = j.id) ON bb.d = c.d
  GROUP BY c.d, c.m
),
scored AS (
  SELECT d, m, tp, fp, fn,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END::DOUBLE AS f1
  FROM conf
)
SELECT d, m, tp, fp, fn, f1,
       (row_number() OVER (ORDER BY f1 DESC, d, m) = 1) AS chosen
FROM scored
