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
)
SELECT id, x, y, changed FROM cur WHERE isfinite(x) AND isfinite(y)
