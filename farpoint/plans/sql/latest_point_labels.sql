WITH win AS (
  SELECT point_id, arg_max(label, (labeled_at, label_id)) AS label,
         arg_max(labeled_by, (labeled_at, label_id)) AS labeled_by, max(labeled_at) AS labeled_at
  FROM point_labels GROUP BY point_id
)
SELECT point_id, label, labeled_by, labeled_at FROM win
WHERE point_id IN (SELECT point_id FROM readings)
