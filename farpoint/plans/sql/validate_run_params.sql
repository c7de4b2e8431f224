SELECT run_id, lower(regexp_replace(fleet, '^\s+|\s+$', '', 'g')) AS fleet,
       CASE WHEN d IS NULL THEN 'auto_radius' ELSE 'fixed_d' END AS mode,
       (reason IS NULL) AS valid, reason
FROM (
  SELECT *, CASE
    WHEN d IS NOT NULL AND NOT (isfinite(d) AND d > 0) THEN 'bad_d'
    WHEN m IS NULL OR m < 0 THEN 'bad_m'
    WHEN top IS NULL OR top < 0 THEN 'bad_top'
    WHEN k IS NULL OR k < 1 THEN 'bad_k'
    WHEN groups IS NULL OR groups < 1 THEN 'bad_groups'
  END AS reason
  FROM run_params
)
