WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
)
SELECT count(*)::BIGINT AS n_points FROM pts
