WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
)
SELECT id, floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j FROM pts
