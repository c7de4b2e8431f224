WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y, any_value(observed_at) AS observed_at
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
)
SELECT CAST(observed_at AS DATE) AS day, floor(x / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (0.5::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j,
       count(*)::BIGINT AS size
FROM pts GROUP BY 1, 2, 3
