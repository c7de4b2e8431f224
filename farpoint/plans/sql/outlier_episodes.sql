WITH pts AS (
  SELECT point_id AS id, any_value(x) AS x, any_value(y) AS y, any_value(source_id) AS source_id, any_value(observed_at) AS observed_at
  FROM readings WHERE isfinite(x) AND isfinite(y) GROUP BY point_id
),
ball AS (
  SELECT a.id, count(*) AS n_neighbors
  FROM pts a JOIN pts b ON b.x BETWEEN a.x - 0.5::DOUBLE AND a.x + 0.5::DOUBLE
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.5::DOUBLE
  GROUP BY a.id
),
numbered AS (
  SELECT p.*, b.n_neighbors <= 5 AS outlier,
         row_number() OVER (PARTITION BY source_id ORDER BY observed_at, id)
         - row_number() OVER (PARTITION BY source_id, b.n_neighbors <= 5 ORDER BY observed_at, id) AS run
  FROM pts p JOIN ball b USING (id)
)
SELECT source_id, arg_min(id, (observed_at, id)) AS first_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS n_points
FROM numbered WHERE outlier GROUP BY source_id, run
