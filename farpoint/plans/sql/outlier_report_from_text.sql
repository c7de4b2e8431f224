WITH parsed AS (
  SELECT path, line_no, line, problem,
         CASE WHEN problem IS NULL THEN TRY_CAST(f0 AS DOUBLE) END AS x,
         CASE WHEN problem IS NULL THEN TRY_CAST(f1 AS DOUBLE) END AS y
  FROM (
    SELECT *, CASE
      WHEN regexp_full_match(body, '[ \t\n\v\f\r]*') THEN 'blank'
      WHEN NOT contains(body, ',') THEN 'one_field'
      WHEN regexp_full_match(lower(f0), '[+-]?(nan|inf|infinity)')
        OR regexp_full_match(lower(f1), '[+-]?(nan|inf|infinity)') THEN 'not_finite'
      WHEN NOT (regexp_full_match(f0, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(f0 AS DOUBLE)) AND isfinite(TRY_CAST(f1 AS DOUBLE))) THEN 'not_a_number'
    END AS problem
    FROM (
      SELECT path, line_no, line, body,
             regexp_replace(coalesce(string_split(body, ',')[1], ''), '^[ \t]+|[ \t]+$', '', 'g') AS f0,
             regexp_replace(coalesce(string_split(body, ',')[2], ''), '^[ \t]+|[ \t]+$', '', 'g') AS f1
      FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM point_lines)
    )
  )
),
status AS (
  SELECT path, count(*)::BIGINT AS n_lines,
         count(*) FILTER (WHERE problem IS NULL)::BIGINT AS n_valid,
         count(*) FILTER (WHERE problem IS NOT NULL)::BIGINT AS n_invalid,
         min(line_no) FILTER (WHERE problem IS NOT NULL) AS bad_line
  FROM parsed GROUP BY path
),
pts AS (
  SELECT p.path, p.line_no AS id, p.x, p.y FROM parsed p JOIN status s USING (path) WHERE s.bad_line IS NULL
),
cells AS (
  SELECT path, floor(x / (1.0::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS i, floor(y / (1.0::DOUBLE / (2.0::DOUBLE * sqrt(2.0::DOUBLE))))::BIGINT AS j, count(*)::BIGINT AS size
  FROM pts GROUP BY 1, 2, 3
),
stats AS (
  SELECT c.path, c.i, c.j, c.size,
         sum(CASE WHEN abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1 THEN n.size ELSE 0 END)::BIGINT AS n3,
         sum(n.size)::BIGINT AS n7
  FROM cells c JOIN cells n ON n.path = c.path AND n.i BETWEEN c.i - 3 AND c.i + 3 AND n.j BETWEEN c.j - 3 AND c.j + 3
  GROUP BY c.path, c.i, c.j, c.size
),
ball AS (
  SELECT a.path, a.id, count(*)::BIGINT AS n_neighbors
  FROM pts a JOIN pts b ON b.path = a.path AND b.x BETWEEN a.x - 1.0::DOUBLE AND a.x + 1.0::DOUBLE
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 1.0::DOUBLE
  GROUP BY a.path, a.id
),
tot AS (
  SELECT path,
         coalesce(sum(CASE WHEN n7 <= 3 THEN size END), 0)::BIGINT AS n_sure,
         coalesce(sum(CASE WHEN n3 <= 3 AND n7 > 3 THEN size END), 0)::BIGINT AS n_uncertain
  FROM stats GROUP BY path
),
ex AS (SELECT path, count(*) FILTER (WHERE n_neighbors <= 3)::BIGINT AS n_exact FROM ball GROUP BY path)
SELECT s.path, CASE WHEN s.bad_line IS NULL THEN 'ok' ELSE 'rejected' END AS status, s.bad_line,
       CASE WHEN s.bad_line IS NULL THEN s.n_lines END AS n_points,
       CASE WHEN s.bad_line IS NULL THEN coalesce(ex.n_exact, 0) END AS n_exact,
       CASE WHEN s.bad_line IS NULL THEN t.n_sure END AS n_sure,
       CASE WHEN s.bad_line IS NULL THEN t.n_uncertain END AS n_uncertain
FROM status s LEFT JOIN tot t USING (path) LEFT JOIN ex USING (path)
