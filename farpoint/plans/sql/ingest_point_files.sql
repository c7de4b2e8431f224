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
)
SELECT p.path, p.line_no, f.dataset, p.x, p.y
FROM parsed p LEFT JOIN point_files f ON f.path = p.path WHERE p.problem IS NULL
