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
seqs AS (SELECT path, list(struct_pack(n := line_no, l := line) ORDER BY line_no) AS seq FROM point_lines GROUP BY path),
same AS (
  SELECT a.path, min(b.path) AS same_as FROM seqs a JOIN seqs b ON a.seq = b.seq AND a.path <> b.path GROUP BY a.path
),
paths AS (SELECT path FROM point_files UNION SELECT path FROM point_lines)
SELECT p.path, (f.path IS NOT NULL) AS in_manifest, (s.path IS NOT NULL) AS received,
       coalesce(s.n_lines, 0)::BIGINT AS n_lines, coalesce(s.n_valid, 0)::BIGINT AS n_valid,
       coalesce(s.n_invalid, 0)::BIGINT AS n_invalid, s.bad_line AS first_invalid,
       f.dataset, f.uploaded_at, sa.same_as
FROM paths p LEFT JOIN point_files f ON f.path = p.path LEFT JOIN status s ON s.path = p.path
LEFT JOIN same sa ON sa.path = p.path
