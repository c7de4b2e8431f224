WITH r AS (
  SELECT point_id, any_value(lower(regexp_replace(fleet, '^\s+|\s+$', '', 'g'))) AS fleet,
         any_value(observed_at) AS observed_at,
         any_value((epoch_us(received_at) - epoch_us(observed_at))::DOUBLE / 1000000.0) AS lag
  FROM readings GROUP BY point_id
)
SELECT fleet, CAST(observed_at AS DATE) AS day, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS n_late_1h,
       count(*) FILTER (WHERE lag > 86400)::BIGINT AS n_late_1d,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS n_negative,
       max(lag) AS max_lag
FROM r GROUP BY 1, 2
