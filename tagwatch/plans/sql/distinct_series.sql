-- Series with a valid reading: count and time range.
WITH d AS (
  SELECT * FROM tag_readings
  QUALIFY row_number() OVER (PARTITION BY topic, log_offset, pos) = 1
), v AS (
  SELECT topic, name, time, value, log_offset, pos, arrival_ts,
         try_strptime(time, '%Y%m%d%H%M%S') AS ts,
         CASE WHEN lower(value) = 'true' THEN CAST(1 AS DECIMAL(38,4))
              WHEN lower(value) = 'false' THEN CAST(0 AS DECIMAL(38,4))
              ELSE TRY_CAST(value AS DECIMAL(38,4)) END AS dec,
         CASE WHEN lower(value) IN ('true', 'false') THEN value END AS str_value
  FROM d
  WHERE name <> '' AND value <> '' AND regexp_full_match(time, '[0-9]{14}')
    AND try_strptime(time, '%Y%m%d%H%M%S') IS NOT NULL
    AND (lower(value) IN ('true', 'false')
         OR (regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(value AS DECIMAL(38,4)) IS NOT NULL))
), w AS (
  SELECT *, make_timestamp((epoch_us(ts) // 10000000) * 10000000) AS window_start,
         make_timestamp((epoch_us(ts) // 10000000) * 10000000 + 10000000) AS window_end
  FROM v
), pres AS (
  SELECT topic, window_start, window_end, list_sort(list_distinct(list(name))) AS seen
  FROM w GROUP BY 1, 2, 3
)
SELECT topic, name, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts FROM v GROUP BY 1, 2
