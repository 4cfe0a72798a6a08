-- Sorted distinct names and distinct reading count per topic and 10 s window.
WITH d AS (
  SELECT * FROM tag_readings
  QUALIFY row_number() OVER (PARTITION BY topic, log_offset, pos) = 1
), v AS (
  SELECT topic, name, try_strptime(time, '%Y%m%d%H%M%S') AS ts
  FROM d
  WHERE name <> '' AND value <> '' AND regexp_full_match(time, '[0-9]{14}')
    AND try_strptime(time, '%Y%m%d%H%M%S') IS NOT NULL
    AND (lower(value) IN ('true', 'false')
         OR (regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(value AS DECIMAL(38,4)) IS NOT NULL))
)
SELECT topic,
       make_timestamp((epoch_us(ts) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(ts) // 10000000) * 10000000 + 10000000) AS window_end,
       list_sort(list_distinct(list(name))) AS seen,
       CAST(count(DISTINCT name) AS INTEGER) AS n_seen,
       count(*) AS n_readings
FROM v GROUP BY 1, 2, 3
