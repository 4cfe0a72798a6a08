-- Distinct readings per topic, arrival day and validation status.
WITH d AS (
  SELECT * FROM tag_readings
  QUALIFY row_number() OVER (PARTITION BY topic, log_offset, pos) = 1
), s AS (
  SELECT topic, CAST(arrival_ts AS DATE) AS day,
    CASE WHEN name = '' OR time = '' OR value = '' THEN 'incomplete'
         WHEN NOT regexp_full_match(time, '[0-9]{14}') OR try_strptime(time, '%Y%m%d%H%M%S') IS NULL THEN 'bad_time'
         WHEN lower(value) IN ('true', 'false') THEN 'valid'
         WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(value AS DECIMAL(38,4)) IS NOT NULL THEN 'valid'
         ELSE 'bad_value' END AS status
  FROM d
)
SELECT topic, day, status, count(*) AS n FROM s GROUP BY 1, 2, 3
