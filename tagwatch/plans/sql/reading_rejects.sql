-- Complete distinct readings failing validation; time is checked first.
WITH d AS (
  SELECT * FROM tag_readings
  QUALIFY row_number() OVER (PARTITION BY topic, log_offset, pos) = 1
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(time, '[0-9]{14}') THEN try_strptime(time, '%Y%m%d%H%M%S') END AS ts,
    CASE WHEN lower(value) IN ('true', 'false') THEN CAST(0 AS DECIMAL(38,4))
         WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(value AS DECIMAL(38,4)) END AS dec
  FROM d WHERE name <> '' AND time <> '' AND value <> ''
)
SELECT topic, log_offset, pos, name, time, value, arrival_ts,
       CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_value' END AS reason
FROM c WHERE ts IS NULL OR dec IS NULL
