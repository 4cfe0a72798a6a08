-- Legacy readings that validate like the live feed, typed.
WITH n AS (
  SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN lower(value) = 'true' THEN CAST(1 AS DECIMAL(38,4))
         WHEN lower(value) = 'false' THEN CAST(0 AS DECIMAL(38,4))
         WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(value AS DECIMAL(38,4)) END AS dec
  FROM legacy_readings
)
SELECT reading_id, topic, name, ts, dec AS value, CASE WHEN lower(value) IN ('true', 'false') THEN value END AS str_value,
  ts_ms - epoch_ms(ts) AS mismatch_ms
FROM n WHERE name <> '' AND value <> '' AND ts IS NOT NULL AND dec IS NOT NULL
