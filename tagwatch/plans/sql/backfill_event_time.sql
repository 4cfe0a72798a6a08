-- Event time from epoch ms, else strict text time, else epoch zero.
SELECT reading_id, topic, name, time,
  CASE WHEN ts_ms IS NOT NULL THEN make_timestamp(ts_ms * 1000)
       WHEN time IS NOT NULL THEN COALESCE(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END, TIMESTAMP '1970-01-01 00:00:00') END AS ts,
  CASE WHEN ts_ms IS NOT NULL THEN 'ts_ms'
       WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'time'
       WHEN time IS NOT NULL THEN 'epoch' END AS ts_source
FROM legacy_readings
