-- Wire rows gathered per topic and one-second window of ts_ms.
WITH w AS (
  SELECT sample_id, topic, ts_ms, tag_name AS name,
    strftime(make_timestamp((ts_ms // 1000) * 1000000), '%Y%m%d%H%M%S') AS time,
    COALESCE(str_value, CAST(int_value AS VARCHAR), '') AS value,
    make_timestamp((ts_ms // 1000) * 1000000) AS window_start
  FROM feed_samples
)
SELECT topic, window_start, window_start + INTERVAL 1 SECOND AS window_end, CAST(count(*) AS INTEGER) AS n_readings,
  list({'name': name, 'time': time, 'value': value} ORDER BY ts_ms, sample_id) AS readings
FROM w GROUP BY 1, 2
