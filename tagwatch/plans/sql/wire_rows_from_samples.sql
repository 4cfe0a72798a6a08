-- Samples rendered as wire readings.
SELECT sample_id, topic, ts_ms, tag_name AS name,
  strftime(make_timestamp((ts_ms // 1000) * 1000000), '%Y%m%d%H%M%S') AS time,
  COALESCE(str_value, CAST(int_value AS VARCHAR), '') AS value
FROM feed_samples
