-- Legacy text times rewritten in the wire format, empty when invalid.
SELECT reading_id, topic, name,
  COALESCE(strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END, '%Y%m%d%H%M%S'), '') AS wire_time, value
FROM legacy_readings
