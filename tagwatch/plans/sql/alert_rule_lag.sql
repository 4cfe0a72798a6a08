-- Per rule version: first window judged under it, delay from capture, windows judged.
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
), e0 AS (
  SELECT seq, any_value(json) AS json FROM rule_changes GROUP BY seq
), e1 AS (
  SELECT seq, json, CASE WHEN json_valid(json) THEN json_type(CASE WHEN json_valid(json) THEN json END) = 'OBJECT' ELSE false END AS parses
  FROM e0
), e2 AS (
  SELECT seq, parses, CASE WHEN parses THEN json END AS j FROM e1
), env AS (
  SELECT seq, parses,
    json_extract_string(j, '$.op') AS op,
    TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) AS ts_ms,
    json_extract_string(j, '$.source.table') AS source_table,
    COALESCE(json_type(j, '$.before') = 'OBJECT', false) AS has_before,
    COALESCE(json_type(j, '$.after') = 'OBJECT', false) AS has_after,
    json_extract(j, '$.before') AS b, json_extract(j, '$.after') AS a
  FROM e2
), img AS (
  SELECT *, CASE WHEN op = 'd' THEN has_before ELSE has_after END AS has_image,
    CASE WHEN op = 'd' THEN b ELSE a END AS im
  FROM env
), rc AS (
  SELECT seq, op, ts_ms, source_table, parses, has_image,
    TRY_CAST(json_extract_string(im, '$.id') AS BIGINT) AS id,
    json_extract_string(im, '$.tag_name') AS tag_name,
    json_extract_string(im, '$.tag_topic') AS tag_topic,
    json_extract_string(im, '$.send_period') AS send_period,
    TRY_CAST(json_extract_string(im, '$.send_times') AS INTEGER) AS send_times,
    TRY_CAST(json_extract_string(b, '$.id') AS BIGINT) AS before_id,
    TRY_CAST(json_extract_string(a, '$.id') AS BIGINT) AS after_id,
    has_before, has_after
  FROM img
), rcp AS (
  SELECT *,
    CASE WHEN regexp_full_match(send_period, '[+-]?[0-9]+[hms]?') THEN
      TRY_CAST(CAST(regexp_extract(send_period, '^([+-]?[0-9]+)', 1) AS HUGEINT)
               * CASE regexp_extract(send_period, '([hms]?)$', 1)
                   WHEN 'h' THEN 3600000 WHEN 'm' THEN 60000 ELSE 1000 END AS BIGINT)
    END AS period_ms
  FROM rc
), ch AS (
  SELECT *,
    parses AND COALESCE(source_table = 'alarm_rule', false) AND COALESCE(op IN ('r','c','u','d'), false) AND has_image AS usable,
    CASE WHEN NOT parses THEN 'bad_json'
         WHEN NOT COALESCE(source_table = 'alarm_rule', false) THEN 'other_table'
         WHEN NOT COALESCE(op IN ('r','c','u','d'), false) THEN 'bad_op'
         WHEN NOT has_image THEN 'no_image'
         WHEN tag_topic IS NULL THEN 'null_topic'
         WHEN op <> 'd' AND tag_name IS NULL THEN 'null_tags'
         WHEN op <> 'd' AND period_ms IS NULL THEN 'bad_period' END AS reason
  FROM rcp
), acc AS (SELECT * FROM ch WHERE reason IS NULL),
vers AS (
  SELECT tag_topic, seq, id, tag_name, send_period, send_times,
    CASE WHEN op = 'r' THEN NULL ELSE ts_ms END AS valid_from,
    lead(ts_ms) OVER (PARTITION BY tag_topic ORDER BY seq) AS valid_to, op
  FROM acc
), checked AS (
  SELECT p.topic, p.window_end, x.seq
  FROM pres p JOIN vers x ON x.tag_topic = p.topic AND x.op <> 'd'
    AND (x.valid_from IS NULL OR x.valid_from <= epoch_ms(p.window_end))
    AND (x.valid_to IS NULL OR epoch_ms(p.window_end) < x.valid_to)
  QUALIFY x.seq = max(x.seq) OVER (PARTITION BY p.topic, p.window_start)
), used AS (
  SELECT topic, seq, min(window_end) AS first_window_end, count(*) AS windows_checked
  FROM checked GROUP BY topic, seq
)
SELECT v.tag_topic AS topic, v.seq, v.id AS rule_id, v.valid_from AS captured_ms, v.valid_to,
  u.first_window_end, epoch_ms(u.first_window_end) - v.valid_from AS lag_ms,
  CAST(COALESCE(u.windows_checked, 0) AS BIGINT) AS windows_checked
FROM vers v LEFT JOIN used u ON u.topic = v.tag_topic AND u.seq = v.seq
WHERE v.op <> 'd'
