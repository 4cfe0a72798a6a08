-- Presence rows joined with the rule in force of their topic.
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
), rp AS (
  SELECT *,
    CASE WHEN regexp_full_match(send_period, '[+-]?[0-9]+[hms]?') THEN
      TRY_CAST(CAST(regexp_extract(send_period, '^([+-]?[0-9]+)', 1) AS HUGEINT)
               * CASE regexp_extract(send_period, '([hms]?)$', 1)
                   WHEN 'h' THEN 3600000 WHEN 'm' THEN 60000 ELSE 1000 END AS BIGINT)
    END AS period_ms
  FROM tag_rules
), ok AS (
  SELECT *,
    CASE WHEN regexp_full_match(tag_name, ',+') THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(tag_name, ',+$', ''), ',') END AS items
  FROM rp WHERE tag_topic IS NOT NULL AND tag_name IS NOT NULL AND period_ms IS NOT NULL
  QUALIFY id = max(id) OVER (PARTITION BY tag_topic)
), items AS (
  SELECT tag_topic, id AS rule_id, CAST(i AS INTEGER) AS tag_pos, items[i] AS tag
  FROM ok, generate_series(1, len(items)) AS g(i)
)
SELECT p.topic, p.window_start, p.window_end, p.seen, ok.id AS rule_id, ok.tag_name,
       ok.send_period, ok.send_times, ok.period_ms
FROM pres p JOIN ok ON ok.tag_topic = p.topic
