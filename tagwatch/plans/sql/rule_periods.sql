-- Send period in milliseconds and the first failing check per rule row.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(send_period, '[+-]?[0-9]+[hms]?') THEN
      TRY_CAST(CAST(regexp_extract(send_period, '^([+-]?[0-9]+)', 1) AS HUGEINT)
               * CASE regexp_extract(send_period, '([hms]?)$', 1)
                   WHEN 'h' THEN 3600000 WHEN 'm' THEN 60000 ELSE 1000 END AS BIGINT)
    END AS period_ms
  FROM tag_rules
), s AS (
  SELECT *,
    CASE WHEN tag_topic IS NULL THEN 'null_topic'
         WHEN tag_name IS NULL THEN 'null_tags'
         WHEN period_ms IS NULL THEN 'bad_period' END AS pre
  FROM p
)
SELECT id, tag_topic, send_period, period_ms,
  COALESCE(pre, CASE WHEN id < max(CASE WHEN pre IS NULL THEN id END) OVER (PARTITION BY tag_topic)
                     THEN 'shadowed' END, 'ok') AS status
FROM s
