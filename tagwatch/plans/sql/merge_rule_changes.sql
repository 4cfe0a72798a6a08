-- Replica keyed by id after merging usable changes in seq order.
WITH e0 AS (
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
), u AS (SELECT * FROM ch WHERE usable), ev AS (
  SELECT after_id AS id, seq, false AS deleted, tag_name, tag_topic, send_period, send_times FROM u WHERE op <> 'd'
  UNION ALL
  SELECT before_id, seq, true, NULL, NULL, NULL, NULL FROM u
   WHERE op <> 'd' AND has_before AND before_id IS NOT NULL AND before_id IS DISTINCT FROM after_id
  UNION ALL
  SELECT before_id, seq, true, NULL, NULL, NULL, NULL FROM u WHERE op = 'd'
), last AS (
  SELECT * FROM ev WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT id, tag_name, tag_topic, send_period, send_times, seq AS last_seq FROM last WHERE NOT deleted
