-- Candidates, sent alerts and keys per topic and day.
WITH RECURSIVE parsed AS (
  SELECT log_offset, log_ts, key AS record_key, CASE WHEN json_valid(payload) THEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' ELSE false END AS okj, payload
  FROM alert_candidates
), f AS (
  SELECT log_offset, log_ts, record_key, okj,
    json_extract_string(j, '$.tag') AS tag,
    json_extract_string(j, '$.topic') AS topic,
    json_extract_string(j, '$.send_period') AS send_period,
    TRY_CAST(json_extract_string(j, '$.send_times') AS INTEGER) AS send_times,
    json_extract_string(j, '$.msg') AS msg,
    TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
    json_extract_string(j, '$.time') AS time,
    json_extract_string(j, '$.key') AS key
  FROM (SELECT *, CASE WHEN okj THEN payload END AS j FROM parsed)
), pc AS (
  SELECT *,
    CASE WHEN regexp_full_match(send_period, '[+-]?[0-9]+[hms]?') THEN
      TRY_CAST(CAST(regexp_extract(send_period, '^([+-]?[0-9]+)', 1) AS HUGEINT)
               * CASE regexp_extract(send_period, '([hms]?)$', 1)
                   WHEN 'h' THEN 3600000 WHEN 'm' THEN 60000 ELSE 1000 END AS BIGINT)
    END AS period_ms
  FROM f
), st AS (
  SELECT *, CASE WHEN NOT okj THEN 'bad_json' WHEN key IS NULL THEN 'no_key'
                 WHEN ts IS NULL THEN 'no_ts' WHEN period_ms IS NULL THEN 'bad_period'
                 ELSE 'ok' END AS status
  FROM pc
), good AS (SELECT * FROM st WHERE status = 'ok'), num AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts, topic NULLS FIRST, log_offset) AS rn FROM good
), walk AS (
  SELECT key, rn, true AS sent, ts + period_ms AS quiet FROM num WHERE rn = 1
  UNION ALL
  SELECT n.key, n.rn, n.ts >= w.quiet,
         CASE WHEN n.ts >= w.quiet THEN n.ts + n.period_ms ELSE w.quiet END
  FROM walk w JOIN num n ON n.key = w.key AND n.rn = w.rn + 1
), sent AS (
  SELECT num.* FROM num JOIN walk USING (key, rn) WHERE walk.sent
), flagged AS (
  SELECT good.*, s.log_offset IS NOT NULL AS was_sent FROM good LEFT JOIN (SELECT log_offset FROM sent) s USING (log_offset)
)
SELECT topic, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS n_candidates,
       count(*) FILTER (WHERE was_sent) AS n_sent, count(DISTINCT key) AS n_keys
FROM flagged GROUP BY 1, 2
