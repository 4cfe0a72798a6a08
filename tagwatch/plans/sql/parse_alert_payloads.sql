-- Typed fields and status of logged alert candidates.
WITH parsed AS (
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
), good AS (SELECT * FROM st WHERE status = 'ok')
SELECT log_offset, log_ts, record_key, tag, topic, send_period, period_ms, send_times, msg, ts, time, key, status FROM st
