-- One row per item of each rule in force, 1-based position.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(send_period, '[+-]?[0-9]+[hms]?') THEN
      TRY_CAST(CAST(regexp_extract(send_period, '^([+-]?[0-9]+)', 1) AS HUGEINT)
               * CASE regexp_extract(send_period, '([hms]?)$', 1)
                   WHEN 'h' THEN 3600000 WHEN 'm' THEN 60000 ELSE 1000 END AS BIGINT)
    END AS period_ms
  FROM tag_rules
), ok AS (
  SELECT * FROM p WHERE tag_topic IS NOT NULL AND tag_name IS NOT NULL AND period_ms IS NOT NULL
  QUALIFY id = max(id) OVER (PARTITION BY tag_topic)
), items AS (
  SELECT tag_topic, id,
    CASE WHEN regexp_full_match(tag_name, ',+') THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(tag_name, ',+$', ''), ',') END AS items
  FROM ok
)
SELECT tag_topic, id AS rule_id, CAST(i AS INTEGER) AS tag_pos, items[i] AS tag
FROM items, generate_series(1, len(items)) AS g(i)
