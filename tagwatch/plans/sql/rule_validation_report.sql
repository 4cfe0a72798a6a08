-- Defects of each rule row's tag list.
WITH r AS (
  SELECT id, tag_topic, tag_name,
    CASE WHEN tag_name IS NULL THEN NULL
         WHEN regexp_full_match(tag_name, ',+') THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(tag_name, ',+$', ''), ',') END AS items
  FROM tag_rules
), x AS (
  SELECT r.id, i, r.items[i] AS item, r.items[1:i-1] AS before_items
  FROM r, generate_series(1, len(r.items)) AS g(i)
), agg AS (
  SELECT id,
    count(*) FILTER (WHERE item = '') AS n_empty,
    count(*) FILTER (WHERE regexp_matches(item, '^\s|\s$')) AS n_padded,
    count(*) FILTER (WHERE list_contains(before_items, item)) AS n_repeated,
    count(*) FILTER (WHERE NOT list_contains(before_items, item)
                     AND list_contains(list_transform(before_items, lambda y: lower(y)), lower(item))) AS n_case_clash
  FROM x GROUP BY id
)
SELECT r.id, r.tag_topic,
  CAST(len(r.items) AS INTEGER) AS n_items,
  CAST(CASE WHEN r.tag_name IS NOT NULL THEN COALESCE(agg.n_empty, 0) END AS INTEGER) AS n_empty,
  CAST(CASE WHEN r.tag_name IS NOT NULL THEN COALESCE(agg.n_padded, 0) END AS INTEGER) AS n_padded,
  CAST(CASE WHEN r.tag_name IS NOT NULL THEN COALESCE(agg.n_repeated, 0) END AS INTEGER) AS n_repeated,
  CAST(CASE WHEN r.tag_name IS NOT NULL THEN COALESCE(agg.n_case_clash, 0) END AS INTEGER) AS n_case_clash,
  CASE WHEN r.tag_name IS NOT NULL THEN ends_with(r.tag_name, ',') END AS trailing_comma
FROM r LEFT JOIN agg USING (id)
