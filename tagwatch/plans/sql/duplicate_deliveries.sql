-- Rows, distinct identities and redeliveries per topic and arrival day.
SELECT topic, CAST(arrival_ts AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT (log_offset, pos)) AS n_distinct, count(*) - count(DISTINCT (log_offset, pos)) AS n_redelivered
FROM tag_readings GROUP BY 1, 2
