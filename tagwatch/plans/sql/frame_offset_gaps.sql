-- Offset ranges missing between consecutive landed offsets of each topic partition.
WITH o AS (
  SELECT DISTINCT topic, log_partition, log_offset FROM tag_frames WHERE log_offset IS NOT NULL
), g AS (
  SELECT topic, log_partition, log_offset,
         lag(log_offset) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS prev
  FROM o
)
SELECT topic, log_partition, prev + 1 AS gap_start, log_offset - 1 AS gap_end,
       log_offset - prev - 1 AS n_missing
FROM g WHERE log_offset - prev > 1
