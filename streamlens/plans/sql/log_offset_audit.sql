WITH offsets AS (
    SELECT 'video_log' AS log_name, kafka_partition, kafka_offset FROM video_log
    UNION ALL SELECT 'metrics_log', kafka_partition, kafka_offset FROM metrics_log
    UNION ALL SELECT 'chat_log', kafka_partition, kafka_offset FROM chat_log
), spaced AS (
    SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY log_name, kafka_partition ORDER BY kafka_offset)
              - 1 AS gap
    FROM offsets
)
SELECT log_name, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset) AS record_count, count(*) - record_count AS repeated_rows,
       last_offset - first_offset + 1 - record_count AS missing_offsets,
       count(*) FILTER (gap > 0) AS gap_count, greatest(max(gap), 0) AS longest_gap
FROM spaced GROUP BY log_name, kafka_partition
