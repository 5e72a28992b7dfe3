WITH marked AS (
    SELECT *, id = max(id) OVER (PARTITION BY stream_id, metrics_timestamp) AS is_kept FROM stream_metrics
)
SELECT (metrics_timestamp AT TIME ZONE 'UTC')::DATE AS report_date, stream_id,
       count(*) FILTER (is_kept) AS rows_kept, count(*) FILTER (NOT is_kept) AS rows_dropped,
       min(metrics_timestamp) AS first_report_at, max(metrics_timestamp) AS last_report_at,
       (sum(frame_count) FILTER (is_kept))::BIGINT AS total_frames
FROM marked GROUP BY ALL
