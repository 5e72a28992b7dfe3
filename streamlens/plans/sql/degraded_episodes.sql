-- uses: current_reports
WITH marked AS (
    SELECT *, lag(average_latency_ms) OVER in_order > 500
              AND metrics_timestamp <= lag(metrics_timestamp) OVER in_order + INTERVAL 30 SECOND AS continues
    FROM current_reports WINDOW in_order AS (PARTITION BY stream_id ORDER BY metrics_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY stream_id ORDER BY metrics_timestamp) AS episode
    FROM marked WHERE average_latency_ms > 500
)
SELECT stream_id, min(metrics_timestamp) AS first_report_at, max(metrics_timestamp) AS last_report_at,
       count(*) AS report_count, max(average_latency_ms) AS peak_latency_ms, min(processing_fps) AS min_fps,
       max(viewer_count) AS max_viewers
FROM numbered GROUP BY stream_id, episode
