-- uses: storable_reports, storable_chat
WITH talk AS (
    SELECT stream_id, time_bucket(INTERVAL 1 MINUTE, sent_at) AS minute_start, count(*) AS messages
    FROM storable_chat GROUP BY ALL
), health AS (
    SELECT stream_id, time_bucket(INTERVAL 1 MINUTE, metrics_timestamp) AS minute_start, count(*) AS reports,
           avg(processing_fps) AS avg_fps, avg(average_latency_ms) AS avg_latency, max(viewer_count) AS max_viewers
    FROM storable_reports GROUP BY ALL
)
SELECT stream_id, minute_start, coalesce(messages, 0) AS chat_count, coalesce(reports, 0) AS report_count,
       avg_fps, avg_latency, max_viewers
FROM talk FULL JOIN health USING (stream_id, minute_start)
