-- uses: interval_metrics
SELECT time_bucket(INTERVAL 10 SECOND, report_time) - to_seconds(back) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end, stream_id,
       avg(processing_fps) AS avg_fps, max(viewer_count) AS max_viewers, avg(average_latency_ms) AS avg_latency,
       sum(frame_count)::BIGINT AS frames_in_window
FROM interval_metrics, (VALUES (0), (10), (20)) AS slides (back)
GROUP BY ALL
