SELECT time_bucket(INTERVAL 1 HOUR, metrics_timestamp) AS hour_start, stream_id,
       avg(processing_fps) AS hourly_avg_fps, max(viewer_count) AS hourly_max_viewers,
       avg(average_latency_ms) AS hourly_avg_latency, count(*) AS report_count
FROM stream_metrics GROUP BY ALL
