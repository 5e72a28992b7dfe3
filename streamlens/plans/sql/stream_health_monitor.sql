-- uses: windowed_reports
SELECT window_start, window_end, stream_id, avg(processing_fps) AS avg_fps, max(viewer_count) AS max_viewers,
       avg(average_latency_ms) AS avg_latency, sum(frame_count)::BIGINT AS frames_in_window,
       max(ingestion_time) AS last_ingested_at
FROM windowed_reports GROUP BY ALL
