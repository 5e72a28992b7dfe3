SELECT stream_id, avg(processing_fps) AS overall_avg_fps, max(viewer_count) AS overall_max_viewers,
       avg(average_latency_ms) AS overall_avg_latency, sum(frame_count)::BIGINT AS total_frames_recorded,
       count(*) AS report_count
FROM stream_metrics GROUP BY ALL
