-- uses: windowed_reports
SELECT batch_start, window_start, window_end, stream_id,
       avg(processing_fps) OVER so_far AS avg_fps, max(viewer_count) OVER so_far AS max_viewers,
       avg(average_latency_ms) OVER so_far AS avg_latency,
       (sum(frame_count) OVER so_far)::BIGINT AS frames_in_window
FROM windowed_reports WHERE cutoff IS NULL OR window_end > cutoff
WINDOW so_far AS (PARTITION BY window_start, stream_id ORDER BY batch_start)
QUALIFY row_number() OVER (PARTITION BY batch_start, window_start, stream_id) = 1
