SELECT stream_id, window_sec, time_bucket(to_seconds(window_sec), produced_at) AS window_start,
       count(DISTINCT (kafka_partition, kafka_offset)) AS frames_sent, frames_sent / window_sec AS send_fps
FROM frame_arrivals, (VALUES (5), (1)) AS widths (window_sec)
WHERE produced_at IS NOT NULL GROUP BY stream_id, window_sec, window_start
