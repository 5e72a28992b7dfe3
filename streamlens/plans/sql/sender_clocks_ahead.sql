-- uses: stream_frames
SELECT stream_id, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(produced_at) AS stamped_frames,
       count(*) FILTER (produced_at > received_at) AS frames_ahead, max(-latency_us) / 1e3 AS ahead_by_ms
FROM stream_frames GROUP BY ALL HAVING frames_ahead > 0
