-- uses: sessions, received_frames
WITH spaced AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY join_seq ORDER BY received_at)
              AS gap_us
    FROM received_frames
)
SELECT join_seq, s.sid, s.stream_id, count(received_at) AS frames_received,
       coalesce(sum(frame_bytes), 0)::BIGINT AS bytes_received, count(*) FILTER (gap_us > 5000000) AS stall_count,
       min(epoch_us(received_at) - epoch_us(joined_at)) / 1e3 AS first_frame_ms,
       avg(latency_us) / 1e3 AS avg_latency_ms
FROM sessions s LEFT JOIN spaced USING (join_seq) GROUP BY ALL
