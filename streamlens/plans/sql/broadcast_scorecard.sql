-- uses: broadcasts, stream_frames, chat_intake_publish
WITH activity AS (
    SELECT stream_id, received_at AS ts, received_at, latency_us FROM stream_frames
    UNION ALL BY NAME SELECT stream_id, ts, sid FROM viewer_events WHERE action = 'join'
    UNION ALL BY NAME SELECT stream_id, sent_at AS ts, seq FROM chat_intake_publish
)
SELECT start_seq, producer_id, b.stream_id, count(received_at) AS frame_count,
       min(epoch_us(received_at) - epoch_us(started_at)) / 1e3 AS first_frame_ms,
       avg(latency_us) / 1e3 AS avg_latency_ms, count(DISTINCT sid) AS viewers_joined,
       count(DISTINCT seq) AS chat_count
FROM broadcasts b
LEFT JOIN activity a ON a.stream_id = b.stream_id AND started_at <= ts AND ts < coalesce(ended_at, 'infinity')
GROUP BY ALL
