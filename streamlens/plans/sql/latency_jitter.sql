-- uses: stream_frames
SELECT kafka_partition, kafka_offset, received_at, stream_id, latency_us / 1e3 AS latency_ms,
       (count(*) OVER recent)::INT AS sample_count, stddev_samp(latency_us / 1e3) OVER recent AS jitter_ms
FROM stream_frames
WINDOW recent AS (PARTITION BY stream_id ORDER BY received_at, kafka_partition, kafka_offset ROWS 29 PRECEDING)
