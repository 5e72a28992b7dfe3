-- uses: stream_frames, watched_frames
SELECT f.stream_id, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS frame_count,
       sum(frame_bytes)::BIGINT AS ingress_bytes, count(*) - count(viewer_count) AS unwatched_frames,
       coalesce(sum(viewer_count), 0)::BIGINT AS deliveries,
       coalesce(sum(viewer_count * (23 + 4 * ceil(frame_bytes / 3)::BIGINT)), 0)::BIGINT AS egress_bytes
FROM stream_frames f LEFT JOIN watched_frames USING (kafka_partition, kafka_offset, received_at)
GROUP BY ALL
