-- uses: received_frames
SELECT kafka_partition, kafka_offset, received_at, stream_id, count(*)::INT AS viewer_count
FROM received_frames GROUP BY ALL
