SELECT stream_id, kafka_partition, kafka_offset AS kafka_last_offset, received_at AS last_received_at,
       count(*) OVER (PARTITION BY stream_id) AS frames_processed
FROM frame_arrivals WHERE stream_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY stream_id ORDER BY received_at DESC, kafka_partition DESC, kafka_offset DESC
) = 1
