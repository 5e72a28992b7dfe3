SELECT stream_id, epoch_us(coalesce(produced_at, received_at)) * 20 // 1000000 AS slot,
       coalesce(produced_at, received_at) AS frame_time, kafka_partition, kafka_offset, received_at
FROM frame_arrivals
QUALIFY row_number() OVER (
    PARTITION BY stream_id, slot ORDER BY frame_time, received_at, kafka_partition, kafka_offset
) = 1
