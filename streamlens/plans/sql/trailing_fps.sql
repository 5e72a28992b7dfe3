SELECT f.kafka_partition, f.kafka_offset, f.received_at, f.stream_id, count(*) AS trailing_fps
FROM frame_arrivals f JOIN frame_arrivals e
  ON e.stream_id IS NOT DISTINCT FROM f.stream_id
 AND epoch_us(e.received_at) BETWEEN epoch_us(f.received_at) - 1000000 AND epoch_us(f.received_at)
WHERE e.received_at < f.received_at OR (e.kafka_partition, e.kafka_offset) <= (f.kafka_partition, f.kafka_offset)
GROUP BY ALL
