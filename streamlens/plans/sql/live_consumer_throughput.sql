SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start, count(*) AS frames_consumed,
       arg_max(coalesce(epoch_us(received_at) - epoch_us(produced_at), 0) / 1e3,
               (received_at, kafka_partition, kafka_offset)) AS last_latency_ms
FROM frame_arrivals GROUP BY ALL
