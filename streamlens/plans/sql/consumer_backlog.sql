WITH frames AS (
    SELECT * FROM frame_arrivals
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY received_at) = 1
), backlogs AS (
    SELECT f.kafka_partition, f.kafka_offset, f.received_at,
           count(w.kafka_offset) AS waiting, coalesce(sum(w.frame_bytes), 0)::BIGINT AS waiting_bytes
    FROM frames f LEFT JOIN frames w
      ON w.kafka_partition = f.kafka_partition AND w.produced_at <= f.received_at AND f.received_at < w.received_at
    GROUP BY ALL
)
SELECT kafka_partition, to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute_start, count(*) AS frame_count,
       avg(waiting) AS avg_backlog, max(waiting) AS peak_backlog, max(waiting_bytes) AS peak_backlog_bytes,
       first(received_at ORDER BY waiting DESC, received_at) AS peak_at
FROM backlogs GROUP BY ALL
