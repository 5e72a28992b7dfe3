WITH handled AS (
    SELECT *, row_number() OVER same_frame AS n, min(received_at) OVER same_frame AS first_at
    FROM frame_arrivals WINDOW same_frame AS (PARTITION BY kafka_partition, kafka_offset ORDER BY received_at)
)
SELECT kafka_partition, time_bucket(INTERVAL 1 HOUR, first_at) AS hour_start, count(*) FILTER (n = 1) AS frames,
       count(*) FILTER (n = 2) AS redelivered_frames, count(*) FILTER (n > 1) AS redeliveries,
       sum(if(n > 1, processing_us, 0))::BIGINT AS wasted_processing_us,
       max(epoch_us(received_at) - epoch_us(first_at)) / 1e6 AS longest_delay_sec
FROM handled GROUP BY ALL
